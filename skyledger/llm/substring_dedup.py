"""Remove long repeated word sequences by matching documents against suffix automata of reference shards.

The corpus is its own reference, and matching every document against every shard would be quadratic. Texts are
therefore split into overlapping passages, each covering the windows that share an anchor (a winnowing fingerprint).
Identical windows have the same anchor, so the reference needs only the distinct passages whose anchor occurs more
than once, and a passage can match only in its anchor's shard.

If the reference is small enough, the automata are broadcast and documents are matched map-side. Otherwise each
automaton stays in the task that builds it, and its matches are joined back. Both strategies give the same results.
"""

import math
import pickle
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    inline,
    lit,
    pmod,
    struct,
)

from skyledger.llm.frames import (
    ROW_KEY,
    MaterialiseFn,
    left_join_lookup,
    select_with_row_key,
    map_texts,
    persist_result,
    make_text_udf,
    with_struct_fields,
    workspace,
)
from skyledger.llm.suffix_automaton import RepeatAutomaton, find_sorted_indices
from skyledger.llm.words import (
    Fingerprints,
    TokenisedTexts,
    to_list_array,
    to_struct_array,
    to_utf8_bytes,
)
from skyledger.operators.skew import salted_join

MIN_WORDS = 50
SHARD_WORDS = 50_000

# Automata take under 60 bytes per reference word, so at most 60 MB are broadcast.
MAX_BROADCAST_WORDS = 1_000_000

# An anchor with more distinct passages than this, such as one at the edge of boilerplate, could skew its shard.
MAX_PASSAGES_PER_ANCHOR = 16

_RESULTS = "n_words long, n_removed long, removed_spans array<struct<start: int, end: int>>, kept_text string"


def _select_anchors(words: TokenisedTexts, min_words: int) -> Fingerprints:
    return words.winnow(math.ceil(min_words / 3), min_words)


def _group_spans_by_text(
    words: TokenisedTexts, starts: np.ndarray, ends: np.ndarray, **fields: np.ndarray
) -> pa.ListArray:
    """Group sorted word spans into one list per text, with offsets relative to that text's first word."""
    text_indices = words.text_of[starts]
    text_offsets = words.first[text_indices]
    return to_list_array(
        text_indices,
        len(words.counts),
        to_struct_array(start=starts - text_offsets, end=ends - text_offsets, **fields),
    )


def _flatten_spans(
    words: TokenisedTexts, spans: pa.ListArray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert per-text spans to batch-wide starts and ends. This is the inverse of ``_group_spans_by_text``."""
    text_offsets = words.first[spans.value_parent_indices().to_numpy()]
    return tuple(
        spans.flatten().field(name).to_numpy() + text_offsets
        for name in ("start", "end")
    )


def _split_into_passages(min_words: int, texts: pa.Array) -> tuple:
    words = TokenisedTexts(texts)
    anchors, _, starts, ends = _select_anchors(words, min_words)
    return (
        _group_spans_by_text(
            words, starts, ends, anchor=anchors, passage=words.run_hashes(starts, ends)
        ),
    )


def _extract_span_texts(texts: pa.Array, spans: pa.ListArray) -> tuple:
    words = TokenisedTexts(texts)
    starts, ends = _flatten_spans(words, spans)
    span_texts = pa.array(words.spelled(starts, ends), pa.binary()).view(pa.string())
    return (to_list_array(words.text_of[starts], len(texts), span_texts),)


def _find_candidate_passages(
    docs: DataFrame, min_words: int, keep: MaterialiseFn
) -> DataFrame:
    """Return every occurrence of a passage whose anchor occurs more than once."""
    schema = "passages array<struct<start: int, end: int, anchor: long, passage: long>>"
    with workspace() as materialise_temp:
        passage_lists = materialise_temp(
            map_texts(
                select_with_row_key(docs, "text"),
                partial(_split_into_passages, min_words),
                schema,
            )
        )
        passages = passage_lists.select(*ROW_KEY, inline("passages"))
        repeated_anchors = materialise_temp(
            passages.groupBy("anchor").count().where("count > 1").select("anchor")
        )
        return keep(
            salted_join(
                passages, repeated_anchors, ["anchor"], [*ROW_KEY, "start"], "left_semi"
            )
        )


def _build_reference_passages(
    docs: DataFrame, candidates: DataFrame, keep: MaterialiseFn
) -> DataFrame:
    """Return distinct passages with ``text``, ``n_words``, ``copies`` and a ``crowded`` flag for skewed anchors."""
    first_occurrence = F.min(struct(*ROW_KEY, "start", "end")).alias("place")
    distinct_passages = keep(
        candidates.groupBy("anchor", "passage").agg(
            count("*").alias("copies"), first_occurrence
        )
    )
    skewed_anchors = (
        distinct_passages.groupBy("anchor")
        .count()
        .where(col("count") > MAX_PASSAGES_PER_ANCHOR)
    )
    spans_by_doc = (
        salted_join(distinct_passages, skewed_anchors, ["anchor"], ["passage"], "left")
        .selectExpr(
            "place.*", "anchor", "passage", "copies", "count IS NOT NULL AS crowded"
        )
        .groupBy(*ROW_KEY)
        .agg(
            collect_list(
                struct("start", "end", "anchor", "passage", "copies", "crowded")
            ).alias("spans")
        )
    )
    source_docs = (
        select_with_row_key(docs, "text")
        .join(spans_by_doc, ROW_KEY)
        .selectExpr("text", "spans", "spans AS about")
    )
    extracted = map_texts(
        source_docs, _extract_span_texts, "text array<string>", ["text", "spans"]
    )
    passages = extracted.selectExpr("inline(arrays_zip(about, text))").select(
        "about.*", "text"
    )
    return keep(
        passages.withColumn("n_words", expr("end - start")).drop("start", "end")
    )


def _group_by_shard(reference: DataFrame, n_words: int) -> GroupedData:
    return reference.withColumn(
        "shard", pmod("anchor", lit(n_words // SHARD_WORDS + 1))
    ).groupBy("shard")


def _build_automaton(shard: pa.Table) -> tuple[TokenisedTexts, RepeatAutomaton]:
    passages = TokenisedTexts(shard["text"].combine_chunks())
    return passages, RepeatAutomaton.of(passages, shard["copies"].to_numpy())


def _broadcast_automata(reference: DataFrame, n_words: int) -> Broadcast:
    """Build each shard's automaton on the executors and broadcast it with the shard's sorted anchors."""

    def build_shard(shard: pa.Table) -> pa.Table:
        return pa.table(
            {
                "built": [
                    pickle.dumps(
                        (
                            np.unique(shard["anchor"].to_numpy()),
                            _build_automaton(shard)[1],
                        )
                    )
                ]
            }
        )

    rows = (
        _group_by_shard(reference, n_words)
        .applyInArrow(build_shard, "built binary")
        .collect()
    )
    return reference.sparkSession.sparkContext.broadcast(
        [pickle.loads(row.built) for row in rows]
    )


def _remove_with_automata(
    automata: Broadcast, min_words: int, texts: pa.Array
) -> tuple:
    words = TokenisedTexts(texts)
    passages = _select_anchors(words, min_words)
    spans = [np.empty((2, 0), np.int64)]
    for anchors, automaton in automata.value:
        shard_passages = passages.where(
            find_sorted_indices(anchors, passages.hash) >= 0
        )
        spans.append(
            automaton.maximal_spans(
                words, shard_passages.start, shard_passages.end, min_words
            )
        )
    return _build_removal_results(texts, words, *np.concatenate(spans, axis=1))


def _find_matches_in_shards(
    reference: DataFrame, n_words: int, min_words: int
) -> DataFrame:
    """Find each passage's repeated spans in the task that builds its shard's automaton."""

    def match_shard(shard: pa.Table) -> pa.Table:
        passages, automaton = _build_automaton(shard)
        starts, ends = automaton.maximal_spans(
            passages, passages.first[:-1], passages.first[1:], min_words
        )
        passage_indices = passages.text_of[starts]
        matches = shard.select(["anchor", "passage"]).take(passage_indices)
        return matches.append_column(
            "skip", [starts - passages.first[passage_indices]]
        ).append_column("length", [ends - starts])

    return _group_by_shard(reference, n_words).applyInArrow(
        match_shard, "anchor long, passage long, skip long, length long"
    )


def _find_matches_for_skewed_anchors(
    reference: DataFrame, min_words: int, keep: MaterialiseFn
) -> DataFrame:
    """Find repeated spans for skewed anchors by counting individual windows, which needs no automaton."""

    def hash_windows(texts: pa.Array) -> tuple:
        words = TokenisedTexts(texts)
        starts = words.window_starts(min_words)
        return (
            to_list_array(
                words.text_of[starts],
                len(texts),
                words.run_hashes(starts, starts + min_words),
            ),
        )

    window_lists = keep(
        map_texts(
            reference.select("anchor", "passage", "copies", "text"),
            hash_windows,
            "windows array<long>",
        )
    )
    windows = window_lists.selectExpr(
        "anchor", "passage", "copies", "posexplode(windows) AS (skip, window)"
    )
    repeated_windows = (
        windows.groupBy("anchor", "window")
        .agg(F.sum("copies").alias("count"))
        .where("count > 1")
    )
    matches = salted_join(
        windows, repeated_windows, ["anchor", "window"], ["passage"], "left_semi"
    )
    return matches.select("anchor", "passage", "skip", lit(min_words).alias("length"))


def _find_spans_by_join(
    candidates: DataFrame,
    reference: DataFrame,
    n_words: int,
    min_words: int,
    keep: MaterialiseFn,
) -> DataFrame:
    matches = _find_matches_in_shards(
        reference.where("NOT crowded"), n_words, min_words
    )
    matches = matches.unionByName(
        _find_matches_for_skewed_anchors(reference.where("crowded"), min_words, keep)
    )
    matches_by_passage = matches.groupBy("anchor", "passage").agg(
        expr("collect_list(struct(skip, length)) AS matches")
    )
    matched_candidates = salted_join(
        candidates, keep(matches_by_passage), ["anchor", "passage"], [*ROW_KEY, "start"]
    )
    spans = "transform(matches, m -> named_struct('start', int(start + m.skip), 'end', int(start + m.skip + m.length)))"
    return matched_candidates.groupBy(*ROW_KEY).agg(
        expr(f"flatten(collect_set({spans})) AS removed_spans")
    )


def _build_removal_results(
    texts: pa.Array, words: TokenisedTexts, starts: np.ndarray, ends: np.ndarray
) -> tuple:
    """Remove the given spans, which may be overlapping or unsorted, and return the columns of ``_RESULTS``."""
    coverage = np.cumsum(
        np.bincount(starts, minlength=len(words) + 1)
        - np.bincount(ends, minlength=len(words) + 1)
    )
    removed = np.flatnonzero(coverage)
    text_indices = words.text_of[removed]
    boundaries = (
        np.flatnonzero(np.diff(removed + text_indices, prepend=-2, append=-2) != 1)
        if len(removed)
        else removed
    )
    starts = removed[boundaries[:-1]]
    ends = removed[boundaries[1:] - 1] + 1

    segments = [[memoryview(text)] for text in to_utf8_bytes(texts)]
    read_offsets = words.text_starts.tolist()
    for start, end, text_index in zip(
        starts.tolist(), ends.tolist(), words.text_of[starts].tolist()
    ):
        resume_offset = (
            words.starts[end]
            if end < words.first[text_index + 1]
            else words.ends[end - 1]
        )
        tail = segments[text_index].pop()
        segments[text_index] += [
            tail[: words.starts[start] - read_offsets[text_index]],
            tail[resume_offset - read_offsets[text_index] :],
        ]
        read_offsets[text_index] = resume_offset
    deduplicated_texts = pa.array(
        [b"".join(parts) for parts in segments], pa.binary()
    ).view(pa.string())
    return (
        words.counts,
        np.bincount(text_indices, minlength=len(texts)),
        _group_spans_by_text(words, starts, ends),
        deduplicated_texts,
    )


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> tuple:
    words = TokenisedTexts(texts)
    return _build_removal_results(texts, words, *_flatten_spans(words, spans))


def remove_repeated_spans(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    max_broadcast_words: int = MAX_BROADCAST_WORDS,
) -> DataFrame:
    """Add ``n_words``, ``n_removed``, ``removed_spans`` and ``kept_text`` to each document.

    Words are split on ASCII whitespace and compared without normalisation. A word is removed if it is part of a
    sequence of ``min_words`` words that also occurs elsewhere in the input, including in the same document. All
    occurrences are removed, so no tie-breaking is needed, and duplicate rows count as repeats of each other.
    ``removed_spans`` holds the runs of removed words as zero-based, end-exclusive ranges. ``kept_text`` is the
    remaining text with its original whitespace, or an empty string for null text.
    """
    with workspace() as keep:
        candidates = _find_candidate_passages(docs, min_words, keep)
        reference = _build_reference_passages(docs, candidates, keep)
        n_words = reference.agg(F.sum("n_words")).first()[0] or 0
        if n_words <= max_broadcast_words:
            removal_udf = make_text_udf(
                partial(
                    _remove_with_automata,
                    _broadcast_automata(reference, n_words),
                    min_words,
                ),
                _RESULTS,
            )
            return with_struct_fields(docs, removal_udf("text"))
        spans = persist_result(
            _find_spans_by_join(candidates, reference, n_words, min_words, keep)
        )
        return with_struct_fields(
            left_join_lookup(docs, spans),
            make_text_udf(_remove_spans, _RESULTS)("text", "removed_spans"),
        )
