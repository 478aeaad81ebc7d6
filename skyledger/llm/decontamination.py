"""Detect benchmark text in training documents by winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003).

Documents and benchmark items both keep the minimum n-gram hash of every window, so matching windows always share a
fingerprint. Each fingerprint stores its context words. After the join, candidate matches are extended over that
context, which also rules out hash collisions.
"""

from collections.abc import Collection
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_position,
    col,
    collect_set,
    expr,
    flatten,
    get,
    inline,
    reverse,
    size,
    sort_array,
    struct,
    zip_with,
)

from skyledger.llm.frames import (
    ROW_KEY,
    left_join_lookup,
    select_with_row_key,
    map_texts,
    persist_result,
    with_struct_fields,
    workspace,
)
from skyledger.llm.key_filter import KeyFilter
from skyledger.llm.words import (
    ALPHANUMERIC,
    Fingerprints,
    TokenisedTexts,
    to_list_array,
    counts_to_offsets,
    ranges,
    to_struct_array,
)
from skyledger.operators.skew import lookup_join

WINDOW_WORDS = 10

_FINGERPRINT_SCHEMA = """n_words long, fingerprints array<struct<
    fingerprint: long, window: int, position: int, before: array<string>, onward: array<string>>>"""


def _ngram_size(window: int | np.ndarray) -> int | np.ndarray:
    return window // 2 + 1


def _build_word_lists(
    words: TokenisedTexts, starts: np.ndarray, ends: np.ndarray
) -> pa.ListArray:
    positions = ranges(starts, ends - starts)
    word_strings = pa.array(words.spelled(positions, positions + 1), pa.binary()).view(
        pa.string()
    )
    return pa.ListArray.from_arrays(
        counts_to_offsets(ends - starts).astype(np.int32), word_strings
    )


def _build_fingerprint_columns(
    words: TokenisedTexts, fingerprints_by_window: dict[int, Fingerprints]
) -> tuple:
    """Build the ``_FINGERPRINT_SCHEMA`` columns from the fingerprints for each window size."""
    parts = [
        np.stack([fp.position, fp.hash, np.full_like(fp.hash, window)])
        for window, fp in fingerprints_by_window.items()
    ]
    merged = np.concatenate([np.empty((3, 0), np.int64), *parts], axis=1)
    position, fingerprint, window = merged[:, np.argsort(merged[0])]
    text_index = words.text_of[position]
    context_start = np.maximum(
        position - (window - _ngram_size(window)), words.first[text_index]
    )
    structs = to_struct_array(
        fingerprint=fingerprint,
        window=window,
        position=position - words.first[text_index],
        before=_build_word_lists(words, context_start, position),
        onward=_build_word_lists(
            words, position, np.minimum(position + window, words.first[text_index + 1])
        ),
    )
    return words.counts, to_list_array(text_index, len(words.counts), structs)


def _fingerprint_items(longest_window: int, texts: pa.Array) -> tuple:
    words = TokenisedTexts(texts, ALPHANUMERIC, lower=True)
    windows = np.minimum(words.counts, longest_window)
    fingerprints_by_window = {}
    for window in np.unique(windows[windows > 0]).tolist():
        fingerprints = words.winnow(_ngram_size(window), window)
        fingerprints_by_window[window] = fingerprints.where(
            windows[words.text_of[fingerprints.position]] == window
        )
    return _build_fingerprint_columns(words, fingerprints_by_window)


def _fingerprint_documents(
    windows: Collection[int], known: Broadcast, texts: pa.Array
) -> tuple:
    words = TokenisedTexts(texts, ALPHANUMERIC, lower=True)
    fingerprints_by_window = {
        window: words.winnow(_ngram_size(window), window) for window in windows
    }
    return _build_fingerprint_columns(
        words,
        {
            window: fp.where(known.value.may_hold(fp.hash))
            for window, fp in fingerprints_by_window.items()
        },
    )


def _common_prefix_length(left: Column, right: Column) -> Column:
    """Return the length of the common prefix of two word arrays."""
    is_equal = zip_with(left, right, lambda x, y: x.eqNullSafe(y))
    return (array_position(array_append(is_equal, False), False) - 1).cast("int")


def _extend_matches(matches_df: DataFrame) -> DataFrame:
    """Extend each match in both directions to [``start``, ``end``), keeping those at least ``window`` words long."""
    position = col("position")
    start = position - _common_prefix_length(reverse("before"), reverse("item_before"))
    end = position + _common_prefix_length(col("onward"), col("item_onward"))
    return matches_df.withColumns({"start": start, "end": end}).where(
        "end - start >= window"
    )


def _summarise_overlap(positions: Column) -> Column:
    """Summarise sorted matched word positions as a count, contiguous spans and a contamination flag."""
    starts = F.filter(
        positions, lambda pos, i: ~get(positions, i - 1).eqNullSafe(pos - 1)
    )
    inclusive_ends = F.filter(
        positions, lambda pos, i: ~get(positions, i + 1).eqNullSafe(pos + 1)
    )
    spans = zip_with(
        starts,
        inclusive_ends,
        lambda start, end: struct(start.alias("start"), (end + 1).alias("end")),
    )
    count = size(positions).cast("long")
    return struct(
        count.alias("n_hit"),
        spans.alias("hit_spans"),
        (count > 0).alias("contaminated"),
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Add ``n_words``, ``item_ids``, ``n_hit``, ``hit_spans`` and ``contaminated`` to each document.

    ``benchmark`` has ``item_id`` and ``text`` columns. Words are runs of ASCII alphanumeric or non-ASCII characters,
    with only A to Z lowercased. A document word is a hit if it is part of a match with ``window`` consecutive words
    of an item, or with an entire shorter item. ``hit_spans`` holds the contiguous spans of hits (0-based,
    end-exclusive), and ``item_ids`` holds the sorted, distinct ids of the matched items.

    Texts on either side that are null or have no words never match. An item with a null id still produces hits but
    is omitted from ``item_ids``.
    """
    with workspace() as materialise:
        item_fingerprints_df = materialise(
            map_texts(
                benchmark.select("item_id", "text"),
                partial(_fingerprint_items, window),
                _FINGERPRINT_SCHEMA,
            )
            .selectExpr("item_id", "inline(fingerprints)")
            .selectExpr(
                "fingerprint",
                "window",
                "item_id",
                "before AS item_before",
                "onward AS item_onward",
            )
            .distinct()
        )
        windows = item_fingerprints_df.agg(collect_set("window")).first()[0]
        broadcast_filter = docs.sparkSession.sparkContext.broadcast(
            KeyFilter.of(item_fingerprints_df.select("fingerprint"))
        )
        doc_fingerprints_df = materialise(
            map_texts(
                select_with_row_key(docs, "text"),
                partial(_fingerprint_documents, windows, broadcast_filter),
                _FINGERPRINT_SCHEMA,
            )
        )

        candidates_df = doc_fingerprints_df.select(*ROW_KEY, inline("fingerprints"))
        matches_df = _extend_matches(
            lookup_join(
                candidates_df,
                item_fingerprints_df,
                ["fingerprint", "window"],
                [*ROW_KEY, "position"],
            )
        )
        hit_positions_df = matches_df.select(
            *ROW_KEY, "item_id", expr("sequence(start, end - 1) AS words")
        )
        overlap_df = (
            doc_fingerprints_df.select(*ROW_KEY, "n_words")
            .unionByName(hit_positions_df, allowMissingColumns=True)
            .groupBy(*ROW_KEY)
            .agg(
                F.max("n_words").alias("n_words"),
                sort_array(collect_set("item_id")).alias("item_ids"),
                sort_array(array_distinct(flatten(collect_set("words")))).alias(
                    "hit_words"
                ),
            )
        )
        return left_join_lookup(
            docs,
            persist_result(
                with_struct_fields(
                    overlap_df, _summarise_overlap(col("hit_words"))
                ).drop("hit_words")
            ),
        )
