import re

import pytest
from pyspark.sql.functions import lit

from skyledger.llm.decontamination import find_contamination
from skyledger.operators import skew
from skyledger.session import create_small_dataframe
from tests.llm.corpora import (
    generate_repetitive_words,
    documents,
    folded,
    expand_spans,
    generate_varied_words,
    validate_and_collect,
    with_edge_case_rows,
)

ITEM_SCHEMA = "item_id long, text string"


def tokenize(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded(text)))


def brute_force_contamination(
    words: tuple[str, ...], items: list[tuple]
) -> tuple[list[int], list[int]]:
    hit_positions, matched_ids = set(), set()
    for item_id, text in items:
        item_words = tokenize(text)
        window_size = min(len(item_words), 10)
        windows = {
            item_words[i : i + window_size]
            for i in range(len(item_words) - window_size + 1)
            if item_words
        }
        for i in range(len(words)):
            if words[i : i + window_size] in windows:
                hit_positions.update(range(i, i + window_size))
                matched_ids.add(item_id)
    return sorted(hit_positions), sorted(matched_ids - {None})


@pytest.mark.parametrize(
    "broadcast_bytes", [skew.MAX_BROADCAST_BYTES, 0], ids=["broadcast", "joined"]
)
def test_contamination_matches_brute_force(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", broadcast_bytes)
    question = generate_varied_words(1, 40)
    texts = [
        question,
        question[5:30],
        generate_repetitive_words(1, 30),
        *(generate_varied_words(100 + size, size) for size in range(1, 11)),
    ]
    items = [
        *enumerate(map(" ".join, texts)),
        (0, " ".join(question)),
        (None, "no id"),
        (90, None),
        (91, "?!"),
    ]
    rows = with_edge_case_rows(
        [
            *(
                generate_varied_words(n + 2, n)
                + question[n : n + size]
                + generate_varied_words(n + 50, 3)
                for n in range(12)
                for size in (9, 10, 17)
            ),
            *(generate_repetitive_words(n, 80) for n in range(2, 12)),
            *(
                generate_varied_words(3, 4)
                + generate_varied_words(100 + size, size)[offset:]
                for size in range(1, 11)
                for offset in (0, 1)
            ),
            ",\n".join(word.title() for word in question),
            "It has NO-ID.",
            generate_varied_words(4, 80_000) + question,
        ]
    )
    docs = documents(spark, rows).withColumn("n_hit", lit("replaced"))
    for row in validate_and_collect(
        find_contamination(docs, create_small_dataframe(spark, items, ITEM_SCHEMA)),
        rows,
    ):
        hit_positions, matched_ids = brute_force_contamination(
            tokenize(row.text), items
        )
        assert (row.n_words, row.n_hit, row.contaminated) == (
            len(tokenize(row.text)),
            len(hit_positions),
            bool(hit_positions),
        )
        assert (expand_spans(row.hit_spans), row.item_ids) == (
            hit_positions,
            matched_ids,
        )


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        find_contamination(
            documents(spark, []), create_small_dataframe(spark, [(1, "a")], ITEM_SCHEMA)
        ).collect()
        == []
    )
    (row,) = find_contamination(
        documents(spark, [(1, "a b")]), create_small_dataframe(spark, [], ITEM_SCHEMA)
    ).collect()
    assert (row.n_words, row.item_ids, row.contaminated) == (2, [], False)
