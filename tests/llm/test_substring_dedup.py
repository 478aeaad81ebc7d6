from collections import Counter

import pytest
from pyspark.sql.functions import lit

from skyledger.llm import substring_dedup
from skyledger.llm.substring_dedup import MAX_BROADCAST_WORDS, remove_repeated_spans
from tests.llm.corpora import (
    generate_repetitive_words,
    documents,
    expand_spans,
    generate_varied_words,
    validate_and_collect,
    with_edge_case_rows,
    split_words,
)

WINDOW = 9


def brute_force_duplicate_positions(tokenized_docs: list[list[str]]) -> list[list[int]]:
    windows_by_doc = [
        [tuple(words[i : i + WINDOW]) for i in range(len(words) - WINDOW + 1)]
        for words in tokenized_docs
    ]
    counts = Counter(window for windows in windows_by_doc for window in windows)
    return [
        sorted(
            {
                i + j
                for i, w in enumerate(windows)
                if counts[w] > 1
                for j in range(WINDOW)
            }
        )
        for windows in windows_by_doc
    ]


@pytest.mark.parametrize(
    "max_broadcast_words", [MAX_BROADCAST_WORDS, 0], ids=["broadcast", "joined"]
)
def test_removed_spans_match_brute_force(spark, monkeypatch, max_broadcast_words):
    monkeypatch.setattr(substring_dedup, "SHARD_WORDS", 500)
    monkeypatch.setattr(substring_dedup, "MAX_PASSAGES_PER_ANCHOR", 12)
    boilerplate = generate_varied_words(1, 20)
    full_window = generate_varied_words(2, WINDOW)
    partial_window = generate_varied_words(3, WINDOW - 1)
    rows = with_edge_case_rows(
        [
            *(
                generate_varied_words(10 + n, 15)
                + generate_repetitive_words(n, 2)
                + boilerplate
                + generate_repetitive_words(-n, 3)
                + generate_varied_words(50 + n, n)
                for n in range(30)
            ),
            *(generate_repetitive_words(n, 60, "abc") for n in range(15)),
            full_window + partial_window,
            "\t".join(partial_window) + "\n\n" + "  ".join(full_window) + "\n",
            [word.upper() for word in full_window],
            ["la"] * WINDOW,
            ["da"] * (WINDOW + 1),
            generate_varied_words(4, 90_000) + generate_varied_words(4, 12),
        ]
    )
    docs = documents(spark, rows).withColumn("removed_spans", lit("replaced"))
    results = validate_and_collect(
        remove_repeated_spans(docs, WINDOW, max_broadcast_words), rows
    )

    tokenized_docs = [split_words(text) for _, text in rows]
    for row, words, duplicate_positions in zip(
        results, tokenized_docs, brute_force_duplicate_positions(tokenized_docs)
    ):
        assert (row.n_words, row.n_removed, expand_spans(row.removed_spans)) == (
            len(words),
            len(duplicate_positions),
            duplicate_positions,
        )
        assert split_words(row.kept_text) == [
            words[i] for i in sorted(set(range(len(words))) - set(duplicate_positions))
        ]
        assert duplicate_positions or row.kept_text == (row.text or "")


def test_empty_input_returns_no_rows(spark):
    assert (
        remove_repeated_spans(documents(spark, [])).select("kept_text").collect() == []
    )
