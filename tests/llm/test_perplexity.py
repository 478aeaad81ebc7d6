import math
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql.functions import lit

from skyledger.llm.frames import left_join_lookup, select_with_row_key
from skyledger.llm.kneser_ney import (
    MAX_BROADCAST_GRAMS,
    compute_perplexities,
    train_model,
)
from skyledger.llm.perplexity_filter import classify_by_perplexity
from tests.llm.corpora import (
    documents,
    generate_varied_words,
    validate_and_collect,
    with_edge_case_rows,
)

ORDER = 3
TRAINING_ROWS = with_edge_case_rows(generate_varied_words(n, 40) for n in range(30))


class ReferenceKneserNeyModel:
    """Recursive reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts):
        raw_counts = Counter(ngram for text in texts for ngram in self.grams(text))
        higher_order_ngrams = {
            ngram[offset:] for ngram in raw_counts for offset in range(len(ngram) - 1)
        }
        self.counts = raw_counts + Counter(ngram[1:] for ngram in higher_order_ngrams)
        self.following = defaultdict(list)
        for ngram, count in self.counts.items():
            self.following[ngram[:-1]].append(count)
        self.having = Counter(
            (len(ngram), count) for ngram, count in self.counts.items()
        )
        self.probability = cache(self.probability)

    @staticmethod
    def grams(text):
        symbols = ("start", *text.encode(), "end")
        return [
            symbols[max(0, end - ORDER) : end] for end in range(2, len(symbols) + 1)
        ]

    def discount(self, order, count):
        n1, n2, n3, n4 = (self.having[order, k] for k in (1, 2, 3, 4))
        discounts = [0.5, 1.0, 1.5]
        if n1 and n2 and n3 and n4:
            y = n1 / (n1 + 2 * n2)
            estimates = [1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
            discounts = estimates if min(estimates) > 0 else discounts
        return [0, *discounts][min(count, 3)]

    def probability(self, ngram):
        lower_order_prob = self.probability(ngram[1:]) if len(ngram) > 1 else 1 / 256
        if not (counts := self.following[ngram[:-1]]):
            return lower_order_prob
        discount_mass = sum(self.discount(len(ngram), count) for count in counts)
        return (
            self.counts[ngram]
            - self.discount(len(ngram), self.counts[ngram])
            + discount_mass * lower_order_prob
        ) / sum(counts)

    def perplexity(self, text):
        ngrams = self.grams(text)
        return math.exp(
            -sum(math.log(self.probability(ngram)) for ngram in ngrams) / len(ngrams)
        )


@pytest.fixture(scope="module")
def model(spark):
    return train_model(documents(spark, TRAINING_ROWS), ORDER)


@pytest.mark.parametrize("broadcast_grams", [0, 300, MAX_BROADCAST_GRAMS])
def test_perplexities_match_reference_model(spark, model, broadcast_grams):
    reference_model = ReferenceKneserNeyModel(text for _, text in TRAINING_ROWS if text)
    assert sum(
        reference_model.probability((97, 98, symbol)) for symbol in (*range(255), "end")
    ) == pytest.approx(1)

    rows = with_edge_case_rows(
        [
            generate_varied_words(0, 40),
            generate_varied_words(99, 10),
            "UNSEEN ### 漢字",
            generate_varied_words(98, 20_000),
        ]
    )
    docs = documents(spark, rows)
    for row in validate_and_collect(
        left_join_lookup(
            docs,
            compute_perplexities(
                select_with_row_key(docs, "text"), model, broadcast_grams
            ),
        ),
        rows,
    ):
        assert row.perplexity == (
            pytest.approx(reference_model.perplexity(row.text), rel=1e-5)
            if row.text
            else None
        )


def test_applies_quantile_threshold_per_language(spark, model):
    rows = [
        (n, " ".join(generate_varied_words(50 + n, 30)) + "#" * 9 * n, "en")
        for n in range(10)
    ]
    rows += [
        (n, " ".join(generate_varied_words(50 + n, 10 - n)) + "#" * 99, None)
        for n in range(10)
    ]
    rows += [(20, "tie", "de")] * 5 + [(21, None, "en"), (22, "", "fr")]
    docs = documents(spark, rows, "doc_id long, text string, lang string").withColumn(
        "kept", lit("replaced")
    )
    results = validate_and_collect(
        classify_by_perplexity(docs, model, quantile=0.8), rows
    )

    for language_rows in (results[:10], results[10:20]):
        ranked = sorted(language_rows, key=lambda row: row.perplexity)
        assert [row.kept for row in ranked] == [True] * 8 + [False] * 2
        assert {row.threshold for row in ranked} == {ranked[7].perplexity}
    assert [row.kept for row in results[20:]] == [True] * 5 + [False] * 2
    assert results[0].threshold < results[10].perplexity


def test_handles_empty_training_set_and_input(spark):
    untrained_model = train_model(documents(spark, []))
    docs = documents(
        spark, [(1, "text", "en")], "doc_id long, text string, lang string"
    )
    assert [
        (row.perplexity, row.kept)
        for row in classify_by_perplexity(docs, untrained_model).collect()
    ] == [(1, True)]
    assert classify_by_perplexity(docs.limit(0), untrained_model).collect() == []
