import random
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import lit

from skyledger.llm import near_duplicates
from skyledger.llm.minhash import (
    POSITIONS,
    Similarity,
    permutations,
    build_shingle_sets,
    compute_signature,
)
from skyledger.llm.near_duplicates import find_near_duplicates
from tests.llm.corpora import (
    documents,
    folded,
    generate_varied_words,
    validate_and_collect,
    with_edge_case_rows,
    split_words,
)


def shingles(text: str | None) -> set[tuple]:
    words = split_words(folded(text))
    return {tuple(words[i : i + 4]) for i in range(max(len(words) - 3, 1)) if words}


def brute_force_clusters(rows: list[tuple]) -> list[int | None]:
    shingle_sets = [shingles(text) for _, text in rows]
    labels = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= 80 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    labeled_ids = [
        (label, doc_id)
        for label, (doc_id, _) in zip(labels, rows)
        if doc_id is not None
    ]
    return [
        min(
            (doc_id for label, doc_id in labeled_ids if label == row_label),
            default=None,
        )
        for row_label in labels
    ]


def replace_random_words(words: list[str], seed: int, n_edits: int) -> list[str]:
    edit_positions = set(random.Random(seed).sample(range(len(words)), n_edits))
    return [f"edit{i}" if i in edit_positions else word for i, word in enumerate(words)]


def test_clusters_match_brute_force(spark, short_slices):
    base_words = generate_varied_words(1, 100)
    chain_words = generate_varied_words(2, 200)
    threshold_words = generate_varied_words(3, 53)
    rows = with_edge_case_rows(
        [
            *(
                replace_random_words(base_words, seed, 1 + seed % 3)
                for seed in range(70)
            ),
            *(chain_words[start : start + 100] for start in range(0, 60, 9)),
            threshold_words,
            threshold_words[:43],
            generate_varied_words(4, 53),
            generate_varied_words(4, 42),
            "Two words",
            "two\nWORDS",
            "É é",
            "é é",
            generate_varied_words(5, 30_000),
            generate_varied_words(5, 29_000),
        ]
    )
    docs = documents(spark, rows).withColumn("kept", lit("replaced"))
    results = validate_and_collect(
        find_near_duplicates(docs, Similarity(shingle_words=4)), rows
    )

    assert [row.component_id for row in results] == brute_force_clusters(rows)
    assert all(row.kept == (row.doc_id == row.component_id) for row in results)
    assert all(row.n_shingles == len(shingles(row.text)) for row in results)


def test_skewed_buckets_need_linear_comparisons_and_miss_no_pairs(spark, monkeypatch):
    """With a single one-row LSH band, most documents share a bucket, so only the prefix filter can find the near-duplicates."""
    pair_counts = []
    original_verify = near_duplicates._verified

    def count_and_verify(pairs, *args):
        pair_counts.append(pairs.distinct().count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_verified", count_and_verify)
    similarity = Similarity(bands=1, band_rows=1)
    texts = [
        " ".join(
            generate_varied_words(0, 70)
            + generate_varied_words(1 + n // 2, 30)
            + [f"end{n}"]
        )
        for n in range(400)
    ]
    buckets = [bucket for (bucket,) in similarity.sign(pa.array(texts))[2]]
    rows = list(enumerate(texts))
    results = validate_and_collect(
        find_near_duplicates(documents(spark, rows), similarity), rows
    )

    assert max(map(buckets.count, buckets)) > 100 and sum(pair_counts) < 2 * len(rows)
    assert all(
        row.component_id == n - n % 2
        for n, row in enumerate(results)
        if buckets[n] == buckets[n - n % 2]
    )
    assert all(row.component_id >= n - n % 2 for n, row in enumerate(results))


def test_signatures_use_circular_shifts_and_estimate_jaccard_similarity():
    left, right = build_shingle_sets(
        pa.array(
            [
                " ".join(generate_varied_words(1, 3000)),
                " ".join(generate_varied_words(1, 2100)),
            ]
        ),
        1,
    )
    first_perm, shifted_perms = permutations(512)
    second_perm = shifted_perms[:, 0]
    assert np.array_equal(np.sort(second_perm), np.arange(POSITIONS))
    assert (
        compute_signature(left, 512)[7]
        == np.roll(second_perm, -7)[first_perm[left % POSITIONS]].min()
    )
    assert (
        abs(
            np.mean(compute_signature(left, 512) == compute_signature(right, 512)) - 0.7
        )
        < 0.06
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        find_near_duplicates(documents(spark, [])).select("component_id").collect()
        == []
    )
