import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from skyledger.llm.sharding import (
    BUNDLE_ROWS,
    assign_shards,
    link_equal_texts,
    write_shards,
)
from skyledger.session import create_small_dataframe
from tests.llm.corpora import (
    documents,
    generate_varied_words,
    validate_and_collect,
    with_edge_case_rows,
)


def assert_contiguous_slots(rows) -> None:
    row_counts = Counter(row.shard for row in rows)
    assert {(row.shard, row.slot) for row in rows} == {
        (shard, n) for shard in row_counts for n in range(row_counts[shard])
    }


def test_colocates_duplicates_and_balances_bytes_with_skewed_group(spark):
    skewed_text = " ".join(generate_varied_words(0, 100))
    duplicated_texts = [" ".join(generate_varied_words(n, 30)) for n in range(1, 21)]
    rows = with_edge_case_rows(
        [
            *(generate_varied_words(100 + n, 20 + n % 200) for n in range(500)),
            *duplicated_texts * 3,
            *[skewed_text] * 300,
        ]
    )
    docs = documents(spark, rows).withColumn("shard", lit("replaced"))
    results = validate_and_collect(assign_shards(docs, link_equal_texts(docs), 6), rows)

    assert_contiguous_slots(results)
    sizes = [len((row.text or "").encode()) + 8 for row in results]
    loads = [
        sum(size for size, row in zip(sizes, results) if row.shard == shard)
        for shard in range(6)
    ]
    assert all(abs(load - sum(sizes) / 6) <= max(sizes) for load in loads)
    assert all(
        len({row.shard for row in results if row.text == text}) == 1
        for text in duplicated_texts
    )
    assert (
        max(Counter(row.shard for row in results if row.text == skewed_text).values())
        > 120
    )


def test_colocates_communities_when_shards_are_at_capacity(spark, tmp_path):
    rng = random.Random(0)
    edges = [(n, n - n % 20 + rng.randrange(20)) for n in range(400) for _ in range(5)]
    rows = [(n, "text") for n in range(401)]
    edges_df = create_small_dataframe(
        spark, [*edges, (1, None), (2, 9999)], "a long, b long"
    )
    sharded_df = assign_shards(
        documents(spark, rows), edges_df, 4, balance="rows", max_passes=5
    )
    results = validate_and_collect(sharded_df, rows)

    assert_contiguous_slots(results)
    assert sorted(Counter(row.shard for row in results).values()) == [
        100,
        100,
        100,
        101,
    ]
    # Random assignment would cut about 75% of the edges.
    assert sum(results[a].shard != results[b].shard for a, b in edges) < 0.35 * len(
        edges
    )

    write_shards(sharded_df, str(tmp_path / "shards"), rows_per_part=60)
    assert [
        row.slot
        for row in spark.read.parquet(f"{tmp_path}/shards/shard=2/part=1").collect()
    ] == [*range(60, 100)]


@pytest.mark.parametrize("balance", ["bytes", "rows"])
def test_splits_skewed_doc_id_across_shards(spark, balance):
    skewed_rows = [
        *((7, f"version {n % 3}") for n in range(200)),
        *[(None, None)] * 200,
    ]
    rows = [*((n, f"text {n}") for n in range(201)), *skewed_rows]
    docs = documents(spark, rows)
    results = validate_and_collect(
        assign_shards(docs, link_equal_texts(docs), 8, balance, max_passes=1), rows
    )

    assert_contiguous_slots(results)
    sizes = [len(row.text or "") + 8 if balance == "bytes" else 1 for row in results]
    loads = [
        sum(size for size, row in zip(sizes, results) if row.shard == shard)
        for shard in range(8)
    ]
    tolerance = BUNDLE_ROWS * max(sizes) if balance == "bytes" else 1
    assert all(abs(load - sum(sizes) / 8) < tolerance for load in loads)


def test_handles_empty_input_and_rejects_zero_shards(spark):
    docs = documents(spark, [])
    assert (
        assign_shards(docs, link_equal_texts(docs), 1).select("shard", "slot").collect()
        == []
    )
    with pytest.raises(ValueError):
        assign_shards(docs, docs, 0)
