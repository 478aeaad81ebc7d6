from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from skyledger.session import create_small_dataframe
from tests.llm.corpora import (
    EXTRA_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    generate_varied_words,
)

SCHEMA = "doc_id long, text string, source string"
RESULT_COLUMNS = ("kept", "n_words", "contaminated", "size", "copies")


@pytest.fixture
def data_dir(spark, tmp_path):
    benchmark = create_small_dataframe(
        spark,
        [(1, " ".join(generate_varied_words(900, 20)))],
        "item_id long, text string",
    )
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_pipeline_applies_all_stages(spark, data_dir):
    clean_rows = [
        (
            n or None,
            " ".join(generate_varied_words(n, 100)),
            "books" if n < 20 else None,
        )
        for n in range(70)
    ]
    dirty_rows = [
        clean_rows[1],
        (100, clean_rows[2][1], "books"),
        (101, clean_rows[3][1] + " postscript", None),
        (
            102,
            " ".join(generate_varied_words(102, 88) + generate_varied_words(900, 12)),
            "books",
        ),
        (103, "spam " * 100, "books"),
        *((200 + n, text, "odd") for n, text in enumerate(EDGE_CASE_TEXTS)),
    ]
    docs = documents(spark, clean_rows + dirty_rows, SCHEMA).withColumns(
        {name: lit(name) for name in RESULT_COLUMNS}
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    corpus_pipeline.main([data_dir, f"{data_dir}/shards"], spark)
    result_df = spark.read.parquet(f"{data_dir}/shards")
    rows = result_df.collect()

    assert result_df.columns == [*docs.columns, "slot", "shard", "part"]
    assert all(
        row[name] == name for row in rows for name in (*EXTRA_COLUMNS, *RESULT_COLUMNS)
    )
    copy_counts = Counter(tuple(row)[:3] for row in rows)
    assert set(copy_counts) <= set(clean_rows) and {
        copy_counts[row] for row in clean_rows[:20]
    } == {2, 3}
    assert Counter(row.source for row in rows) == {"books": 50, None: 20}
    assert len({(row.shard, row.slot) for row in rows}) == len(rows)


def test_empty_corpus_returns_no_rows(spark, data_dir):
    docs = documents(spark, [], SCHEMA)
    docs.write.parquet(f"{data_dir}/documents.parquet")
    result_df = corpus_pipeline.run(spark, data_dir)
    assert (
        result_df.columns == [*docs.columns, "shard", "slot"]
        and result_df.collect() == []
    )


def test_sharding_colocates_similar_documents_retained_after_dedup(spark, data_dir):
    rows = [
        (
            n,
            " ".join(
                generate_varied_words(n // 2, 80) + generate_varied_words(1000 + n, 20)
            ),
            "books",
        )
        for n in range(480)
    ]
    stages = dict(corpus_pipeline.STAGES)
    deduplicated_df = stages["near_dedup"](
        spark, documents(spark, rows, SCHEMA), data_dir
    ).localCheckpoint()
    shard_by_doc_id = {
        row.doc_id: row.shard
        for row in stages["sharding"](spark, deduplicated_df, data_dir).collect()
    }
    assert len(shard_by_doc_id) == len(rows)
    # Random assignment would colocate about 10 of the 240 pairs.
    assert (
        sum(
            shard_by_doc_id[n] == shard_by_doc_id[n + 1] for n in range(0, len(rows), 2)
        )
        > 80
    )
