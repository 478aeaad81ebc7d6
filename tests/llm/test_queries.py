"""End-to-end tests for the predefined queries on full tables."""

import hashlib
import zlib
from statistics import mean

import duckdb
import pytest

from skyledger.llm import queries, queries_sql
from skyledger.llm.queries import read_table
from tests.llm.corpora import documents


@pytest.mark.parametrize("name", ["benchmark_overlap", "repeated_passages"])
def test_query_matches_reference_sql(spark, small_dir, name):
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark"):
            conn.execute(f"CREATE VIEW {table} AS FROM '{small_dir}/{table}.parquet'")
        expected = conn.sql(getattr(queries_sql, name.upper()))
        result_df = getattr(queries, name)(spark, small_dir)
        assert result_df.columns == expected.columns and sorted(
            map(tuple, result_df.collect())
        ) == sorted(expected.fetchall())


def test_language_id_accuracy_on_held_out_documents(spark, medium_dir):
    predictions_df = queries.document_languages(spark, medium_dir).join(
        read_table(spark, medium_dir, "documents"), "doc_id"
    )
    rows = predictions_df.select("doc_id", "held_out", "lang", "lang_pred").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert mean(row.lang == row.lang_pred for row in rows if row.held_out) > 0.97


def test_quality_rules_agree_with_labels(spark, medium_dir):
    rows = (
        queries.document_quality(spark, medium_dir)
        .join(read_table(spark, medium_dir, "labels"), "doc_id")
        .collect()
    )
    assert not any(row.kept for row in rows if row.base_failed)
    assert (
        mean(
            row.kept
            for row in rows
            if row.quality and not row.toxic and not row.base_failed
        )
        > 0.98
    )
    assert mean(row.kept for row in rows if not row.quality) < 0.05


def test_perplexity_filter_rejects_unseen_junk(spark, medium_dir):
    scored_df = queries.document_perplexities(spark, medium_dir).join(
        read_table(spark, medium_dir, "documents"), "doc_id"
    )
    rows = scored_df.join(
        read_table(spark, medium_dir, "labels"), "doc_id", "left_anti"
    ).collect()
    junk_flags = [
        any(marker in row.text for marker in ("###", "!! ", " | ")) for row in rows
    ]
    assert mean(row.kept for row, is_junk in zip(rows, junk_flags) if is_junk) < 0.25
    assert (
        mean(row.kept for row, is_junk in zip(rows, junk_flags) if not is_junk) > 0.95
    )


def test_secret_findings_are_serialized_and_hashed(spark, tmp_path):
    # Fake credentials.
    docs = documents(
        spark, [(1, f"token={'a1' * 16} q8Zr2LxV0mKp7TnB4wYc9HdS"), (2, None)]
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    base_findings = "assign:0:38,hex:6:38"
    assert sorted(
        map(tuple, queries.document_secrets(spark, str(tmp_path)).collect())
    ) == [
        (
            1,
            1,
            0,
            1,
            hashlib.sha256(base_findings.encode()).hexdigest(),
            f"{base_findings},random:39:63",
        ),
        (2, 0, 0, 0, hashlib.sha256(b"").hexdigest(), ""),
    ]


def test_assignment_span_starts_at_key_and_requires_min_value_length(spark, tmp_path):
    # Fake credentials.
    docs = documents(
        spark, [(1, "😀 Api_Key = '12345678' password=1234567 AKIAMADEUP123456")]
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    base_findings = "assign:2:21,access:40:56"
    results = queries.document_secrets(spark, str(tmp_path)).collect()
    assert results == [
        (1, 1, 1, 0, hashlib.sha256(base_findings.encode()).hexdigest(), base_findings)
    ]
