"""Check that each stream matches its reference SQL regardless of row order, micro-batch boundaries and restarts."""

import os
import random
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from skyledger.queries.catalogue import STREAMS
from skyledger.schema import INPUT_TYPES
from skyledger.sources.inputs import stream_input
from skyledger.sources.raw_history import RawHistory
from skyledger.sources.tables import Table
from skyledger.streaming.ingest import append_landed_files
from skyledger.streaming.serving import update_lag_features
from tests.comparison import assert_same_table, run_sql, load_reference_sql

# Stream name -> (source table, output table whose commit is made to fail).
SOURCES = {
    "stream_day_files": ("day_file_lines", "latest"),
    "stream_response_ingest": ("api_responses", "ledger"),
    "stream_current_conditions": ("new_observations", "current"),
    "stream_monthly_summary": ("new_observations", "months"),
    "stream_weekly_extremes": ("observations", "late_rows"),
    "stream_lag_features": ("new_observations", "days"),
    "stream_outlier_alerts": ("new_observations", "alerts"),
    "stream_day_readiness": ("new_observations", "status"),
}

# Each stream's append-only tables, mapped to SQL that returns the same number of rows.
SIDE_TABLES = {
    "stream_day_files": {"raw": load_reference_sql("parse_day_files")},
    "stream_response_ingest": {
        "rows": load_reference_sql("fetch_to_day_file"),
        "failed_responses": load_reference_sql("response_failures"),
    },
    "stream_weekly_extremes": {
        "late_rows": f"SELECT unnest(range(late_rows)) FROM ({load_reference_sql('stream_weekly_extremes')})"
    },
}


def land_in_batches(source_dir, data_dir, table_name, parts):
    """Copy the other input tables, then write `table_name` in random row order, one part file per iteration."""
    (data_dir / f"{table_name}.parquet").mkdir(parents=True)
    for other_table in INPUT_TYPES.keys() - {table_name}:
        shutil.copyfile(
            f"{source_dir}/{other_table}.parquet", data_dir / f"{other_table}.parquet"
        )
    table = pq.read_table(f"{source_dir}/{table_name}.parquet")
    shuffled_indices = random.Random(2).sample(range(table.num_rows), table.num_rows)
    for part in range(parts):
        pq.write_table(
            table.take(shuffled_indices[part::parts]),
            data_dir / f"{table_name}.parquet" / f"{part}.parquet",
        )
        yield part


@pytest.mark.parametrize("name", STREAMS)
def test_recovers_from_failure_without_data_loss_or_duplicates(
    spark, odd_dir, tmp_path, stop_before_commit, name
):
    source_table, failing_table = SOURCES[name]
    data_dir = tmp_path / "data"
    output_dir = str(tmp_path / "output")
    for part in land_in_batches(odd_dir, data_dir, source_table, parts=3):
        if part == 1:
            stop_before_commit(failing_table)
            with pytest.raises(StreamingQueryException, match="Stopped"):
                STREAMS[name](spark, str(data_dir), output_dir)
        else:
            result_df = STREAMS[name](spark, str(data_dir), output_dir)

    assert_same_table(result_df.toArrow(), run_sql(load_reference_sql(name), odd_dir))
    for table, sql in SIDE_TABLES.get(name, {}).items():
        assert (
            Table(spark, f"{output_dir}/{table}").read().count()
            == run_sql(sql, odd_dir).num_rows
            > 0
        )


def test_backlog_is_processed_in_multiple_micro_batches(spark, small_dir, tmp_path):
    parts = list(
        land_in_batches(small_dir, tmp_path / "data", "new_observations", parts=4)
    )
    stream_df = stream_input(
        spark, str(tmp_path / "data"), "new_observations", batch_bytes=1
    )
    features_table = update_lag_features(stream_df, str(tmp_path / "output"))
    assert features_table.labels() == [f"batch-{part}" for part in parts]
    assert_same_table(
        features_table.read().drop("row_id").toArrow(),
        run_sql(load_reference_sql("stream_lag_features"), small_dir),
    )


def test_landed_csv_files_are_ingested_exactly_once_regardless_of_age(
    spark, tmp_path, stop_before_commit
):
    landing_dir = tmp_path / "landing"
    history_dir = str(tmp_path / "history")
    landing_dir.mkdir()
    (landing_dir / "monday.csv").write_text("Ash,2026-01-05\nElm,2026-01-05\n")
    append_landed_files(spark, str(landing_dir), history_dir)

    (landing_dir / "last year.csv").write_text("Oak,2025-01-05\n")
    os.utime(landing_dir / "last year.csv", (1e9, 1e9))
    stop_before_commit("rows")
    with pytest.raises(StreamingQueryException, match="Stopped"):
        append_landed_files(spark, str(landing_dir), history_dir)
    for _ in range(2):
        append_landed_files(spark, str(landing_dir), history_dir)

    history_df = RawHistory(spark, history_dir).read().orderBy("arrival", "row_id")
    assert [row.city for row in history_df.collect()] == ["Ash", "Elm", "Oak"]


def test_overwritten_file_is_ingested_once_per_content_change(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    history_dir = str(tmp_path / "history")
    landing_dir.mkdir()
    for cities in (["Ash", "Elm"], ["Elm", "Ash"], ["Elm", "Ash"]):
        (landing_dir / "the day.csv").write_text(
            "".join(f"{city},2026-01-05\n" for city in cities)
        )
        append_landed_files(spark, str(landing_dir), history_dir)
    history_df = RawHistory(spark, history_dir).read().orderBy("arrival", "row_id")
    assert [row.city for row in history_df.collect()] == ["Ash", "Elm", "Elm", "Ash"]
