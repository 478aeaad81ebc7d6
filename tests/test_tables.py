"""Test table storage under failures and retries, and the shared directory for intermediate results."""

import math
from contextlib import contextmanager
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest

from skyledger.plans.maintain import MonthlySummaryStore
from skyledger.schema import MEASURES
from skyledger.session import (
    _local_folder,
    materialize,
    shared_folder,
    create_small_dataframe,
    staged,
)
from skyledger.sources.files import HadoopFiles
from skyledger.sources.run_log import RunLog
from skyledger.sources.tables import CsvTable, KeyedTable, Table
from tests.comparison import assert_same_rows, get_physical_plan
from tests.samples import Stopped


def read_sorted_ids(table):
    return sorted(row.id for row in table.read().collect())


def test_failed_replace_preserves_existing_rows(spark, tmp_path, stop_before_commit):
    table = Table(spark, f"{tmp_path}/numbers")
    table.replace(spark.range(2))
    stop_before_commit("numbers")
    with pytest.raises(Stopped):
        table.replace(spark.range(5, 7))
    assert read_sorted_ids(table) == [0, 1]
    table.replace(spark.range(5, 7))
    assert read_sorted_ids(table) == [5, 6]
    assert table.superseded_folders() == [
        f"{table.path}/_versions/commit={commit_id}/label=all" for commit_id in (1, 2)
    ]


def test_append_is_idempotent_per_label(spark, tmp_path, stop_before_commit):
    table = Table(spark, f"{tmp_path}/numbers")
    stop_before_commit("numbers")
    with pytest.raises(Stopped):
        table.append(spark.range(2), "monday")
    assert not table.exists()
    for label in ("monday", "monday", "tuesday"):
        table.append(spark.range(2), label)
    assert read_sorted_ids(table) == [0, 0, 1, 1]


def test_upserts_apply_in_order_and_survive_compaction_and_expiry(spark, tmp_path):
    table = KeyedTable(
        spark, f"{tmp_path}/numbers", ["id"], sort_by=["id"], max_upserts=3
    )
    expected = {}
    for batch in range(5):
        table.upsert(
            spark.range(batch, 2 * batch + 2).selectExpr("id", f"{batch} AS batch"),
            f"batch-{batch}",
        )
        expected |= dict.fromkeys(range(batch, 2 * batch + 2), batch)
        assert sorted(table.read().collect()) == sorted(expected.items())

    assert len(table.superseded_folders()) == 4
    for folder in table.superseded_folders():
        for part_file in Path(folder).glob("part-*"):
            part_file.unlink()
    table.upsert(spark.range(9).selectExpr("id", "-1 AS batch"), "batch-0")
    assert sorted(table.matching(spark.range(3, 6)).collect()) == [
        (3, 3),
        (4, 4),
        (5, 4),
    ]


def create_five_year_df(spark):
    return spark.range(1826 * 100).selectExpr(
        "id DIV 1826 AS city",
        "date_add(DATE '2021-01-01', int(id % 1826)) AS date",
        "xxhash64(id) AS value",
    )


@contextmanager
def files_of(spark, rows):
    spark.conf.set("spark.sql.files.maxRecordsPerFile", rows)
    try:
        yield
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")


def get_scanned_row_count(executed_df):
    plan = executed_df._jdf.queryExecution().executedPlan().executedPlan().plan()
    return plan.collectLeaves().head().metrics().apply("numOutputRows").value()


def test_lookup_of_widely_separated_dates_uses_data_skipping(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["city", "date"], sort_by=["date"])
    with files_of(spark, rows=10_000):
        table.upsert(create_five_year_df(spark), "history")
    matched_df = table.matching(
        create_small_dataframe(
            spark,
            [(1, date(2021, 2, 3)), (2, date(2025, 12, 31))],
            "city long, date date",
        )
    )
    assert len(matched_df.collect()) == 2
    assert 0 < get_scanned_row_count(matched_df) <= 20_000


def test_lookup_for_corrections_in_every_month_uses_data_skipping(spark, tmp_path):
    measure_exprs = [f"1D AS {name}" for name in MEASURES]
    year_df = create_five_year_df(spark).where("year(date) = 2021")
    daily_df = year_df.selectExpr(
        "string(city) AS city", "date", "value AS row_id", *measure_exprs
    )
    store = MonthlySummaryStore(spark, str(tmp_path), ("days",))
    with files_of(spark, rows=300):
        store.replace_days(daily_df, "history")
    matched_df = store.days_behind(
        daily_df.where("city = string(month(date)) AND day(date) = 1")
    )
    assert len(matched_df.collect()) == 365
    assert 365 <= get_scanned_row_count(matched_df) <= daily_df.count() / 4


def test_small_upserts_avoid_rewriting_base_and_listing_old_commits(
    spark, tmp_path, monkeypatch
):
    table = KeyedTable(spark, str(tmp_path), ["city", "date"])
    table.upsert(create_five_year_df(spark), "history")
    (base_folder,) = table.current_folders()
    for i in range(17):
        table.upsert(
            create_small_dataframe(
                spark,
                [(i % 9, date(2021, 1, 1), i)],
                "city long, date date, value long",
            ),
            f"fix-{i}",
        )

    glob_calls, original_glob = [], HadoopFiles.glob
    monkeypatch.setattr(
        HadoopFiles,
        "glob",
        lambda fs, pattern: glob_calls.append(pattern) or original_glob(fs, pattern),
    )
    assert (
        table.current_folders()[0] == base_folder
        and len(glob_calls) == 3
        and "commit=*" not in str(glob_calls)
    )
    corrected_df = table.read().where("date = '2021-01-01' AND city < 9")
    assert sorted(row.value for row in corrected_df.collect()) == [*range(8, 17)]


def test_lookup_finds_dates_in_julian_gregorian_cutover_gap(spark, tmp_path):
    dates_df = create_small_dataframe(spark, [(date(1582, 10, 10),)], "date date")
    table = KeyedTable(spark, str(tmp_path), ["date"], sort_by=["date"])
    table.upsert(dates_df, "old")
    matched_df = table.matching(dates_df)
    assert_same_rows(matched_df, dates_df)
    assert "GreaterThanOrEqual(date," in get_physical_plan(matched_df)


@pytest.mark.parametrize("header", [True, False])
def test_csv_round_trip_preserves_values(spark, tmp_path, header):
    # Synthetic city names that exercise CSV parsing edge cases.
    names = [
        "",
        None,
        " a ",
        'say "hi", twice',
        "two\r\nlines",
        "back\\slash\\",
        "#hash",
        "city",
        '"',
        "\t",
        "\r",
        "é",
    ]
    values = [
        math.nan,
        None,
        math.inf,
        -math.inf,
        -0.0,
        0.1 + 0.2,
        5e-324,
        1e308,
        1.0,
        2.0,
        3.0,
        4.0,
    ]
    schema = "city string, value double"
    df = create_small_dataframe(spark, zip(names, values), schema)
    table = CsvTable(spark, str(tmp_path), schema, header)
    table.replace(df)
    assert sorted(map(repr, table.read().collect())) == sorted(map(repr, df.collect()))


def test_append_rejects_path_traversal_in_label(spark, tmp_path):
    with pytest.raises(ValueError):
        Table(spark, str(tmp_path)).append(spark.range(1), "../elsewhere")


def test_stale_done_marker_does_not_mark_later_run_complete(spark, tmp_path):
    run_log = RunLog(spark, str(tmp_path))
    with run_log.attempt("monday"):
        assert not run_log.is_done()
    assert run_log.is_done()
    with pytest.raises(Stopped), run_log.attempt("tuesday"):
        raise Stopped
    assert (
        not run_log.is_done()
        and run_log.has_finished("monday")
        and not run_log.has_finished("tuesday")
    )


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    shared_dir = Path(urlparse(shared_folder(spark)).path)
    assert shared_dir.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    initial_paths = set(shared_dir.iterdir())
    with staged(spark.range(3)) as staged_df:
        assert_same_rows(staged_df, spark.range(3))
        assert len(set(shared_dir.iterdir()) - initial_paths) == 1
    assert set(shared_dir.iterdir()) == initial_paths
    materialize(spark.range(3))
    assert len(set(shared_dir.iterdir()) - initial_paths) == 1


def test_local_folder_rejects_cluster_master():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        _local_folder("yarn")


def test_staging_uses_requested_compression_codec(spark):
    with staged(spark.range(3), "zstd") as staged_df:
        assert_same_rows(staged_df, spark.range(3))
        assert {path.split(".")[-2] for path in staged_df.inputFiles()} == {"zstd"}
