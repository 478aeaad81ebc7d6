"""End-to-end CLI tests, from CSV ingestion to dashboard pages."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from skyledger.cli import main
from skyledger.models import forecasts
from skyledger.plans.publish import summaries_folder
from skyledger.schema import DAY_COLUMNS
from skyledger.sources.run_log import RunLog
from skyledger.sources.tables import Table
from tests import samples


@pytest.fixture
def run(spark, capsys):
    def run_command(*args, status=0):
        assert main([str(arg) for arg in args], spark) == status
        return capsys.readouterr().out

    return run_command


def write_csv(path, rows, header=()):
    path.parent.mkdir(exist_ok=True)
    path.write_text(
        "\n".join(
            [
                *header,
                *(samples.csv_line(row[name] for name in DAY_COLUMNS) for row in rows),
            ]
        )
    )


def test_csv_to_dashboard_end_to_end(run, tmp_path):
    city = "Elm, North Bank"
    warehouse = tmp_path / "warehouse"
    rows = samples.generate_clean_observations([city], 13, date(2025, 12, 22))
    write_csv(
        tmp_path / "old" / "history.csv", rows[:10], header=[",".join(DAY_COLUMNS)]
    )
    write_csv(tmp_path / "landed" / "day.csv", rows[10:11])
    input_dir = samples.write_inputs(
        tmp_path / "inputs",
        cities=[{"city": city, "lat": 20.0, "lon": 75.0}],
        api_responses=[samples.build_api_response(1, rows[11:12])],
        new_observations=rows[12:],
    )

    run("import-history", tmp_path / "old", warehouse / "history")
    run("append", tmp_path / "landed", warehouse / "history")
    run(
        "requests",
        f"{input_dir}/cities.parquet",
        warehouse / "history",
        tmp_path / "calls",
        "--day",
        "2026-01-03",
    )
    (query_string,) = pq.read_table(tmp_path / "calls")["query_string"].to_pylist()
    assert query_string.endswith("start_date=2026-01-02&end_date=2026-01-03")

    run("page", warehouse, "yearly", city, status=1)
    run("daily", f"{input_dir}/api_responses.parquet", warehouse, "2026-01-02")
    assert run("page", warehouse, "yearly", city).count(city) == 2

    run(
        "clean-new",
        f"{input_dir}/new_observations.parquet",
        warehouse / "history",
        warehouse / "cleaned",
    )
    run("sql", warehouse, "SELECT date FROM weather", "--output", tmp_path / "dates")
    assert sorted(pq.read_table(tmp_path / "dates")["date"].to_pylist()) == [
        row["date"] for row in rows[2:]
    ]

    run(
        "export-history",
        warehouse / "history",
        tmp_path / "exported" / "observations.parquet",
    )
    exported = pq.read_table(tmp_path / "exported" / "observations.parquet").sort_by(
        "row_id"
    )
    assert exported.select(DAY_COLUMNS).to_pylist() == [
        {name: row[name] for name in DAY_COLUMNS} for row in rows
    ]
    assert city in run("query", "latest_observations", tmp_path / "exported")

    run("summarise", warehouse / "cleaned", warehouse / "summaries")
    assert run("superseded", warehouse / "summaries" / "yearly").endswith(
        "commit=1/label=2026-01-02\n"
    )


def test_quality_gate_sets_exit_status(run, odd_dir, empty_dir):
    run("gate", f"{odd_dir}/observations.parquet", status=1)
    assert "'passed': True" in run("gate", f"{empty_dir}/observations.parquet")


def test_runs_queries_and_streams_by_name(run, spark, odd_dir, tmp_path):
    assert "wind_direction_10m_dominant" in run("query", "null_profile", odd_dir)
    run("stream", "stream_current_conditions", odd_dir, tmp_path)
    assert Table(spark, f"{tmp_path}/current").labels() == ["batch-0"]


def test_page_prints_all_rows(run, spark, tmp_path):
    weekly_df = spark.range(1300).selectExpr(
        "'Ash' AS city", "id DIV 52 AS year", "id % 52 AS week_of_year"
    )
    with RunLog(spark, str(tmp_path)).attempt("run"):
        Table(spark, f"{summaries_folder(str(tmp_path))}/weekly").replace(weekly_df)
    assert run("page", tmp_path, "weekly", "Ash").count("Ash") == 1300


def test_saved_models_can_be_overwritten_and_reused_without_training(
    run, tmp_path, monkeypatch
):
    input_dir = samples.write_inputs(
        tmp_path / "inputs",
        observations=samples.generate_clean_observations(["Ash"], 20),
    )
    for _ in range(2):
        expected_output = run(
            "query", "tomorrow_outlook", input_dir, "--keep", tmp_path / "models"
        )
    for function_name in ("train_temperature_model", "train_rain_model"):
        monkeypatch.setattr(forecasts, function_name, None)
    assert (
        run("outlook", f"{input_dir}/observations.parquet", tmp_path / "models")
        == expected_output
    )
