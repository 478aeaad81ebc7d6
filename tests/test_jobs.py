"""Test batch job outputs, including their state after quality gate failures, crashes and reruns."""

from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.ml.feature import (
    MinMaxScaler,
    OneHotEncoder,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql.functions import lit

from skyledger.operators.quality import (
    QualityGateError,
    enforce_quality_gate,
    find_impossible_readings,
)
from skyledger.operators.summaries import PUBLISHED_SUMMARIES
from skyledger.plans import daily, publish
from skyledger.plans.clean import FitArtifacts, clean_history, get_processed_table
from skyledger.plans.clean_new import clean_new_rows
from skyledger.plans.maintain import (
    DayHistory,
    MonthlySummaryStore,
    quarantine_rows,
    write_repaired_history,
)
from skyledger.plans.publish import (
    Dashboard,
    NotReadyError,
    read_summaries,
    summaries_folder,
    write_summaries,
)
from skyledger.queries.catalogue import QUERIES
from skyledger.schema import DAY_KEY, FEATURES, MAX_TEMP, MEASURES, MIN_TEMP
from skyledger.sources.inputs import read_input, read_observations
from skyledger.sources.raw_history import RawHistory
from skyledger.sources.run_log import RunLog
from skyledger.sources.tables import Table
from tests import samples
from tests.comparison import (
    assert_same_rows,
    assert_same_table,
    get_physical_plan,
    run_sql,
    load_reference_sql,
)


def scorching(spark, num_days):
    """Create observations with so many out-of-range temperatures that outlier capping leaves them unchanged."""
    rows = [
        {**row, MAX_TEMP: 70.0}
        for row in samples.generate_clean_observations(["Oven"], num_days)
    ]
    return samples.create_dataframe(spark, "observations", rows)


@pytest.fixture(scope="module")
def cleaned(spark, odd_dir, tmp_path_factory):
    """Clean the dirty observations. Return the output directory, which also holds raw ``history``, and the result."""
    output_dir = str(tmp_path_factory.mktemp("cleaned"))
    RawHistory(spark, f"{output_dir}/history").append(
        read_observations(spark, odd_dir), "import"
    )
    return output_dir, clean_history(spark, f"{output_dir}/history", output_dir)


def test_city_encoding_matches_spark_ml(spark, odd_dir, cleaned):
    _, cleaned_df = cleaned
    indexer = StringIndexer(inputCol="city", outputCol="index", handleInvalid="keep")
    indexed_df = indexer.fit(read_observations(spark, odd_dir)).transform(cleaned_df)
    # OneHotEncoder rejects the empty city name in the dirty data, so pass it only the category count.
    num_categories = len(indexed_df.schema["index"].metadata["ml_attr"]["vals"])
    indexed_df = indexed_df.withMetadata(
        "index", {"ml_attr": {"type": "nominal", "num_vals": num_categories}}
    )
    encoded = (
        OneHotEncoder(inputCol="index", outputCol="vector")
        .fit(indexed_df)
        .transform(indexed_df)
        .collect()
    )
    assert encoded and all(
        (row.city_index, row.city_vector) == (row["index"], row.vector)
        for row in encoded
    )


def test_feature_scaling_matches_spark_ml(cleaned):
    _, cleaned_df = cleaned
    assembled_df = VectorAssembler(inputCols=FEATURES, outputCol="plain").transform(
        cleaned_df
    )
    scaled_df = (
        MinMaxScaler(inputCol="plain", outputCol="scaled")
        .fit(assembled_df)
        .transform(assembled_df)
    )
    expected_df = scaled_df.select(
        "row_id", vector_to_array("scaled").alias("scaled_features")
    )
    assert_same_rows(cleaned_df.select("row_id", "scaled_features"), expected_df)


def test_cleaning_writes_reports_and_quarantines_null_keys(spark, odd_dir, cleaned):
    output_dir, _ = cleaned
    sql_by_table = {
        "reports/nulls": load_reference_sql("null_profile"),
        "reports/outliers": load_reference_sql("outlier_recount"),
        "reports/rows_per_city": "SELECT city, count(*) AS row_count FROM observations WHERE city NOTNULL GROUP BY 1",
        "fit/fences": load_reference_sql("exact_fences"),
        "quarantine": "SELECT * EXCLUDE (ingested_at) FROM observations WHERE city IS NULL OR date IS NULL",
    }
    for name, sql in sql_by_table.items():
        expected = run_sql(sql, odd_dir)
        assert_same_table(
            Table(spark, f"{output_dir}/{name}")
            .read()
            .select(*expected.column_names)
            .toArrow(),
            expected,
        )


def test_new_rows_are_appended_once_regardless_of_batching(
    spark, odd_dir, cleaned, short_slices
):
    output_dir, existing_df = cleaned
    feed_df = read_input(spark, odd_dir, "new_observations")
    expected = run_sql(load_reference_sql("preprocess_new_rows"), odd_dir)
    clean_new_rows(
        feed_df.where("hash(row_id) > 0"), f"{output_dir}/history", output_dir
    )
    for batch_df in (feed_df.where("hash(row_id) <= 0"), feed_df):
        appended_df = clean_new_rows(batch_df, f"{output_dir}/history", output_dir)
        assert_same_table(
            appended_df.select(*expected.column_names).toArrow(), expected
        )
    assert (
        get_processed_table(spark, output_dir).read().count()
        == existing_df.count() + expected.num_rows
    )


def test_new_rows_are_not_lost_or_duplicated_across_full_refresh(spark, tmp_path):
    history_dir = f"{tmp_path}/history"
    output_dir = f"{tmp_path}/cleaned"
    observations_df = samples.create_dataframe(
        spark, "observations", samples.generate_clean_observations(["Ash"], 8)
    )
    RawHistory(spark, history_dir).append(observations_df.where("row_id < 6"), "import")
    for expected_count in (4, 6):
        assert clean_history(spark, history_dir, output_dir).count() == expected_count
        clean_new_rows(observations_df.where("row_id >= 6"), history_dir, output_dir)
        assert sorted(
            row.row_id
            for row in get_processed_table(spark, output_dir).read().collect()
        ) == [*range(2, 8)]


def test_retried_run_includes_rows_appended_by_later_run(
    spark, tmp_path, stop_before_commit, monkeypatch
):
    warehouse = str(tmp_path)
    rows = samples.generate_clean_observations(["Ash"], 7, date(2025, 12, 26))
    RawHistory(spark, daily.history_folder(warehouse)).append(
        samples.create_dataframe(spark, "observations", rows[:5]), "import"
    )
    monday_df, tuesday_df = (
        samples.create_dataframe(
            spark, "api_responses", [samples.build_api_response(1, [row])]
        )
        for row in rows[5:]
    )
    monkeypatch.setattr(daily, "RETRIES", 0)
    for responses_df, run_id, failing_table in (
        (monday_df, "monday", "weekly"),
        (tuesday_df, "tuesday", "processed"),
    ):
        stop_before_commit(failing_table)
        with pytest.raises(samples.Stopped):
            daily.run_daily_pipeline(responses_df, warehouse, run_id)
    daily.run_daily_pipeline(monday_df, warehouse, "monday")
    assert [
        row.year for row in Dashboard(spark, warehouse).page("yearly", "Ash").collect()
    ] == [2025, 2026]


def test_direct_parquet_readers_never_see_superseded_or_rejected_rows(spark, tmp_path):
    for num_days in (3, 2):
        valid_df = samples.create_dataframe(
            spark,
            "observations",
            samples.generate_clean_observations(["Ash"], num_days),
        )
        path = publish.validate_and_publish(valid_df, str(tmp_path))
    with pytest.raises(QualityGateError):
        publish.validate_and_publish(scorching(spark, 5), str(tmp_path))
    assert (
        Table(spark, str(tmp_path)).current_folders() == [path]
        and pq.read_table(path).num_rows == 2
    )
    with pytest.raises(AnalysisException):
        spark.read.parquet(str(tmp_path))


VALID_OBSERVATION = dict(
    zip(MEASURES, [30.0, 20.0, 32.0, 21.0, 5.0, 4.0, 61, 10.0, 25.0, 180]), city="Ash"
)


def test_sentinel_value_is_detected_in_any_measure_when_others_are_null(spark):
    rows = [{name: value} for name in MEASURES for value in (999, -99)]
    df = samples.create_dataframe(
        spark,
        "observations",
        [*rows, VALID_OBSERVATION, {MAX_TEMP: 56.7, MIN_TEMP: -89.2}],
    )
    assert [
        "stand_in" in row.reasons for row in find_impossible_readings(df).collect()
    ] == [True] * len(rows)


def test_repairs_log_each_changed_value(spark, tmp_path):
    # A synthetic row in Fahrenheit, with a misspelt city, swapped air temperatures and a sentinel value.
    bad_row = {
        **VALID_OBSERVATION,
        **dict(zip(MEASURES, [68.0, 86.0, 95.0, 999.9])),
        "city": " ash",
        "row_id": 2,
    }
    rows = [
        {**row, "date": date(2025, 1, 1)}
        for row in ({**VALID_OBSERVATION, "row_id": 1}, bad_row)
    ] + [{"row_id": 3}]
    cities_df = samples.create_dataframe(
        spark, "cities", [{"city": "Ash", "lat": 0.0, "lon": 0.0}]
    )
    (repaired_row,) = write_repaired_history(
        samples.create_dataframe(spark, "observations", rows), cities_df, str(tmp_path)
    ).collect()

    assert repaired_row.repairs == ["renamed", "converted", "blanked", "swapped"]
    assert {
        tuple(row) for row in Table(spark, f"{tmp_path}/changes").read().collect()
    } == {
        (2, "city", " ash", "Ash"),
        (2, MAX_TEMP, "68.0", "30.0"),
        (2, MIN_TEMP, "86.0", "20.0"),
        (2, "apparent_temperature_max", "95.0", "35.0"),
        (2, "apparent_temperature_min", "999.9", None),
    }
    assert [
        row.row_id for row in Table(spark, f"{tmp_path}/quarantine").read().collect()
    ] == [3]


def test_quality_gate_failure_preserves_processed_table_and_fit_artifacts(
    spark, tmp_path
):
    history_dir = f"{tmp_path}/history"
    output_dir = f"{tmp_path}/cleaned"
    history = RawHistory(spark, history_dir)
    history.append(
        samples.create_dataframe(
            spark, "observations", samples.generate_clean_observations(["Ash"], 6)
        ),
        "sound",
    )
    clean_history(spark, history_dir, output_dir, "sound")
    history.append(scorching(spark, 30), "faulty")
    with pytest.raises(QualityGateError, match="invalid_temp"):
        clean_history(spark, history_dir, output_dir, "faulty")
    assert [
        row.city for row in get_processed_table(spark, output_dir).read().collect()
    ] == ["Ash"] * 4
    assert all(
        table.labels() == ["sound"]
        for table in vars(FitArtifacts(spark, output_dir)).values()
    )


def test_quality_gate_reports_first_failed_check(spark):
    with pytest.raises(QualityGateError, match="null_critical"):
        enforce_quality_gate(
            scorching(spark, 2).withColumn(MIN_TEMP, lit(None).cast("double"))
        )
    assert enforce_quality_gate(
        scorching(spark, 2).withColumns({MAX_TEMP: lit(60.0), MIN_TEMP: lit(-10.0)})
    ).passed


def test_every_row_is_either_clean_or_quarantined(spark, odd_dir, tmp_path):
    observations_df = read_observations(spark, odd_dir)
    quarantined_df = quarantine_rows(observations_df, str(tmp_path))
    clean_df = Table(spark, f"{tmp_path}/clean").read()
    assert_same_rows(
        clean_df.unionByName(quarantined_df.drop("reasons")), observations_df
    )
    assert enforce_quality_gate(clean_df).passed


def test_summaries_are_overwritten_and_stored_sorted(
    spark, odd_dir, small_dir, tmp_path
):
    for data_dir in (odd_dir, small_dir):
        write_summaries(read_observations(spark, data_dir), str(tmp_path))
    for name, summary in PUBLISHED_SUMMARIES.items():
        (commit_dir,) = Table(spark, f"{tmp_path}/{name}").current_folders()
        actual = pa.concat_tables(
            pq.ParquetFile(part).read()
            for part in sorted(Path(commit_dir).glob("part-*"))
        )
        assert_same_table(
            actual,
            run_sql(
                load_reference_sql(name if "season" in name else f"{name}_summary"),
                small_dir,
            ),
        )
        assert actual == actual.sort_by(
            [(key, "ascending") for key in ("city", *summary.period)]
        )


def test_dashboard_page_pushes_down_filters_and_sorts_in_display_order(
    spark, odd_dir, tmp_path
):
    dashboard = Dashboard(spark, str(tmp_path))
    with RunLog(spark, str(tmp_path)).attempt("run"):
        write_summaries(
            read_observations(spark, odd_dir), summaries_folder(str(tmp_path))
        )
        with pytest.raises(NotReadyError):
            dashboard.page("yearly", samples.SKEWED_CITY)
    page_df = dashboard.page("seasonal_wind", samples.SKEWED_CITY, 2024)
    assert "EqualTo(city,Busy), EqualTo(year,2024)" in get_physical_plan(page_df)
    assert [row.season for row in page_df.collect()] == [
        "Winter",
        "Summer",
        "Monsoon",
        "Post-Monsoon",
    ]
    assert_same_table(
        dashboard.choices().toArrow(),
        run_sql(load_reference_sql("dashboard_selectors"), odd_dir),
    )


def test_daily_run_recovers_from_crash_in_every_stage(
    spark, odd_dir, tmp_path, stop_before_commit, monkeypatch
):
    warehouse = str(tmp_path)
    responses_df = read_input(spark, odd_dir, "api_responses")
    history = RawHistory(spark, daily.history_folder(warehouse))
    history.append(read_observations(spark, odd_dir), "import")
    monkeypatch.setattr(daily, "RETRIES", 0)
    for failing_table in ("day_file", "history/rows", "processed", "weekly"):
        stop_before_commit(failing_table)
        with pytest.raises(samples.Stopped):
            daily.run_daily_pipeline(responses_df, warehouse, "monday")
        with pytest.raises(NotReadyError):
            Dashboard(spark, warehouse).charts(
                read_input(spark, odd_dir, "dashboard_requests")
            )
    for _ in range(2):
        daily.run_daily_pipeline(responses_df, warehouse, "monday")

    assert RunLog(spark, warehouse).is_done()
    fetched_count = run_sql(load_reference_sql("fetch_to_day_file"), odd_dir).num_rows
    assert (
        history.read().count()
        == read_observations(spark, odd_dir).count() + fetched_count
    )
    expected = run_sql(load_reference_sql("daily_run"), odd_dir)
    assert expected.num_rows
    assert_same_table(
        read_summaries(spark, summaries_folder(warehouse))["yearly"].toArrow(), expected
    )


def test_quality_gate_failure_aborts_daily_run_without_retry(
    spark, tmp_path, monkeypatch
):
    warehouse = str(tmp_path)
    RawHistory(spark, daily.history_folder(warehouse)).append(
        scorching(spark, 9), "import"
    )
    monkeypatch.setattr(
        daily.log,
        "warning",
        lambda *args, **kwargs: pytest.fail("The stage was retried"),
    )
    with pytest.raises(QualityGateError):
        daily.run_daily_pipeline(
            samples.create_dataframe(spark, "api_responses", []), warehouse, "monday"
        )
    assert (
        not RunLog(spark, warehouse).is_done()
        and not Path(summaries_folder(warehouse)).exists()
    )
    assert not get_processed_table(spark, daily.cleaned_folder(warehouse)).exists()


@pytest.mark.parametrize(
    "name, row_count", [("preprocess_history", 7), ("daily_run", 0)]
)
def test_rejected_rows_can_be_inspected_but_are_not_summarised(
    spark, tmp_path, name, row_count
):
    data_dir = samples.write_inputs(
        tmp_path, observations=scorching(spark, 9).toArrow().to_pylist()
    )
    actual = QUERIES[name](spark, data_dir).toArrow()
    assert actual.num_rows == row_count
    assert_same_table(actual, run_sql(load_reference_sql(name), data_dir))


def test_stage_is_retried_three_times():
    failures = []

    def flaky_stage():
        if failures:
            raise failures.pop()

    failures += [OSError()] * 3
    daily.run_stage(flaky_stage, retry_delay=0)
    failures += [OSError()] * 5
    with pytest.raises(OSError):
        daily.run_stage(flaky_stage, retry_delay=0)
    assert len(failures) == 1


def test_merge_recovers_from_crash_and_is_idempotent(
    spark, odd_dir, tmp_path, stop_before_commit
):
    history = DayHistory(spark, f"{tmp_path}/days")
    batch_df = read_input(spark, odd_dir, "new_observations")
    history.merge(read_observations(spark, odd_dir), "history")
    stop_before_commit("days")
    with pytest.raises(samples.Stopped):
        history.merge(batch_df, "monday")
    history.merge(batch_df, "monday")
    expected = run_sql(load_reference_sql("upsert_history"), odd_dir)
    assert_same_table(history.read_with_action("monday").toArrow(), expected)

    history.merge(batch_df, "again")
    rerun_result = history.read_with_action("again").toArrow()
    assert set(rerun_result["action"].to_pylist()) == {"kept", "unchanged"}
    assert_same_table(
        rerun_result.drop_columns("action"), expected.drop_columns("action")
    )


def test_correction_rewrites_only_its_month_and_recomputes_maximum(spark, tmp_path):
    def create_df(*readings):
        rows = [
            dict(zip(["row_id", *DAY_KEY, MAX_TEMP], (1, "Ash", *reading)))
            for reading in readings
        ]
        return samples.create_dataframe(spark, "observations", rows)

    store = MonthlySummaryStore(spark, str(tmp_path), ("highest_temp",))
    store.replace_days(
        create_df(
            (date(2025, 1, 1), 45.0), (date(2025, 1, 2), 30.0), (date(2025, 2, 1), 31.0)
        ),
        "history",
    )
    for label in ("correction", "again"):
        store.replace_days(create_df((date(2025, 1, 1), 25.0)), label)
        assert sorted(store.read().collect()) == [
            ("Ash", 2025, 1, 30.0),
            ("Ash", 2025, 2, 31.0),
        ]
    assert (
        Table(spark, f"{tmp_path}/months").read_with_commit(["correction"]).count() == 1
    )


def test_history_and_processed_table_are_compressed(cleaned):
    output_dir = Path(cleaned[0])
    assert {part.suffix for part in output_dir.glob("history/rows/**/part-*")} == {
        ".gz"
    }
    footers = map(pq.read_metadata, output_dir.glob("processed/**/part-*"))
    assert {footer.row_group(0).column(0).compression for footer in footers} == {"ZSTD"}
