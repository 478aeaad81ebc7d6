"""Check that jobs on a simulated large history match their reference SQL and avoid unnecessary shuffles."""

from datetime import timedelta

import pytest

from skyledger.operators import skew
from skyledger.queries.catalogue import QUERIES
from skyledger.schema import MAX_TEMP
from skyledger.sources.inputs import read_observations
from tests import samples
from tests.comparison import assert_same_table, run_sql, load_reference_sql
from tests.costs import costs


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 500)
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", -1)


@pytest.fixture(scope="module")
def long_dir(tmp_path_factory):
    """Write two years of data for 30 cities, with 1% of keys duplicated and another 1% corrected and refetched."""
    rows = samples.generate_clean_observations(
        [f"City {n}" for n in range(30)], 730, samples.NOON.date() - timedelta(730)
    )
    updates = [
        {**row, "row_id": len(rows) + n, MAX_TEMP: 31.5}
        for n, row in enumerate(rows[::50])
    ]
    return samples.write_inputs(
        tmp_path_factory.mktemp("long"),
        observations=rows + updates[::2],
        new_observations=updates[1::2],
        api_responses=[
            samples.build_api_response(n, [row]) for n, row in enumerate(updates[1::2])
        ],
    )


@pytest.fixture(scope="module")
def whole_shuffle(spark, long_dir):
    """Return the size in bytes of one full shuffle of the observations."""
    with costs(spark) as metrics:
        read_observations(spark, long_dir).repartition("city", "date").toArrow()
    return metrics.shuffled


def measure_and_check_costs(spark, query_name, data_dir):
    with costs(spark) as metrics:
        actual = QUERIES[query_name](spark, data_dir).toArrow()
    assert_same_table(actual, run_sql(load_reference_sql(query_name), data_dir))
    return metrics


def test_compaction_shuffles_only_duplicate_keys(spark, long_dir, whole_shuffle):
    assert (
        measure_and_check_costs(spark, "latest_observations", long_dir).shuffled
        < whole_shuffle / 2
    )


def test_compaction_with_hot_keys_matches_reference_sql(spark, odd_dir, short_slices):
    measure_and_check_costs(spark, "latest_observations", odd_dir)


def test_reconciliation_shuffles_only_fetched_days(spark, long_dir, whole_shuffle):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        assert (
            measure_and_check_costs(spark, "reconcile_responses", long_dir).shuffled
            < whole_shuffle / 4
        )
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_upsert_shuffles_history_only_for_clustering(spark, long_dir, whole_shuffle):
    assert (
        measure_and_check_costs(spark, "upsert_history", long_dir).shuffled
        < 1.6 * whole_shuffle
    )


def test_incremental_cleaning_shuffles_full_history_rows_only_for_clustering(
    spark, long_dir, whole_shuffle
):
    assert (
        measure_and_check_costs(spark, "preprocess_new_rows", long_dir).shuffled
        < 3 * whole_shuffle
    )


def test_three_publish_attempts_cost_less_than_one_full_shuffle(
    spark, long_dir, whole_shuffle
):
    assert (
        measure_and_check_costs(spark, "publish_for_plain_readers", long_dir).shuffled
        < whole_shuffle
    )


def test_weather_code_training_parallelism_scales_with_row_count(spark, long_dir):
    training_row_count = (
        read_observations(spark, long_dir).where("date < '2025-07-01'").count()
    )
    with costs(spark) as metrics:
        QUERIES["fill_weather_codes"](spark, long_dir)
    assert metrics.most_tasks >= training_row_count / skew.ROWS_PER_TASK


def test_outlook_feature_generation_parallelism_scales_with_row_count(spark, long_dir):
    with costs(spark) as metrics:
        assert (
            QUERIES["tomorrow_outlook"](spark, long_dir)
            .where("predicted_method = 'model'")
            .count()
            == 30
        )
    assert (
        metrics.most_tasks
        >= read_observations(spark, long_dir).count() / skew.ROWS_PER_TASK
    )


def test_monthly_refresh_aggregates_only_duplicate_keys_to_find_latest_rows(
    spark, long_dir, whole_shuffle
):
    assert (
        measure_and_check_costs(spark, "refresh_monthly_summary", long_dir).shuffled
        < 1.6 * whole_shuffle
    )
