"""Validate models against holdout data and brute-force references, and sketches against exact results."""

from collections import Counter
from datetime import timedelta

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from skyledger.models.weather_codes import predict_codes, train_code_model
from skyledger.models.zones import with_zone
from skyledger.queries import (
    history,
    history_sql,
    models,
    models_sql,
    summaries,
    summaries_sql,
)
from skyledger.queries.models import HOLD_OUT_FROM
from skyledger.schema import CONTINUOUS_MEASURES, FEATURES, MAX_TEMP, RAIN, WEATHER_CODE
from tests import samples
from tests.comparison import assert_same_table, is_approx_quantile, run_sql

HOLDOUT_FILTER = pc.field("date") >= HOLD_OUT_FROM


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def is_learnable(data_dir, medium_dir):
    """Return whether the dataset has a learnable signal. The edge-case data is random, so it has none."""
    return data_dir == medium_dir


def rmse(predicted, actual):
    return np.sqrt(
        np.nanmean((np.asarray(predicted, float) - np.asarray(actual, float)) ** 2)
    )


def test_next_day_forecast_beats_persistence_baseline(spark, data_dir, is_learnable):
    predictions = models.forecast_next_day_temperature(spark, data_dir).toArrow()
    assert_same_table(
        predictions.drop_columns("predicted"),
        run_sql(models_sql.NEXT_DAY_EXAMPLES, data_dir),
    )
    assert np.isfinite(predictions["predicted"]).all()
    if is_learnable:
        assert rmse(predictions["predicted"], predictions["actual"]) <= 0.97 * rmse(
            predictions["yesterday"], predictions["actual"]
        )


def test_week_ahead_forecast_beats_persistence_baseline(spark, data_dir, is_learnable):
    predictions = models.forecast_week_ahead(spark, data_dir).toArrow()
    assert_same_table(
        predictions.drop_columns("predicted"),
        run_sql(models_sql.WEEK_AHEAD_EXAMPLES, data_dir),
    )
    assert np.isfinite(predictions["predicted"]).all()
    if is_learnable:
        assert rmse(predictions["predicted"], predictions["actual"]) <= 0.98 * rmse(
            predictions["origin_temp"], predictions["actual"]
        )


def test_rain_probability_beats_base_rate(spark, data_dir, is_learnable):
    predictions = models.forecast_rain_chance(spark, data_dir).toArrow()
    examples = run_sql(models_sql.RAIN_EXAMPLES, data_dir)
    assert_same_table(
        predictions.drop_columns("chance"), examples.filter(HOLDOUT_FILTER)
    )
    assert all(
        0 <= probability <= 1 for probability in predictions["chance"].to_pylist()
    )
    if is_learnable:
        base_rate = np.mean(np.asarray(examples.filter(~HOLDOUT_FILTER)["rained"]))
        assert (
            rmse(predictions["chance"], predictions["rained"]) ** 2
            <= 0.85 * rmse(base_rate, predictions["rained"]) ** 2
        )


def test_weather_code_model_beats_majority_class_baseline(
    spark, data_dir, is_learnable
):
    predictions = models.fill_weather_codes(spark, data_dir).toArrow()
    examples = run_sql(models_sql.WEATHER_CODE_EXAMPLES, data_dir)
    is_training = ~HOLDOUT_FILTER & pc.field(WEATHER_CODE).is_valid()
    assert_same_table(
        predictions.drop_columns("predicted_code"),
        examples.filter(~is_training).drop_columns("date"),
    )
    class_counts = Counter(examples.filter(is_training)[WEATHER_CODE].to_pylist())
    assert set(predictions["predicted_code"].to_pylist()) <= class_counts.keys()
    if is_learnable:
        actual, predicted = (
            np.asarray(predictions.drop_null()[column])
            for column in (WEATHER_CODE, "predicted_code")
        )
        assert (
            np.mean(actual == predicted)
            >= np.mean(actual == class_counts.most_common(1)[0][0]) + 0.15
        )


@pytest.mark.parametrize(
    "query, made_on, forecast",
    [
        (
            models.forecast_next_day_temperature,
            "date - 1",
            ["city", "date", "predicted"],
        ),
        (
            models.forecast_week_ahead,
            "origin_date",
            ["city", "origin_date", "horizon", "predicted"],
        ),
        (models.forecast_rain_chance, "date - 1", ["city", "date", "chance"]),
    ],
)
def test_forecasts_do_not_leak_future_data(
    spark, small_dir, tmp_path, query, made_on, forecast
):
    cutoff_date = HOLD_OUT_FROM + timedelta(days=6)
    rows = pq.read_table(f"{small_dir}/observations.parquet").to_pylist()
    for row in rows:
        if row["date"] and row["date"] >= cutoff_date:
            if row[MAX_TEMP] is not None and -10 <= row[MAX_TEMP] <= 60:
                row[MAX_TEMP] = 50 - row[MAX_TEMP]
            if row[RAIN] is not None and row[RAIN] >= 0:
                row[RAIN] = 0.0 if row[RAIN] else 9.0
    before, after = (
        query(spark, data_dir)
        .where(f"{made_on} < DATE '{cutoff_date}'")
        .select(*forecast)
        .toArrow()
        for data_dir in (small_dir, samples.write_inputs(tmp_path, observations=rows))
    )
    assert before.num_rows
    assert_same_table(after, before)


def test_outlook_matches_forecasts_for_first_holdout_day(spark, small_dir, tmp_path):
    train_rows = (
        pq.read_table(f"{small_dir}/observations.parquet")
        .filter(~HOLDOUT_FILTER)
        .to_pylist()
    )
    first_day_filter = f"date = DATE '{HOLD_OUT_FROM}'"
    outlook = models.tomorrow_outlook(
        spark, samples.write_inputs(tmp_path, observations=train_rows)
    ).toArrow()
    assert sorted(outlook["city"].to_pylist()) == sorted(
        {row["city"] for row in train_rows} - {None}
    )
    for query, column in (
        (models.forecast_next_day_temperature, "predicted"),
        (models.forecast_rain_chance, "chance"),
    ):
        expected = (
            query(spark, small_dir)
            .where(first_day_filter)
            .select("city", column)
            .toArrow()
        )
        assert expected.num_rows
        model_predictions = outlook.filter(
            HOLDOUT_FILTER & (pc.field(f"{column}_method") == "model")
        )
        assert_same_table(model_predictions.select(["city", column]), expected)


def test_outlook_covers_every_city_with_a_valid_reading(spark, tmp_path):
    rows = samples.generate_clean_observations(["Ash", "Elm", "Oak"], 20)
    rows = [row for row in rows if row["city"] != "Oak" or row["row_id"] < 3]
    rows[-1] |= {MAX_TEMP: 999.9, RAIN: None}
    rain_flags = [row[RAIN] > 0 for row in rows[:-1] if row["city"] == "Elm"]
    ash, elm, oak = sorted(
        models.tomorrow_outlook(
            spark, samples.write_inputs(tmp_path, observations=rows)
        ).collect()
    )
    assert (ash.predicted_method, ash.chance_method, ash.stale) == (
        "model",
        "model",
        False,
    )
    assert (elm.predicted, elm.predicted_method, elm.stale) == (
        rows[-3][MAX_TEMP],
        "latest_reading",
        False,
    )
    assert (oak.predicted, oak.predicted_method, oak.stale) == (
        rows[2][MAX_TEMP],
        "latest_reading",
        True,
    )
    assert (elm.chance, elm.chance_method) == (
        pytest.approx(np.mean(rain_flags)),
        "wet_share",
    )


def test_weather_code_model_supports_more_than_100_classes(spark, tmp_path):
    measure_exprs = [f"double(id % 101) AS {name}" for name in CONTINUOUS_MEASURES]
    train_df = spark.range(1010).selectExpr(
        "DATE '2025-01-01' AS date", f"int(id % 101) AS {WEATHER_CODE}", *measure_exprs
    )
    model = train_code_model(train_df, str(tmp_path))
    assert (
        predict_codes(train_df, model)
        .where(f"predicted_code != {WEATHER_CODE}")
        .isEmpty()
    )


def test_backtest_matches_numpy_least_squares(spark, data_dir):
    examples = (
        run_sql(models_sql.BACKTEST_EXAMPLES, data_dir).to_pandas().assign(constant=1.0)
    )
    expected = []
    for year, test in examples.groupby("year"):
        train = examples[examples.year < year]
        feature_columns = [*FEATURES, "constant"]
        if len(train) >= 100:
            weights = np.linalg.lstsq(
                train[feature_columns], train.target, rcond=1e-10
            )[0]
            errors = rmse(test[feature_columns] @ weights, test.target), rmse(
                test[MAX_TEMP], test.target
            )
            expected.append((year, len(train), len(test), *errors))
    assert expected
    np.testing.assert_allclose(
        sorted(models.backtest_feature_model(spark, data_dir).collect()),
        expected,
        rtol=1e-9,
    )


def test_climate_zones_form_compact_clusters(spark, data_dir, is_learnable):
    result = models.climate_zones(spark, data_dir).toArrow()
    assert_same_table(
        result.drop_columns("zone"), run_sql(models_sql.SEASONAL_PROFILES, data_dir)
    )
    zones = np.asarray(result["zone"])
    assert set(zones) <= {0, 1, 2, 3}
    if is_learnable:
        profiles = np.array(result["profile"].to_pylist())
        scaled = (profiles - profiles.min(axis=0)) / np.ptp(profiles, axis=0)
        squared_distances = np.array(
            [
                ((scaled - scaled[zones == zone].mean(axis=0)) ** 2).sum(axis=1)
                for zone in range(4)
            ]
        )
        assert np.mean(squared_distances.argmin(axis=0) == zones) >= 0.98
        assert (
            zones.choose(squared_distances).sum()
            <= 0.7 * ((scaled - scaled.mean(axis=0)) ** 2).sum()
        )


@pytest.mark.parametrize("kinds", [1, 2, 3])
def test_clustering_handles_fewer_distinct_profiles_than_zones(spark, kinds):
    zoned_df = with_zone(
        spark.range(12).selectExpr(
            f"array_append(array_repeat(1D, 7), id % {kinds}) AS profile"
        )
    )
    assert (
        zoned_df.distinct().count()
        == zoned_df.select("zone").distinct().count()
        == kinds
    )


def test_season_quantiles_are_within_rank_error_bound(spark, data_dir):
    exact = {
        (row["city"], row["season"]): row
        for row in run_sql(summaries_sql.SEASON_VALUES, data_dir).to_pylist()
    }
    for summary in summaries.city_season_quantiles(spark, data_dir).collect():
        values = exact.pop((summary.city, summary.season))["ordered"]
        assert (summary.value_count, summary.lowest, summary.highest) == (
            len(values),
            values[0],
            values[-1],
        )
        assert summary.q1 <= summary.median <= summary.q3
        for quartile, probability in (
            (summary.q1, 0.25),
            (summary.median, 0.5),
            (summary.q3, 0.75),
        ):
            assert is_approx_quantile(values, quartile, probability)
    assert not exact


def test_coverage_is_estimated_within_five_percent(spark, data_dir):
    estimated = (
        history.reporting_cities_estimate(spark, data_dir).toArrow().sort_by("period")
    )
    exact = run_sql(history_sql.EXACT_COVERAGE, data_dir).sort_by("period")
    assert_same_table(
        estimated.select(["period", "row_count"]), exact.select(["period", "row_count"])
    )
    for column in ("city_count", "city_days"):
        assert estimated[column].to_pylist() == pytest.approx(
            exact[column].to_pylist(), rel=0.05, abs=2
        )
