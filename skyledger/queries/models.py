"""Queries that fit models on the observations. Saved models are reloaded before prediction."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from skyledger.models import forecasts, least_squares, weather_codes, zones
from skyledger.operators.days import get_daily_rainfall, get_daily_temperatures
from skyledger.operators.features import build_centred_features
from skyledger.schema import WEATHER_CODE
from skyledger.session import materialize, scratch_folder
from skyledger.sources.inputs import read_observations, ensure_parallelism

# Train/test split: earlier dates are used for training; this date and later ones are held out.
HOLD_OUT_FROM = date(2025, 7, 1)


def baseline_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-city errors of three naive temperature forecasts as a baseline for the models."""
    return forecasts.compute_baseline_errors(
        get_daily_temperatures(read_observations(spark, data_dir))
    )


def forecast_next_day_temperature(
    spark: SparkSession,
    data_dir: str,
    split: date = HOLD_OUT_FROM,
    output_dir: str | None = None,
) -> DataFrame:
    """Train a next-day maximum temperature model and predict on the holdout set."""
    observations = read_observations(spark, data_dir)
    examples = materialize(
        forecasts.build_next_day_examples(
            forecasts.repartition_by_city(
                get_daily_temperatures(observations), observations
            )
        )
    )
    is_holdout = col("date") >= split
    model_dir = output_dir or scratch_folder(spark, "next-day")
    model = forecasts.train_temperature_model(examples.where(~is_holdout), model_dir)
    return forecasts.predict_temperature(
        examples.where(is_holdout), model
    ).withColumnRenamed("latest", "yesterday")


def forecast_week_ahead(
    spark: SparkSession,
    data_dir: str,
    split: date = HOLD_OUT_FROM,
    output_dir: str | None = None,
) -> DataFrame:
    """Train a seven-day maximum temperature model and forecast from each Sunday in the holdout set."""
    observations = read_observations(spark, data_dir)
    examples = materialize(
        forecasts.build_week_ahead_examples(
            forecasts.repartition_by_city(
                get_daily_temperatures(observations), observations
            )
        )
    )
    training = examples.where(col("target_date") < split)
    holdout = examples.where(col("origin_date") >= split)
    model = forecasts.train_temperature_model(
        training, output_dir or scratch_folder(spark, "week-ahead")
    )
    return forecasts.predict_temperature(holdout, model).withColumnRenamed(
        "latest", "origin_temp"
    )


def forecast_rain_chance(
    spark: SparkSession,
    data_dir: str,
    split: date = HOLD_OUT_FROM,
    output_dir: str | None = None,
) -> DataFrame:
    """Train a next-day rain probability model and predict on the holdout set."""
    observations = read_observations(spark, data_dir)
    examples = materialize(
        forecasts.build_rain_examples(
            forecasts.repartition_by_city(
                get_daily_rainfall(observations), observations
            )
        )
    )
    is_holdout = col("date") >= split
    model = forecasts.train_rain_model(
        examples.where(~is_holdout), output_dir or scratch_folder(spark, "rain")
    )
    return forecasts.predict_rain(examples.where(is_holdout), model)


def tomorrow_outlook(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast each city's maximum temperature and rain probability for the day after its last observation."""
    return forecasts.outlook(
        read_observations(spark, data_dir),
        output_dir or scratch_folder(spark, "outlook"),
    )


def fill_weather_codes(
    spark: SparkSession,
    data_dir: str,
    split: date = HOLD_OUT_FROM,
    output_dir: str | None = None,
) -> DataFrame:
    """Train a weather code classifier and predict on the unlabelled rows and the holdout set."""
    observations = weather_codes.filter_valid_inputs(
        ensure_parallelism(read_observations(spark, data_dir), "row_id")
    )
    is_training = (col("date") < split) & col(WEATHER_CODE).isNotNull()
    model = weather_codes.train_code_model(
        observations.where(is_training),
        output_dir or scratch_folder(spark, "weather-codes"),
    )
    return weather_codes.predict_codes(observations.where(~is_training), model).select(
        "row_id", WEATHER_CODE, "predicted_code"
    )


def city_lag_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a per-city linear regression of the maximum temperature on its two lags."""
    return least_squares.city_lag_models(
        get_daily_temperatures(read_observations(spark, data_dir))
    )


def backtest_feature_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest next-day maximum temperature forecasts by year, using the cleaning job's ten features."""
    return least_squares.backtest(
        build_centred_features(read_observations(spark, data_dir))
    )


def climate_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the cities into four zones by seasonal temperature and rainfall."""
    return zones.with_zone(
        zones.build_seasonal_profiles(read_observations(spark, data_dir))
    )
