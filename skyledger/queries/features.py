"""Queries that derive model features from the observations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unwrap_udt

from skyledger.functions.calendar import calendar_parts
from skyledger.models.least_squares import compute_correlations
from skyledger.operators import daily_series, features
from skyledger.operators.days import get_daily_temperatures, nullify_non_finite
from skyledger.operators.encoding import fit_city_encoding, with_city_code
from skyledger.schema import DAY_KEY, LAG_FEATURES, MAX_TEMP
from skyledger.session import scratch_folder
from skyledger.sources.inputs import read_input, read_observations
from skyledger.sources.tables import Table


def calendar_rain_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive date parts, season and log-transformed rainfall for each observation."""
    calendar_cols = calendar_parts(
        "day", "month", "year", "day_of_week", "week_of_year", "season"
    )
    features_df = features.with_log_rain(
        read_observations(spark, data_dir)
    ).withColumns(calendar_cols)
    return features_df.select(
        "row_id", *DAY_KEY, *calendar_cols, "rain_sum_log", "precipitation_sum_log"
    )


def lag_rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute two row-based lags and the three-row rolling mean of each city's maximum temperature."""
    observations_df = read_observations(spark, data_dir)
    lagged_df = features.with_lags(
        nullify_non_finite(observations_df), features.build_city_series(observations_df)
    )
    return lagged_df.select("row_id", *DAY_KEY, MAX_TEMP, "prev_date", *LAG_FEATURES)


def day_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lags and rolling means by calendar day, so gaps and duplicate fetches do not shift them."""
    return daily_series.compute_calendar_lags(
        get_daily_temperatures(read_observations(spark, data_dir))
    )


def interpolate_missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linearly interpolate gaps of up to seven days in each city's temperature series."""
    return daily_series.interpolate_gaps(
        get_daily_temperatures(read_observations(spark, data_dir))
    )


def smoothed_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply exponential smoothing to each city's full series of maximum temperatures."""
    return daily_series.with_exponential_smoothing(
        get_daily_temperatures(read_observations(spark, data_dir))
    )


def city_encoding(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a city index and one-hot encoding on the history, then apply the saved encoding to new rows."""
    encoding_table = Table(spark, output_dir or scratch_folder(spark, "encoding"))
    encoding_table.replace(fit_city_encoding(read_observations(spark, data_dir)))
    new_df = (
        read_input(spark, data_dir, "new_observations")
        .select("row_id", "city")
        .distinct()
    )
    return (
        with_city_code(new_df, encoding_table.read())
        .withColumn("vector", unwrap_udt("city_vector"))
        .selectExpr(
            "row_id",
            "city",
            "city_index",
            "vector.size AS vector_size",
            "vector.indices AS one_positions",
        )
    )


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble the ten-feature vector for each complete row, both unscaled and min-max scaled to [0, 1]."""
    features_df = features.build_features(read_observations(spark, data_dir))
    vectors_df = features.with_feature_vectors(
        features_df, features.value_ranges(features_df)
    )
    return vectors_df.select("row_id", *DAY_KEY, "features", "scaled_features")


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations between the ten features."""
    return compute_correlations(
        features.build_centred_features(read_observations(spark, data_dir))
    )


def feature_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each feature's nulls per city, and the rows that the cleaning job drops because of them."""
    return features.profile_feature_nulls(read_observations(spark, data_dir))
