"""Feature engineering: log-scaled rainfall, lag features, vector assembly and min-max scaling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, count, expr, lag, struct, when

from skyledger.functions.numeric import log_amount, mean_ignoring_nulls
from skyledger.operators.days import drop_null_keys, nullify_non_finite
from skyledger.operators.outliers import Fences, cap, fit_fences
from skyledger.operators.series import SlicedSeries
from skyledger.operators.sieve import bloom_filter_join
from skyledger.schema import FEATURES, LAG_FEATURES, MAX_TEMP, PRECIPITATION, RAIN
from skyledger.session import run_concurrently, materialize


def with_log_rain(df: DataFrame) -> DataFrame:
    """Add ``rain_sum_log`` and ``precipitation_sum_log`` to reduce the right skew of rainfall amounts."""
    return df.withColumns(
        {f"{name}_log": log_amount(name) for name in (RAIN, PRECIPITATION)}
    )


def build_city_series(
    df: DataFrame, tiebreakers: Sequence[str] = ("row_id",)
) -> SlicedSeries:
    """Build a per-city series ordered by date, then by ``tiebreakers`` for duplicate dates."""
    return SlicedSeries(df, ["city"], ["date", *tiebreakers])


def lag_columns(window: WindowSpec) -> dict[str, Column]:
    """Return lags for the previous row's date and the two previous maximum temperatures, ignoring date gaps."""
    return {
        "prev_date": lag("date").over(window),
        "temp_lag_1": lag(MAX_TEMP, 1).over(window),
        "temp_lag_2": lag(MAX_TEMP, 2).over(window),
    }


def with_rolling_mean(lagged_df: DataFrame) -> DataFrame:
    """Add ``temp_rolling_3``, the mean of the row's temperature and its two lags, ignoring nulls."""
    return lagged_df.withColumn(
        "temp_rolling_3", mean_ignoring_nulls("temp_lag_2", "temp_lag_1", MAX_TEMP)
    )


def with_lags(df: DataFrame, series: SlicedSeries) -> DataFrame:
    """Drop rows with a null city or date, then add the row-based lags and rolling mean."""
    return with_rolling_mean(series.look_back(drop_null_keys(df), lag_columns))


def build_complete_features(
    df: DataFrame, fences: Fences, series: SlicedSeries
) -> DataFrame:
    """Cap outliers, derive the ten features and drop rows with any null feature.

    Lags are computed on capped values before incomplete rows are dropped, so a city's first two rows are always dropped.
    """
    return (
        with_log_rain(with_lags(cap(df, fences), series))
        .drop("prev_date")
        .dropna(subset=FEATURES)
    )


def _fit_fences_and_series(df: DataFrame) -> tuple[Fences, SlicedSeries]:
    return run_concurrently(
        df.sparkSession, lambda: fit_fences(df), lambda: build_city_series(df)
    )


def build_features(observations: DataFrame) -> DataFrame:
    """Run ``build_complete_features`` with exact fences fitted on the same observations."""
    return build_complete_features(observations, *_fit_fences_and_series(observations))


def build_centred_features(observations: DataFrame) -> DataFrame:
    """Return the ``build_features`` output with temperature and wind features centred on their fence midpoints.

    Centring leaves correlations and residuals unchanged, but avoids precision loss in sums of products.
    """
    fences, series = _fit_fences_and_series(observations)
    midpoints = {
        name: (fence.q1 + fence.q3) / 2 if fence.value_count else 0.0
        for name, fence in fences.items()
    }
    midpoints |= dict.fromkeys(LAG_FEATURES, midpoints[MAX_TEMP])
    centred_columns = {
        name: col(name) - midpoint for name, midpoint in midpoints.items()
    }
    return build_complete_features(observations, fences, series).withColumns(
        centred_columns
    )


def range_aggregates(columns: Sequence[str] = FEATURES) -> dict[str, Column]:
    """Return min and max aggregates for each column, named ``lowest_<column>`` and ``highest_<column>``."""
    agg_funcs = {"lowest": F.min, "highest": F.max}
    return {
        f"{prefix}_{name}": agg_func(name).alias(f"{prefix}_{name}")
        for name in columns
        for prefix, agg_func in agg_funcs.items()
    }


def value_ranges(df: DataFrame, columns: Sequence[str] = FEATURES) -> DataFrame:
    """Return a single row with each column's min and max, named as in ``range_aggregates``."""
    return df.agg(*range_aggregates(columns).values())


def compute_feature_ranges(
    df: DataFrame, fences: Fences, series: SlicedSeries
) -> DataFrame:
    """Compute the ``value_ranges`` of ``build_complete_features``, shuffling no feature but the maximum temperature.

    The non-lag features are aggregated without shuffling their rows, after an anti join removes rows with a null lag.
    """
    non_lag_features = [name for name in FEATURES if name not in LAG_FEATURES]
    row_key = [*series.keys, *series.order]
    has_non_lag_features = expr(
        " AND ".join(f"{name} IS NOT NULL" for name in non_lag_features)
    )
    capped_df = with_log_rain(cap(drop_null_keys(df), fences)).withColumn(
        "_has_own", has_non_lag_features
    )
    lagged_df = with_lags(
        capped_df.select(*row_key, MAX_TEMP, "_has_own"), series
    ).where("_has_own")
    missing_lag_key = when(
        expr(" OR ".join(f"{name} IS NULL" for name in LAG_FEATURES)), struct(*row_key)
    )
    # A single pass yields one group per row with a null lag, and the ranges of all other rows under the null key.
    lag_ranges_df = materialize(
        lagged_df.groupBy(missing_lag_key.alias("lacking")).agg(
            *range_aggregates(LAG_FEATURES).values()
        )
    )
    dropped_keys_df = lag_ranges_df.where("lacking IS NOT NULL").select("lacking.*")
    non_lag_ranges_df = value_ranges(
        bloom_filter_join(
            capped_df.where("_has_own"), dropped_keys_df, row_key, how="left_anti"
        ),
        non_lag_features,
    )
    return non_lag_ranges_df.join(
        broadcast(lag_ranges_df.where("lacking IS NULL")), how="left"
    ).select(*range_aggregates())


def with_feature_vectors(df: DataFrame, ranges_df: DataFrame) -> DataFrame:
    """Add ``features`` and ``scaled_features``, the latter min-max scaled to 0..1 by the fitted ``value_ranges``.

    A constant feature scales to 0.5, out-of-range values are not clipped, and the scaled vector is null if
    the ranges were fitted on no rows. The ranges are read as a scalar subquery. If they are derived from ``df``
    itself and need the same columns, Spark reuses the shuffle upstream of ``df`` for both.
    """
    span_exprs = ", ".join(
        f"nullif(highest_{name} - lowest_{name}, 0) AS span_{name}" for name in FEATURES
    )
    scaled_exprs = [
        f"coalesce(try_divide({name} - _fit.lowest_{name}, _fit.span_{name}), 0.5D)"
        for name in FEATURES
    ]
    scaled_vector = expr(
        f"nvl2(_fit.lowest_{MAX_TEMP}, array({', '.join(scaled_exprs)}), NULL)"
    )
    return (
        df.withColumn("_fit", ranges_df.selectExpr(f"struct(*, {span_exprs})").scalar())
        .withColumns({"features": array(*FEATURES), "scaled_features": scaled_vector})
        .drop("_fit")
    )


def profile_feature_nulls(observations: DataFrame) -> DataFrame:
    """Count, per city, the nulls in each feature and the rows the cleaning job drops because of them."""
    features_df = with_log_rain(
        with_lags(nullify_non_finite(observations), build_city_series(observations))
    )
    return features_df.groupBy("city").agg(
        count("*").alias("total_rows"),
        *[expr(f"count_if({name} IS NULL) AS {name}") for name in FEATURES],
        expr(
            f"count_if({' OR '.join(f'{name} IS NULL' for name in FEATURES)}) AS dropped_rows"
        ),
    )
