"""Temperature and rain forecasts: naive baselines, and Spark ML models shared by all cities.

An example's ``features`` come from the city's history up to the forecast origin, and from the time of year.
Training functions return the saved model's directory, or None if there is no training data; predicting with
None gives the naive forecast.
"""

import math
from collections.abc import Callable

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    date_add,
    expr,
    isnull,
    lag,
    least,
    lit,
    max_by,
    sqrt,
    try_divide,
    unix_date,
    weekday,
    when,
)

from skyledger.functions.calendar import week_start
from skyledger.models.saved import SavedModel
from skyledger.operators.days import (
    city_days,
    value_at_day_offset,
    aggregate_over_days,
    drop_null_keys,
    get_daily_rainfall,
    get_daily_temperatures,
    consecutive_lag,
)
from skyledger.operators.skew import estimate_task_count
from skyledger.schema import DAY_KEY, MAX_TEMP, RAIN
from skyledger.session import run_concurrently, materialize, materialize_to_parquet

WEEK = 7


def _three_day_lags() -> dict[str, Column]:
    return {f"back_{n}": consecutive_lag(MAX_TEMP, n) for n in (1, 2, 3)}


def compute_baseline_errors(days: DataFrame) -> DataFrame:
    """Compute per-city MAE and RMSE for the previous-day, three-day-mean and previous-year baselines.

    Expects the output of ``get_daily_temperatures``.
    """
    lagged = days.withColumns(
        {**_three_day_lags(), "back_365": value_at_day_offset(MAX_TEMP, -365)}
    )
    methods = "'yesterday', back_1, 'mean_3', (back_1 + back_2 + back_3) / 3, 'last_year', back_365"
    error = col("forecast") - col(MAX_TEMP)
    return (
        lagged.selectExpr(
            "city", MAX_TEMP, f"stack(3, {methods}) AS (method, forecast)"
        )
        .where("forecast IS NOT NULL")
        .groupBy("city", "method")
        .agg(
            count("*").alias("days"),
            avg(F.abs(error)).alias("mae"),
            sqrt(avg(error * error)).alias("rmse"),
        )
    )


def _seasonal_harmonics(date: str) -> list[str]:
    """Return SQL for the annual Fourier terms; three harmonics are enough to capture the monsoon onset."""
    angle = f"{2 * math.pi / 365.25}D * dayofyear({date})"
    return [
        f"{func}({harmonic} * {angle})"
        for harmonic in (1, 2, 3)
        for func in ("sin", "cos")
    ]


def _feature_array(*exprs: str) -> Column:
    return expr(f"array({', '.join(exprs)}) AS features")


def _with_feature_vector(examples: DataFrame) -> DataFrame:
    return examples.withColumn("features", array_to_vector("features"))


def _with_trailing_means(
    days: DataFrame, column: str, window_sizes: tuple[int, ...]
) -> DataFrame:
    """Add ``mean_<n>``, the mean of ``column`` over up to n preceding rows of the same city.

    Differencing a cumulative sum costs the same for any n, whereas a sliding frame is recomputed for each row.
    """
    preceding = city_days().rowsBetween(Window.unboundedPreceding, -1)
    totals = days.withColumns(
        {"_sum": F.sum(column).over(preceding), "_count": count("*").over(preceding)}
    )
    sums = {
        n: col("_sum") - coalesce(lag("_sum", n).over(city_days()), lit(0))
        for n in window_sizes
    }
    return totals.withColumns(
        {
            f"mean_{n}": try_divide(sums[n], least("_count", lit(n)))
            for n in window_sizes
        }
    )


def repartition_by_city(days: DataFrame, observations: DataFrame) -> DataFrame:
    """Repartition ``days`` by city based on the size of ``observations``, replacing the shuffle for later windows.

    An example is many times larger than its input row, so tasks that Spark sizes by input would grow too large.
    """
    num_partitions = estimate_task_count(observations)
    return days.repartition(num_partitions, "city") if num_partitions > 1 else days


def build_next_day_examples(days: DataFrame) -> DataFrame:
    """Build examples with ``actual``, the previous day's value as ``latest``, and ``features``.

    Expects the output of ``get_daily_temperatures``. Drops days that lack any of the three preceding days.
    """
    history = _with_trailing_means(
        days.withColumns(_three_day_lags()), MAX_TEMP, (7, 30)
    )
    deltas = [
        f"{column} - back_1" for column in ("back_2", "back_3", "mean_7", "mean_30")
    ]
    return history.where("back_3 IS NOT NULL").select(
        *DAY_KEY,
        expr(f"{MAX_TEMP} AS actual"),
        expr("back_1 AS latest"),
        _feature_array(*deltas, *_seasonal_harmonics("date")),
    )


def build_week_ahead_examples(days: DataFrame) -> DataFrame:
    """Build seven examples, one per ``horizon``, for each Sunday with readings from Friday through Sunday.

    Expects the output of ``get_daily_temperatures``. ``actual`` is null where the target day is missing.
    Autocorrelation drops within days, so the mean-reversion features include terms that decay with the horizon.
    """
    weeks = days.groupBy("city", date_add(week_start(), WEEK - 1).alias("date")).agg(
        array(
            *[F.max(when(weekday("date") == day, col(MAX_TEMP))) for day in range(WEEK)]
        ).alias("week"),
        avg(MAX_TEMP).alias("mean"),
    )
    sundays = (
        weeks.withColumns(
            {
                "ahead": value_at_day_offset("week", WEEK),
                "last_month": aggregate_over_days("avg(mean)", -3 * WEEK, 0),
            }
        )
        .selectExpr("*", "week[6] AS latest", "(week[4] + week[5]) / 2 AS just_before")
        .where("latest IS NOT NULL AND just_before IS NOT NULL")
        .withColumns(
            {
                f"wave_{i}": expr(term)
                for i, term in enumerate(_seasonal_harmonics("date"))
            }
        )
    )
    deltas = ["(just_before - latest)", "(last_month - latest)"]
    harmonics = [name for name in sundays.columns if name.startswith("wave_")]
    return sundays.selectExpr("*", f"explode(sequence(1, {WEEK})) AS horizon").select(
        "city",
        expr("date AS origin_date"),
        "horizon",
        expr("date_add(date, horizon) AS target_date"),
        "latest",
        expr("ahead[horizon - 1] AS actual"),
        _feature_array(
            *deltas,
            *[f"{delta} / horizon" for delta in deltas],
            *harmonics,
            *[f"{term} * horizon / {WEEK}" for term in harmonics],
        ),
    )


def train_temperature_model(examples: DataFrame, model_dir: str) -> str | None:
    """Fit and save a ridge regression of the change from ``latest`` to ``actual``."""
    train_df = _with_feature_vector(examples.where("actual IS NOT NULL")).selectExpr(
        "features", "actual - latest AS label"
    )
    if train_df.isEmpty():
        return None
    regression = GeneralizedLinearRegression(family="gaussian", regParam=0.02)
    SavedModel(examples.sparkSession, model_dir).save(regression.fit(train_df))
    return model_dir


def predict_temperature(examples: DataFrame, model_dir: str | None) -> DataFrame:
    """Add the ``predicted`` temperature and drop ``features``."""
    if model_dir is None:
        return examples.withColumn("predicted", col("latest")).drop("features")
    model = SavedModel(examples.sparkSession, model_dir).load(
        GeneralizedLinearRegressionModel
    )
    scored = model.transform(_with_feature_vector(examples))
    return scored.withColumn("predicted", expr("latest + prediction")).drop(
        "features", "prediction"
    )


def build_rain_examples(days: DataFrame) -> DataFrame:
    """Build examples with the ``rained`` label and ``features``.

    Expects the output of ``get_daily_rainfall``. Drops days whose preceding day is missing.
    """
    flagged = days.withColumns(
        {"wet": expr(f"double({RAIN} > 0)"), "last_rain": consecutive_lag(RAIN, 1)}
    )
    lag_features = (
        "signum(last_rain)",
        "log1p(last_rain)",
        "mean_3",
        "mean_10",
        "mean_30",
    )
    return (
        _with_trailing_means(flagged, "wet", (3, 10, 30))
        .where("last_rain IS NOT NULL")
        .select(
            *DAY_KEY,
            expr("wet = 1 AS rained"),
            _feature_array(*lag_features, *_seasonal_harmonics("date")),
        )
    )


def train_rain_model(examples: DataFrame, model_dir: str) -> str | None:
    """Fit and save a logistic regression that predicts ``rained``."""
    train_df = _with_feature_vector(examples.where("rained IS NOT NULL")).selectExpr(
        "features", "double(rained) AS label"
    )
    if train_df.isEmpty():
        return None
    regression = LogisticRegression(
        family="binomial", regParam=0.003, tol=1e-4, maxIter=25
    )
    SavedModel(examples.sparkSession, model_dir).save(regression.fit(train_df))
    return model_dir


def predict_rain(examples: DataFrame, model_dir: str | None) -> DataFrame:
    """Add the probability of rain as ``chance`` and drop ``features``."""
    if model_dir is None:
        return examples.withColumn("chance", lit(0.5)).drop("features")
    model = SavedModel(examples.sparkSession, model_dir).load(LogisticRegressionModel)
    scored = model.transform(_with_feature_vector(examples))
    return scored.select(
        *examples.columns, vector_to_array("probability")[1].alias("chance")
    ).drop("features")


def outlook(observations: DataFrame, model_dir: str, retrain: bool = True) -> DataFrame:
    """Forecast the day after each city's latest date, using models trained on the full history or saved earlier.

    If recent data is insufficient for a model, ``predicted`` falls back to the city's latest plausible reading and
    ``chance`` to its fraction of wet days; the two ``method`` columns record which was used. Either is null only if
    the city has no such readings. A city is ``stale`` if its latest date is over a week behind the overall latest.
    """
    spark = observations.sparkSession
    forecast_dates = materialize(
        drop_null_keys(observations)
        .groupBy("city")
        .agg(date_add(F.max("date"), 1).alias("date"))
    )

    def get_or_train_model(
        name: str, train_fn: Callable[[DataFrame, str], str | None], examples: DataFrame
    ) -> str | None:
        return (
            train_fn(examples, f"{model_dir}/{name}")
            if retrain
            else f"{model_dir}/{name}"
        )

    def append_forecast_dates(days: DataFrame) -> DataFrame:
        return repartition_by_city(
            days.unionByName(forecast_dates, allowMissingColumns=True), observations
        )

    def forecast_temperature() -> DataFrame:
        days = materialize_to_parquet(get_daily_temperatures(observations))
        examples = materialize(build_next_day_examples(append_forecast_dates(days)))
        model_path = get_or_train_model(
            "temperature", train_temperature_model, examples
        )
        predictions = predict_temperature(
            examples.where(isnull("actual") & lit(model_path is not None)), model_path
        )
        fallbacks = days.groupBy("city").agg(max_by(MAX_TEMP, "date").alias("fallback"))
        return fallbacks.join(predictions, "city", "left").selectExpr(
            "city",
            "coalesce(predicted, fallback) AS predicted",
            "nvl2(predicted, 'model', 'latest_reading') AS predicted_method",
        )

    def forecast_rain() -> DataFrame:
        days = materialize_to_parquet(get_daily_rainfall(observations))
        examples = materialize(build_rain_examples(append_forecast_dates(days)))
        model_path = get_or_train_model("rain", train_rain_model, examples)
        predictions = predict_rain(
            examples.where(isnull("rained") & lit(model_path is not None)), model_path
        )
        fallbacks = days.groupBy("city").agg(
            expr(f"avg(double({RAIN} > 0)) AS fallback")
        )
        return fallbacks.join(predictions, "city", "left").selectExpr(
            "city",
            "coalesce(chance, fallback) AS chance",
            "nvl2(chance, 'model', 'wet_share') AS chance_method",
        )

    temperature_df, rain_df = run_concurrently(
        spark, forecast_temperature, forecast_rain
    )
    max_epoch_day = forecast_dates.agg(F.max(unix_date("date"))).first()[0] or 0
    is_stale = unix_date("date") < max_epoch_day - WEEK
    return (
        forecast_dates.join(temperature_df, "city", "left")
        .join(rain_df, "city", "left")
        .withColumn("stale", is_stale)
    )
