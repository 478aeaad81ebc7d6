"""Lags, gap filling and smoothing by calendar day. All functions expect the output of ``get_daily_temperatures``."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, expr, last, lead, row_number

from skyledger.operators.days import city_days, value_at_day_offset, aggregate_over_days
from skyledger.operators.features import with_rolling_mean
from skyledger.schema import DAY_KEY, LAG_FEATURES, MAX_TEMP


def compute_calendar_lags(days: DataFrame) -> DataFrame:
    """Compute lags and trailing means by calendar date, so that gaps and duplicate fetches cannot shift them."""
    lagged = days.withColumns(
        {
            "temp_lag_1": value_at_day_offset(MAX_TEMP, -1),
            "temp_lag_2": value_at_day_offset(MAX_TEMP, -2),
            "temp_rolling_30": aggregate_over_days(f"avg({MAX_TEMP})", -29, 0),
            "days_in_30": aggregate_over_days("count(*)", -29, 0).cast("int"),
        }
    )
    return with_rolling_mean(lagged).select(
        *DAY_KEY, MAX_TEMP, *LAG_FEATURES, "temp_rolling_30", "days_in_30"
    )


def interpolate_gaps(days: DataFrame, max_gap_days: int = 7) -> DataFrame:
    """Linearly interpolate gaps of up to ``max_gap_days`` days, flagging the added rows as ``filled``."""
    city_window = city_days()
    spans = days.withColumns(
        {
            "span": datediff(lead("date").over(city_window), "date"),
            "rise": lead(MAX_TEMP).over(city_window) - col(MAX_TEMP),
        }
    )
    day_offsets = expr(
        f"explode(sequence(0, if(span - 1 <= {max_gap_days}, span - 1, 0)))"
    )
    return spans.withColumn("step", day_offsets).selectExpr(
        "city",
        "date_add(date, step) AS date",
        f"if(step = 0, {MAX_TEMP}, {MAX_TEMP} + rise * step / span) AS {MAX_TEMP}",
        "step > 0 AS filled",
    )


def with_exponential_smoothing(days: DataFrame, weight: float = 0.1) -> DataFrame:
    """Add ``smoothed``, the exponentially weighted moving average of temperature with smoothing factor ``weight``.

    The recurrence unrolls into a cumulative sum of values scaled by decay**-step. That factor would overflow on a
    long series, so the sum restarts in blocks, each carrying over the previous block's final value. Contributions
    from older blocks have decayed by 1e-250, far below double precision.
    """
    if not 0 < weight < 1:
        raise ValueError("weight must lie strictly between 0 and 1")
    decay = 1 - weight
    block_size = int(math.log(1e-250) / math.log(decay))

    city_window = city_days()
    block_window = (
        Window.partitionBy("city", "block")
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    preceding = (
        Window.partitionBy("city")
        .orderBy("block", "date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    scaled_term = expr(f"if(place = 0, 1D, {weight}D) * {MAX_TEMP} / faded")
    block_end_value = expr(f"CASE WHEN (place + 1) % {block_size} = 0 THEN own END")
    return (
        days.withColumn("place", row_number().over(city_window) - 1)
        .selectExpr(
            "*",
            f"place DIV {block_size} AS block",
            f"pow({decay}D, place % {block_size}) AS faded",
        )
        .withColumn("own", F.sum(scaled_term).over(block_window) * col("faded"))
        .withColumn("carried", last(block_end_value, ignorenulls=True).over(preceding))
        .selectExpr(
            *DAY_KEY,
            MAX_TEMP,
            f"own + coalesce(carried, 0D) * faded * {decay}D AS smoothed",
        )
    )
