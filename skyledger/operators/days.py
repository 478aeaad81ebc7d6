"""Deduplicate appended rows to one row per city and day, and define windows over the daily records.

After ``get_latest_daily_records`` a city has at most one row per calendar day, however often it was fetched. That
bounds the size of every city partition, so plain windows partitioned by city are safe only on deduplicated rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import date_sub, expr, lag, unix_date, when

from skyledger.functions.numeric import (
    finite,
    is_finite_non_negative,
    is_plausible_temperature,
)
from skyledger.operators.ranking import last_per_group
from skyledger.schema import CONTINUOUS_MEASURES, DAY_KEY, MAX_TEMP, RAIN

HAS_CITY_AND_DATE = "city IS NOT NULL AND date IS NOT NULL"


def drop_null_keys(df: DataFrame) -> DataFrame:
    """Drop rows with a null city or date."""
    return df.where(HAS_CITY_AND_DATE)


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinities with null in the continuous measures present in ``df``."""
    return df.withColumns(
        {name: finite(name) for name in df.columns if name in CONTINUOUS_MEASURES}
    )


def get_latest_daily_records(
    df: DataFrame, columns: Sequence[str], rereadable: bool = False
) -> DataFrame:
    """Return ``row_id``, city, date and ``columns`` of the last appended row for each city and day."""
    projected_df = drop_null_keys(df).select("row_id", *DAY_KEY, *columns)
    return last_per_group(projected_df, DAY_KEY, ["row_id"], rereadable=rereadable)


def get_daily_temperatures(df: DataFrame) -> DataFrame:
    """Return city, date and maximum temperature for days whose latest reading is plausible."""
    return (
        get_latest_daily_records(df, [MAX_TEMP])
        .where(is_plausible_temperature(MAX_TEMP))
        .drop("row_id")
    )


def get_daily_rainfall(df: DataFrame) -> DataFrame:
    """Return city, date and rainfall for days whose latest reading is finite and non-negative."""
    return (
        get_latest_daily_records(df, [RAIN])
        .where(is_finite_non_negative(RAIN))
        .drop("row_id")
    )


def city_days() -> WindowSpec:
    """Return a window partitioned by city and ordered by date."""
    return Window.partitionBy("city").orderBy("date")


def aggregate_over_days(agg_expr: str, start_offset: int, end_offset: int) -> Column:
    """Aggregate per city over an inclusive range of calendar-day offsets; negative offsets are in the past."""
    frame = f"RANGE BETWEEN {start_offset} FOLLOWING AND {end_offset} FOLLOWING"
    return expr(f"{agg_expr} OVER (PARTITION BY city ORDER BY date {frame})")


def value_at_day_offset(column: str, offset: int) -> Column:
    """Return the city's value exactly ``offset`` calendar days later (earlier if negative), or null."""
    return aggregate_over_days(f"first({column})", offset, offset)


def consecutive_lag(column: str, days: int) -> Column:
    """Return the city's value lagged by ``days``, or null if that day or any day since is missing."""
    is_consecutive = lag("date", days).over(city_days()) == date_sub("date", days)
    return when(is_consecutive, lag(column, days).over(city_days()))


def with_run_id(daily_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``run``, an ID shared by a key's consecutive dates (gaps and islands). Dates must be unique per key."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy("date"))
    return daily_df.withColumn("run", unix_date("date") - row_number)
