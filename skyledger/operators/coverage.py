"""Data coverage by city and date, including the gaps that still need backfilling.

Each city's distinct dates are collected into one sorted array. Its length is bounded by the date range, and
dates are deduplicated map-side before the shuffle, so no cross join of cities and dates is needed.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    asc_nulls_last,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    expr,
    format_string,
    get,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    month,
    sequence,
    sort_array,
    xxhash64,
    year,
)

from skyledger.functions.text import folded_name
from skyledger.operators.days import drop_null_keys
from skyledger.operators.ranking import with_global_row_number
from skyledger.schema import MAX_TEMP, MIN_TEMP

# 2**14 registers per HyperLogLog sketch give a standard error below one percent.
_SKETCH_BITS = 14


def _collect_dates_per_city(df: DataFrame) -> DataFrame:
    return (
        drop_null_keys(df)
        .groupBy("city")
        .agg(sort_array(collect_set("date")).alias("dates"))
    )


def _collect_dates_per_listed_city(cities: DataFrame, df: DataFrame) -> DataFrame:
    return cities.join(_collect_dates_per_city(df), "city", "left").withColumn(
        "dates", coalesce("dates", array())
    )


def _explode_date_gaps(dates: str) -> Column:
    """Generate a row with ``previous_date`` and ``next_date`` for each gap in a sorted date array."""
    gap_indices = f"filter(sequence(0, size({dates})), n -> datediff(get({dates}, n + 1), get({dates}, n)) > 1)"
    gap_struct = f"struct({dates}[n] AS previous_date, {dates}[n + 1] AS next_date)"
    return expr(f"inline(transform({gap_indices}, n -> {gap_struct}))")


def filter_valid_reports(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null city, date, maximum temperature and minimum temperature."""
    return drop_null_keys(df).where(
        f"{MAX_TEMP} IS NOT NULL AND {MIN_TEMP} IS NOT NULL"
    )


def date_gaps(df: DataFrame) -> DataFrame:
    """Return the gaps between each city's first and last date, with the number of ``missing_days``."""
    gaps = _collect_dates_per_city(df).select("city", _explode_date_gaps("dates"))
    return gaps.withColumn("missing_days", datediff("next_date", "previous_date") - 1)


def missing_days(
    cities: DataFrame, df: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return each listed city's missing dates in the inclusive range; an empty result means the history is complete.

    Data is expected from a city's first observation onwards, and always on ``end_date``.
    """
    expected_start = greatest(lit(start_date), least(get("dates", 0), lit(end_date)))
    missing_dates = array_except(sequence(expected_start, lit(end_date)), "dates")
    return _collect_dates_per_listed_city(cities, df).select(
        "city", explode(missing_dates).alias("date"), "lat", "lon"
    )


def find_missing_ranges(
    cities: DataFrame, df: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return each listed city's contiguous date ranges with no valid report, from ``start_date`` to ``end_date``."""
    coverage = _collect_dates_per_listed_city(
        cities,
        filter_valid_reports(df).where(col("date").between(start_date, end_date)),
    )
    padded_dates = concat(
        array(date_sub(lit(start_date), 1)), "dates", array(date_add(lit(end_date), 1))
    )
    return (
        coverage.withColumn("dates", padded_dates)
        .select("city", "lat", "lon", _explode_date_gaps("dates"))
        .selectExpr(
            "city",
            "lat",
            "lon",
            "date_add(previous_date, 1) AS start_date",
            "date_sub(next_date, 1) AS end_date",
            "datediff(next_date, previous_date) - 1 AS days",
        )
    )


def get_catch_up_ranges(cities: DataFrame, df: DataFrame, today: date) -> DataFrame:
    """Return one range per listed city, from the day after its last report to ``today``, which is always included."""
    last_reports = (
        filter_valid_reports(df)
        .where(col("date") < today)
        .groupBy("city")
        .agg(F.max("date").alias("last_report"))
    )
    return cities.join(last_reports, "city", "left").select(
        "city",
        "lat",
        "lon",
        coalesce(date_add("last_report", 1), lit(today)).alias("start_date"),
        lit(today).alias("end_date"),
    )


def count_rows_per_city(df: DataFrame) -> DataFrame:
    """Rank cities, including null, by row count, with each city's distinct day count and date range.

    Dates are aggregated map-side into 64-day bitmaps, which shuffles far fewer rows than a distinct count.
    """
    bitmaps = df.groupBy("city", expr("shiftright(unix_date(date), 6)")).agg(
        count("*").alias("row_count"),
        expr("bit_or(shiftleft(1L, unix_date(date) & 63)) AS days"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    counts = bitmaps.groupBy("city").agg(
        F.sum("row_count").alias("row_count"),
        expr("coalesce(sum(bit_count(days)), 0) AS distinct_days"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )
    ranked = with_global_row_number(counts, [desc("row_count"), asc_nulls_last("city")])
    return ranked.select(col("position").cast("int"), *counts.columns)


def find_unmatched_cities(df: DataFrame, cities: DataFrame) -> DataFrame:
    """Return names missing from ``cities``; ``listed_as`` is the listed city with the same normalised name, if any."""
    unmatched = (
        df.where("city IS NOT NULL")
        .groupBy("city")
        .agg(count("*").alias("row_count"), F.max("date").alias("last_date"))
        .join(cities, "city", "left_anti")
        .withColumn("folded", folded_name("city"))
    )
    name_lookup = cities.groupBy(folded_name("city").alias("folded")).agg(
        F.min("city").alias("listed_as")
    )
    return unmatched.join(name_lookup, "folded", "left").drop("folded")


def estimate_coverage(df: DataFrame) -> DataFrame:
    """Count rows and estimate distinct cities and city-days per month, per year and overall (``all``).

    HyperLogLog sketches are built once per month and merged for the yearly and overall estimates.
    """
    monthly_sketches = (
        drop_null_keys(df)
        .groupBy(year("date").alias("year"), month("date").alias("month"))
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg(xxhash64("city"), _SKETCH_BITS).alias("cities"),
            hll_sketch_agg(xxhash64("city", "date"), _SKETCH_BITS).alias("days"),
        )
    )
    periods = array(
        format_string("%04d-%02d", "year", "month"),
        format_string("%04d", "year"),
        lit("all"),
    )
    return (
        monthly_sketches.withColumn("period", explode(periods))
        .groupBy("period")
        .agg(
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("cities")).alias("city_count"),
            hll_sketch_estimate(hll_union_agg("days")).alias("city_days"),
        )
    )
