"""Queries for duplicates, revisions and gaps in the history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import coverage, history
from skyledger.plans.maintain import DayHistory, compact_history
from skyledger.session import scratch_folder
from skyledger.sources.inputs import read_input, read_observations

# Expected date range of the history.
HISTORY_STARTS = date(2021, 1, 1)
HISTORY_ENDS = date(2025, 12, 31)


def latest_observations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compact the history into a table with one row per city and date, keeping the last appended row."""
    return compact_history(
        read_observations(spark, data_dir),
        output_dir or scratch_folder(spark, "compact"),
    )


def upsert_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the history keyed by city and date, upsert the new rows, and return each row with its merge action."""
    day_history = DayHistory(spark, output_dir or scratch_folder(spark, "days"))
    day_history.merge(read_observations(spark, data_dir), label="history")
    day_history.merge(read_input(spark, data_dir, "new_observations"), label="new")
    return day_history.read_with_action("new")


def observation_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the versions of each city-day with their validity intervals (SCD Type 2)."""
    return history.build_version_history(read_observations(spark, data_dir))


def duplicate_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find city-days stored more than once, distinguishing exact duplicates from conflicting revisions."""
    return history.find_duplicate_days(read_observations(spark, data_dir))


def out_of_order_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows appended after a row with a later date for the same city."""
    return history.find_out_of_order_rows(read_observations(spark, data_dir))


def date_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date gaps in each city's series, where row-based lags differ from calendar-day lags."""
    return coverage.date_gaps(read_observations(spark, data_dir))


def missing_observations(
    spark: SparkSession,
    data_dir: str,
    first: date = HISTORY_STARTS,
    last: date = HISTORY_ENDS,
) -> DataFrame:
    """Find expected dates with no observation for each listed city; an empty result means the history is complete."""
    return coverage.missing_days(
        read_input(spark, data_dir, "cities"),
        read_observations(spark, data_dir),
        first,
        last,
    )


def city_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cities by row count and report their date coverage."""
    return coverage.count_rows_per_city(read_observations(spark, data_dir))


def unlisted_city_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names in the history that are missing from the city list, with any match after normalisation."""
    return coverage.find_unmatched_cities(
        read_observations(spark, data_dir), read_input(spark, data_dir, "cities")
    )


def reporting_cities_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of cities and city-days per month, per year and overall."""
    return coverage.estimate_coverage(read_observations(spark, data_dir))
