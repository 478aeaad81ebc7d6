"""Queries on raw API responses and daily CSV files."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from skyledger.operators.coverage import get_catch_up_ranges, find_missing_ranges
from skyledger.operators.history import reconcile
from skyledger.plans import ingest
from skyledger.schema import DAY_COLUMNS
from skyledger.session import scratch_folder
from skyledger.sources.day_files import infer_types
from skyledger.sources.inputs import read_input, read_observations, ensure_parallelism
from skyledger.sources.raw_history import RawHistory
from skyledger.sources.responses import (
    explode_daily_rows,
    parse_responses,
    with_query_string,
)

# Expected date range of the incremental feeds.
FEED_STARTS = date(2026, 1, 1)
FEED_ENDS = date(2026, 1, 21)


def _read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(
        read_input(spark, data_dir, "api_responses"), "response_id"
    )


def _read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_input(spark, data_dir, "day_file_lines"), "line_id")


def fetch_requests(
    spark: SparkSession, data_dir: str, today: date = FEED_STARTS
) -> DataFrame:
    """Build each listed city's daily API request, starting after its last observation to backfill outages."""
    cities = read_input(spark, data_dir, "cities")
    return with_query_string(
        get_catch_up_ranges(cities, read_observations(spark, data_dir), today)
    )


def fetch_to_day_file(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten API responses into one row per returned day and write the day file, reporting failed requests."""
    target_dir = output_dir or scratch_folder(spark, "fetch")
    return ingest.write_day_file(
        read_input(spark, data_dir, "api_responses"), target_dir
    )


def response_failures(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine failed responses, with the failure reason and whether a later retry succeeded."""
    target_dir = output_dir or scratch_folder(spark, "responses")
    failures = ingest.quarantine_responses(_read_responses(spark, data_dir), target_dir)
    return failures.select(
        "response_id",
        "city",
        "start_date",
        "end_date",
        "reason",
        "rows_delivered",
        "recovered",
    )


def refetch_ranges(
    spark: SparkSession,
    data_dir: str,
    first: date = FEED_STARTS,
    last: date = FEED_ENDS,
) -> DataFrame:
    """Return the fewest date ranges that cover exactly the expected days missing from the responses."""
    fetched = explode_daily_rows(parse_responses(_read_responses(spark, data_dir)))
    return find_missing_ranges(
        read_input(spark, data_dir, "cities"), fetched, first, last
    )


def reconcile_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare newly fetched records with the stored history and list the measures that differ."""
    return reconcile(
        explode_daily_rows(parse_responses(_read_responses(spark, data_dir))),
        read_observations(spark, data_dir),
    )


def parse_day_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the day files with the twelve-column schema, quarantining the raw text of malformed lines."""
    return ingest.parse_and_quarantine(
        _read_lines(spark, data_dir), output_dir or scratch_folder(spark, "day-files")
    )


def infer_day_file_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each column's type in every day file, and flag drift from the declared schema."""
    return infer_types(_read_lines(spark, data_dir))


def day_file_gate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Accept or reject each day file as a whole, based on the three quality gate checks."""
    return ingest.validate_and_route_day_files(
        _read_lines(spark, data_dir), output_dir or scratch_folder(spark, "file-gate")
    )


def append_day_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Import the observations as a raw CSV history, append each day file once, and return the full history."""
    history = RawHistory(spark, output_dir or scratch_folder(spark, "history"))
    history.append(
        ensure_parallelism(read_observations(spark, data_dir), "row_id"), label="import"
    )
    history.append_day_files(_read_lines(spark, data_dir))
    return (
        history.read().withColumn("city", expr("nullif(city, '')")).select(*DAY_COLUMNS)
    )
