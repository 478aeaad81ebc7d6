"""Ingestion jobs: convert landed API responses to the day file and validate landed day files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr

from skyledger.operators.days import drop_null_keys
from skyledger.operators.quality import validate_day_files
from skyledger.operators.skew import lookup_join, salted_join
from skyledger.schema import DAY_COLUMNS, DAY_KEY, DAY_TYPES, to_ddl
from skyledger.session import run_concurrently, materialize
from skyledger.sources.day_files import (
    to_numbered_lines,
    with_file_order_id,
    parse_lines,
)
from skyledger.sources.inputs import get_scan_task_count
from skyledger.sources.raw_history import RawHistory
from skyledger.sources.responses import (
    explode_daily_rows,
    failed_responses,
    parse_responses,
)
from skyledger.sources.tables import CsvTable, Table

PARSED_LINE_COLUMNS = ["line_id", "file_name", *DAY_COLUMNS, "malformed"]


def day_file(spark: SparkSession, base_dir: str) -> CsvTable:
    """Return the headerless day file table. Reading its part files in name order yields rows in fetch order."""
    return CsvTable(spark, f"{base_dir}/day_file", to_ddl(DAY_TYPES), header=False)


def write_day_file(responses_df: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite ``day_file`` with the rows parsed from the responses, and return them.

    Failed or truncated responses do not fail the job; they are written to ``failed_responses``.
    """
    spark = responses_df.sparkSession
    parsed_df = materialize(
        parse_responses(
            responses_df.repartitionByRange(
                get_scan_task_count(responses_df), "response_id"
            )
        )
    )
    daily_df = explode_daily_rows(parsed_df)
    run_concurrently(
        spark,
        lambda: day_file(spark, output_dir).replace(
            daily_df.sortWithinPartitions("response_id", "position")
        ),
        lambda: Table(spark, f"{output_dir}/failed_responses").replace(
            failed_responses(parsed_df)
        ),
    )
    return daily_df


def append_day_file(
    spark: SparkSession, fetch_dir: str, history: RawHistory, label: str
) -> None:
    """Append the day file written by ``write_day_file`` to the history, at most once per label."""
    if not history.holds(label):
        history.append(
            with_file_order_id(day_file(spark, fetch_dir).read(), "row_id"), label
        )


def import_history(spark: SparkSession, source_dir: str, history_dir: str) -> DataFrame:
    """Import each CSV file (with header) into the raw history once, and return the history with a ``malformed`` flag.

    A field that cannot be parsed as its type becomes null, and the raw record is written to the history's quarantine.
    """
    history = RawHistory(spark, history_dir)
    history.import_csv(source_dir)
    return history.read_with_malformed()


def ingest_overwritten_file(spark: SparkSession, path: str, history_dir: str) -> None:
    """Append a headerless day file that is overwritten daily, unless it is unchanged since the previous run."""
    RawHistory(spark, history_dir).append_unless_repeated(
        to_numbered_lines(spark.read.text(path))
    )


def compute_append_stats(history: RawHistory) -> DataFrame:
    """Count the appended rows, malformed rows and first-seen city-days for each non-empty ``arrival``."""
    counts_df = (
        history.read_with_malformed()
        .groupBy("arrival")
        .agg(
            count("*").alias("appended_rows"),
            count_if("malformed").alias("malformed_rows"),
        )
    )
    first_seen_df = (
        drop_null_keys(history.read())
        .groupBy(*DAY_KEY)
        .agg(F.min("arrival").alias("arrival"))
    )
    return counts_df.join(
        first_seen_df.groupBy("arrival").agg(count("*").alias("new_days")),
        "arrival",
        "left",
    ).fillna(0)


def quarantine_responses(responses_df: DataFrame, output_dir: str) -> DataFrame:
    """Quarantine failed responses with their bodies; ``recovered`` flags requests that later succeeded."""
    request_key = ["city", "start_date", "end_date"]
    parsed_df = materialize(parse_responses(responses_df).drop("daily"))
    successes_df = (
        parsed_df.where("reason IS NULL")
        .groupBy(*request_key)
        .agg(F.max("response_id").alias("last_success"))
    )
    failures_df = (
        salted_join(
            failed_responses(parsed_df),
            successes_df,
            request_key,
            ["response_id"],
            "left",
        )
        .withColumn("recovered", expr("coalesce(last_success > response_id, false)"))
        .drop("last_success")
    )
    quarantine_table = Table(
        responses_df.sparkSession, f"{output_dir}/failed_responses"
    )
    quarantine_table.replace(failures_df)
    return quarantine_table.read()


def parse_and_quarantine(lines_df: DataFrame, output_dir: str) -> DataFrame:
    """Return the parsed day file rows, and write the raw text of malformed lines to ``malformed_lines``."""
    parsed_df = materialize(parse_lines(lines_df))
    malformed_df = parsed_df.where("malformed").select("line_id", "file_name", "line")
    Table(lines_df.sparkSession, f"{output_dir}/malformed_lines").replace(malformed_df)
    return parsed_df.select(*PARSED_LINE_COLUMNS)


def validate_and_route_day_files(lines_df: DataFrame, output_dir: str) -> DataFrame:
    """Validate each file as a whole, routing its rows to ``accepted_rows`` or its raw lines to ``refused_lines``."""
    spark = lines_df.sparkSession
    parsed_df = materialize(parse_lines(lines_df).select(*PARSED_LINE_COLUMNS))
    validation_df = materialize(validate_day_files(lines_df, parsed_df))

    def write(name: str, df: DataFrame, condition: str) -> None:
        files_df = validation_df.where(condition).select("file_name")
        Table(spark, f"{output_dir}/{name}").replace(
            lookup_join(df, files_df, ["file_name"], ["line_id"], "left_semi")
        )

    run_concurrently(
        spark,
        lambda: write("accepted_rows", parsed_df, "accepted"),
        lambda: write("refused_lines", lines_df, "NOT accepted"),
    )
    return validation_df
