"""Streaming ingestion of day files and API responses."""

from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from skyledger.functions.calendar import utc_epoch_hour
from skyledger.operators.days import drop_null_keys
from skyledger.operators.ranking import last_per_group
from skyledger.schema import DAY_COLUMNS, DAY_KEY
from skyledger.session import cached, run_concurrently, materialize
from skyledger.sources.day_files import to_numbered_lines, parse_lines
from skyledger.sources.inputs import file_stream_reader, ensure_parallelism
from skyledger.sources.raw_history import RawHistory
from skyledger.sources.responses import (
    explode_daily_rows,
    failed_responses,
    parse_responses,
)
from skyledger.sources.tables import KeyedTable, Table
from skyledger.streaming.runner import process_available

_MAX_PATHS_PER_BATCH = 10_000


def append_landed_files(
    spark: SparkSession, landing_dir: str, history_dir: str
) -> None:
    """Append CSV day files that are new or modified since the last call to the raw history."""
    history = RawHistory(spark, history_dir)
    lines_df = file_stream_reader(spark).text(landing_dir).select("value", "_metadata")
    process_available(
        lines_df,
        history_dir,
        lambda batch_df, _: history.append_day_files(to_numbered_lines(batch_df)),
    )

    # A file stream never reprocesses a path, so detect modified files by comparing the listing with the history.
    listing = (
        spark.read.format("binaryFile")
        .load(landing_dir)
        .where("length > 0")
        .select("path", "_metadata.*")
    )
    modified = (
        listing.join(history.files(), "file_name")
        .where("file_modification_time != landed_at")
        .select("path")
    )
    for files in batched(materialize(modified).toLocalIterator(), _MAX_PATHS_PER_BATCH):
        history.append_rewritten_files(
            to_numbered_lines(spark.read.text([file.path for file in files]))
        )


def ingest_day_files(lines_df: DataFrame, output_dir: str) -> Table:
    """Append all parsed lines to ``raw`` and upsert the latest line per city and date into ``latest``."""
    spark = lines_df.sparkSession
    raw = Table(spark, f"{output_dir}/raw")
    latest = KeyedTable(spark, f"{output_dir}/latest", DAY_KEY, sort_by=["date"])

    def deduplicate(df: DataFrame) -> DataFrame:
        return last_per_group(df, DAY_KEY, ["line_id"], summed=["copies"])

    def process_batch(batch_df: DataFrame, label: str) -> None:
        df = parse_lines(ensure_parallelism(batch_df, "line_id")).select(
            *DAY_COLUMNS, "line_id", "file_name", "malformed"
        )
        with cached(df) as parsed_df:
            daily_df = (
                drop_null_keys(parsed_df)
                .drop("malformed")
                .withColumn("copies", lit(1).cast("bigint"))
            )
            run_concurrently(
                spark,
                lambda: raw.append(parsed_df, label),
                lambda: latest.merge(daily_df, deduplicate, label),
            )

    process_available(lines_df, output_dir, process_batch)
    return latest


def ingest_responses(responses_df: DataFrame, output_dir: str) -> Table:
    """Append parsed ``rows`` and ``failed_responses``, and maintain API call metrics per UTC hour in ``ledger``.

    Calls are counted per hour and city so that each hour's distinct city count stays exact across batches.
    """
    spark = responses_df.sparkSession
    rows_table = Table(spark, f"{output_dir}/rows")
    failures_table = Table(spark, f"{output_dir}/failed_responses")
    call_counts = KeyedTable(
        spark, f"{output_dir}/calls_per_city", ["hour", "city"], sort_by=["hour"]
    )
    ledger = KeyedTable(spark, f"{output_dir}/ledger", ["hour_start"])
    sum_exprs = [
        F.sum(name).alias(name) for name in ("calls", "failed_calls", "rows_delivered")
    ]

    def update_ledger(parsed_df: DataFrame, label: str) -> None:
        calls_df = parsed_df.withColumn(
            "hour", utc_epoch_hour("fetched_at")
        ).selectExpr(
            "hour",
            "city",
            "1L AS calls",
            "bigint(reason IS NOT NULL) AS failed_calls",
            "rows_delivered",
        )
        call_counts.merge(
            calls_df, lambda df: df.groupBy("hour", "city").agg(*sum_exprs), label
        )
        hourly_df = (
            call_counts.matching(calls_df.select("hour"))
            .groupBy(expr("timestamp_seconds(hour * 3600) AS hour_start"))
            .agg(*sum_exprs, count("*").alias("city_count"))
        )
        ledger.upsert(hourly_df, label)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        with cached(
            parse_responses(ensure_parallelism(batch_df, "response_id"))
        ) as parsed_df:
            run_concurrently(
                spark,
                lambda: rows_table.append(explode_daily_rows(parsed_df), label),
                lambda: failures_table.append(failed_responses(parsed_df), label),
                lambda: update_ledger(parsed_df, label),
            )

    process_available(responses_df, output_dir, process_batch)
    return ledger
