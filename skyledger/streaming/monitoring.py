"""Streaming jobs that monitor incoming observations for outliers and daily completeness."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from skyledger.operators.coverage import filter_valid_reports
from skyledger.operators.outliers import Fences, alerts
from skyledger.schema import DAY_KEY
from skyledger.sources.tables import KeyedTable, Table
from skyledger.streaming.runner import process_available


def emit_outlier_alerts(stream_df: DataFrame, fences: Fences, output_dir: str) -> Table:
    """Append each value outside its outlier bounds to ``alerts``, deduplicating redelivered rows."""
    alerts_table = KeyedTable(
        stream_df.sparkSession,
        f"{output_dir}/alerts",
        ["row_id", "measure"],
        sort_by=["row_id"],
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        new_df = batch_df.distinct()
        if alerts_table.exists():
            new_df = new_df.join(
                alerts_table.matching(new_df.select(*alerts_table.key)),
                alerts_table.key,
                "left_anti",
            )
        alerts_table.upsert(new_df, label)

    process_available(alerts(stream_df, fences), output_dir, process_batch)
    return alerts_table


def track_day_readiness(
    stream_df: DataFrame, cities_df: DataFrame, output_dir: str
) -> Table:
    """Maintain ``status`` with how many expected cities have reported for each date and whether all have."""
    spark = stream_df.sparkSession
    reports_table = KeyedTable(
        spark, f"{output_dir}/first_reports", DAY_KEY, sort_by=["date"]
    )
    status_table = KeyedTable(spark, f"{output_dir}/status", ["date"])
    expected_count = cities_df.count()

    def get_first_reports(df: DataFrame) -> DataFrame:
        earliest_df = df.groupBy(*DAY_KEY).agg(
            F.min("ingested_at").alias("ingested_at")
        )
        return earliest_df.join(cities_df, "city", "left_semi")

    def process_batch(batch_df: DataFrame, label: str) -> None:
        reports_table.merge(batch_df, get_first_reports, label)
        status_df = (
            reports_table.matching(batch_df.select("date"))
            .groupBy("date")
            .agg(
                expr(f"{expected_count}L AS expected_cities"),
                expr("count(*) AS reported_cities"),
                expr(f"count(*) = {expected_count} AS ready"),
                expr("max(ingested_at) AS last_city_at"),
            )
        )
        status_table.upsert(status_df, label)

    process_available(
        filter_valid_reports(stream_df).select(*DAY_KEY, "ingested_at"),
        output_dir,
        process_batch,
    )
    return status_table
