"""Streaming jobs that update serving tables from observations, which may arrive out of order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import date_add, expr, max_by

from skyledger.functions.calendar import utc_day, week_start
from skyledger.operators.days import (
    city_days,
    get_latest_daily_records,
    drop_null_keys,
    nullify_non_finite,
)
from skyledger.operators.features import lag_columns, with_rolling_mean
from skyledger.operators.ranking import last_per_group
from skyledger.plans.maintain import MonthlySummaryStore
from skyledger.schema import DAY_KEY, GUST, MAX_TEMP, MIN_TEMP
from skyledger.session import run_concurrently, materialize
from skyledger.sources.city_calendars import CityCalendars
from skyledger.sources.tables import KeyedTable, Table
from skyledger.streaming.runner import process_available


def upsert_current_conditions(stream_df: DataFrame, output_dir: str) -> Table:
    """Upsert each city's latest row by date into ``current``, breaking ties by highest ``row_id``."""
    current_table = KeyedTable(
        stream_df.sparkSession, f"{output_dir}/current", ["city"]
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        current_table.merge(
            batch_df, lambda df: last_per_group(df, ["city"], ["date", "row_id"]), label
        )

    process_available(drop_null_keys(stream_df), output_dir, process_batch)
    return current_table


def update_monthly_aggregates(
    stream_df: DataFrame, output_dir: str
) -> MonthlySummaryStore:
    """Maintain monthly aggregates per city in ``months``. A later fetch of a day retracts its earlier values."""
    metrics = (
        "days",
        "rainy_days",
        "avg_max_temp",
        "highest_temp",
        "lowest_temp",
        "rainfall",
    )
    monthly_store = MonthlySummaryStore(stream_df.sparkSession, output_dir, metrics)
    process_available(stream_df, output_dir, monthly_store.merge_days)
    return monthly_store


def update_weekly_extremes(
    stream_df: DataFrame, output_dir: str, grace_days: int = 3
) -> Table:
    """Maintain each city's weekly (Monday to Sunday) extremes in ``weeks`` and route late rows to ``late_rows``.

    A row is late if it was ingested more than ``grace_days`` after its week's Sunday. Lateness depends only on the
    row, not on a watermark, so replays and backlogs produce the same results.
    """
    spark = stream_df.sparkSession
    weekly_table = KeyedTable(
        spark, f"{output_dir}/weeks", ["city", "week_start"], sort_by=["week_start"]
    )
    late_rows_table = Table(spark, f"{output_dir}/late_rows")

    def aggregate_by_week(df: DataFrame) -> DataFrame:
        return df.groupBy(*weekly_table.key).agg(
            F.sum("on_time_rows").alias("on_time_rows"),
            F.sum("late_rows").alias("late_rows"),
            F.max("highest_temp").alias("highest_temp"),
            F.min("lowest_temp").alias("lowest_temp"),
            F.max("max_wind_gust").alias("max_wind_gust"),
        )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        metrics_df = nullify_non_finite(batch_df).selectExpr(
            *weekly_table.key,
            "bigint(NOT late) AS on_time_rows",
            "bigint(late) AS late_rows",
            f"if(late, NULL, {MAX_TEMP}) AS highest_temp",
            f"if(late, NULL, {MIN_TEMP}) AS lowest_temp",
            f"if(late, NULL, {GUST}) AS max_wind_gust",
        )
        run_concurrently(
            spark,
            lambda: late_rows_table.append(batch_df.where("late").drop("late"), label),
            lambda: weekly_table.merge(metrics_df, aggregate_by_week, label),
        )

    is_late = utc_day("ingested_at") > date_add(week_start(), 6 + grace_days)
    process_available(
        drop_null_keys(stream_df).withColumns(
            {"week_start": week_start(), "late": is_late}
        ),
        output_dir,
        process_batch,
    )
    return weekly_table


def update_lag_features(stream_df: DataFrame, output_dir: str) -> Table:
    """Maintain lag and rolling mean features in ``days``, recomputing the days that follow a late or revised row.

    Only the two stored days on either side of each incoming day are read, and only changed rows are written.
    """
    features_table = KeyedTable(
        stream_df.sparkSession, f"{output_dir}/days", DAY_KEY, sort_by=["date"]
    )
    calendars = CityCalendars(stream_df.sparkSession, f"{output_dir}/calendars")
    state_expr = "struct(row_id, temp_lag_1, temp_lag_2)"

    def process_batch(batch_df: DataFrame, label: str) -> None:
        new_df = materialize(
            nullify_non_finite(get_latest_daily_records(batch_df, [MAX_TEMP]))
        )
        calendars.add(new_df, label)
        if not features_table.exists():
            features_table.upsert(_with_lag_features(new_df), label)
            return
        nearby_days_df = materialize(calendars.around(new_df))
        stored_df = features_table.matching(nearby_days_df.select(*DAY_KEY)).withColumn(
            "was", expr(state_expr)
        )
        merged_df = (
            new_df.unionByName(stored_df, allowMissingColumns=True)
            .unionByName(nearby_days_df, allowMissingColumns=True)
            .groupBy(*DAY_KEY)
            .agg(
                F.max("row_id").alias("row_id"),
                max_by(MAX_TEMP, "row_id").alias(MAX_TEMP),
                F.max("was").alias("was"),
                F.max("is_affected").alias("is_affected"),
            )
        )
        changed_df = _with_lag_features(merged_df).where(
            f"is_affected AND NOT was <=> {state_expr}"
        )
        features_table.upsert(changed_df.drop("was", "is_affected"), label)

    process_available(stream_df, output_dir, process_batch)
    return features_table


def _with_lag_features(daily_df: DataFrame) -> DataFrame:
    lagged_df = daily_df.withColumns(lag_columns(city_days()))
    return with_rolling_mean(lagged_df).drop("prev_date")
