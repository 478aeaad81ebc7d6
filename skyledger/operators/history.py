"""Deduplication, version history and reconciliation for days that were fetched more than once."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    expr,
    lag,
    lead,
    lit,
    row_number,
)

from skyledger.functions.calendar import utc_day
from skyledger.functions.numeric import finite
from skyledger.operators.days import (
    get_latest_daily_records,
    drop_null_keys,
    nullify_non_finite,
)
from skyledger.operators.ranking import last_per_group, top_n_per_group
from skyledger.operators.series import SLICE_COLUMN, SlicedSeries
from skyledger.operators.sieve import bloom_filter_join
from skyledger.schema import DAY_COLUMNS, DAY_KEY, MAX_TEMP, MEASURES, RAIN
from skyledger.session import materialize

# Struct equality suits change detection: null equals null, NaN equals NaN and -0.0 equals 0.0.
_MEASURES_STRUCT = f"struct({', '.join(MEASURES)})"


def compact(observations: DataFrame) -> DataFrame:
    """Deduplicate to the last appended row per city and day, keeping all columns and adding a ``copies`` count."""
    counted_df = drop_null_keys(observations).withColumn("copies", lit(1))
    return last_per_group(
        counted_df, DAY_KEY, ["row_id"], summed=["copies"], rereadable=True
    )


def find_duplicate_days(observations: DataFrame) -> DataFrame:
    """Find days stored more than once; ``variants`` is 1 for exact duplicates and greater for revisions."""
    variants_df = (
        drop_null_keys(observations)
        .groupBy(*DAY_COLUMNS)
        .agg(
            count("*").alias("copies"),
            F.min("row_id").alias("first"),
            F.max("row_id").alias("last"),
        )
    )
    temperature = finite(MAX_TEMP)
    return (
        variants_df.groupBy(*DAY_KEY)
        .agg(
            F.sum("copies").alias("copies"),
            count("*").alias("variants"),
            F.min("first").alias("first_row_id"),
            F.max("last").alias("last_row_id"),
            (F.max(temperature) - F.min(temperature)).alias("temp_spread"),
        )
        .where("copies > 1")
    )


def find_out_of_order_rows(observations: DataFrame) -> DataFrame:
    """Find rows appended after a later date for the same city, and report how many days behind they are."""
    df = drop_null_keys(observations).select("row_id", *DAY_KEY, "ingested_at")
    return (
        SlicedSeries(df, ["city"], ["row_id"])
        .with_earlier_max(df, "date", "latest_date_before")
        .where("date < latest_date_before")
        .select(
            "row_id",
            *DAY_KEY,
            "latest_date_before",
            datediff("latest_date_before", "date").alias("days_behind"),
            datediff(utc_day("ingested_at"), "date").alias("days_late"),
        )
    )


def build_version_history(observations: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per run of identical fetches of a day, with its validity interval."""
    df = drop_null_keys(observations)
    # Date comes first in the key because dates sort faster than city names.
    series = SlicedSeries(df, ["date", "city"], ["row_id"])
    measures = expr(_MEASURES_STRUCT)
    flagged_df = series.look_back(
        df, lambda window: {"starts": ~measures.eqNullSafe(lag(measures).over(window))}
    )
    slice_window = series.window
    running_window = slice_window.rowsBetween(Window.unboundedPreceding, 0)
    unbounded_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    versions_df = (
        flagged_df.withColumns(
            {
                "place": row_number().over(slice_window),
                "end": count("*").over(unbounded_window) + 1,
            }
        )
        .where("starts OR place = 1")
        .withColumns(
            {
                "version": count_if("starts").over(running_window),
                "valid_from": col("ingested_at"),
                "valid_to": lead("ingested_at").over(slice_window),
                "copies": coalesce(lead("place").over(slice_window), "end")
                - col("place"),
            }
        )
    )
    if series.is_cut:
        versions_df = _renumber_versions(versions_df, series)
    return versions_df.select(
        *DAY_KEY,
        col("version").cast("int"),
        "row_id",
        MAX_TEMP,
        RAIN,
        "valid_from",
        "valid_to",
        "copies",
    )


def _renumber_versions(versions_df: DataFrame, series: SlicedSeries) -> DataFrame:
    """Convert per-slice version numbers to per-day ones. Version 0 continues the last version of an earlier slice.

    Both broadcast tables have at most one row per slice of a day that was split into slices.
    """
    preceding_window = (
        Window.partitionBy(*DAY_KEY)
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slice_stats_df = (
        series.of_cut_keys(versions_df)
        .groupBy(*DAY_KEY, SLICE_COLUMN)
        .agg(
            F.max("version").alias("started"),
            expr("sum(copies) FILTER (WHERE version = 0) AS continued"),
            expr("min(valid_from) FILTER (WHERE version = 1) AS next_from"),
        )
        .withColumn("before", F.sum("started").over(preceding_window))
    )
    version_ends_df = slice_stats_df.groupBy(
        *DAY_KEY, col("before").alias("version")
    ).agg(F.sum("continued").alias("continued"), F.min("next_from").alias("next_from"))
    return (
        versions_df.where("version > 0")
        .join(
            broadcast(slice_stats_df.select(*DAY_KEY, SLICE_COLUMN, "before")),
            [*DAY_KEY, SLICE_COLUMN],
            "left",
        )
        .withColumn("version", expr("version + coalesce(before, 0)"))
        .join(broadcast(version_ends_df), [*DAY_KEY, "version"], "left")
        .withColumns(
            {
                "copies": expr("copies + coalesce(continued, 0)"),
                "valid_to": coalesce("valid_to", "next_from"),
            }
        )
    )


def with_merge_action(source_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Add the ``action`` an upsert would take for each source day: ``inserted``, ``unchanged`` or ``updated``."""
    action_expr = f"""CASE WHEN _stored IS NULL THEN 'inserted'
                      WHEN _stored = {_MEASURES_STRUCT} THEN 'unchanged' ELSE 'updated' END"""
    existing_df = target_df.selectExpr(*DAY_KEY, f"{_MEASURES_STRUCT} AS _stored")
    return (
        source_df.join(existing_df, DAY_KEY, "left")
        .withColumn("action", expr(action_expr))
        .drop("_stored")
    )


def reconcile(fetched_df: DataFrame, observations: DataFrame) -> DataFrame:
    """Compare the latest fetch of each day with the stored record, and list the measures that differ.

    The history is filtered to the fetched days before it is deduplicated.
    """
    latest_df = materialize(
        top_n_per_group(
            drop_null_keys(fetched_df),
            DAY_KEY,
            [desc("response_id"), desc("position")],
            1,
            "age",
        )
    )
    matched_df = bloom_filter_join(
        observations, latest_df.select(*DAY_KEY), DAY_KEY, ["row_id"], "left_semi"
    )
    stored_df = nullify_non_finite(
        get_latest_daily_records(matched_df, MEASURES)
    ).selectExpr(*DAY_KEY, "row_id", f"{_MEASURES_STRUCT} AS stored")
    diff_exprs = ", ".join(
        f"if(row_id IS NULL OR {name} <=> stored.{name}, NULL, '{name}')"
        for name in MEASURES
    )
    status_expr = "CASE WHEN row_id IS NULL THEN 'new' WHEN size(changed_columns) = 0 THEN 'same' ELSE 'changed' END"
    return (
        latest_df.join(stored_df, DAY_KEY, "left")
        .withColumn("changed_columns", expr(f"array_compact(array({diff_exprs}))"))
        .selectExpr(
            *DAY_KEY,
            "response_id",
            "row_id",
            f"{status_expr} AS status",
            "changed_columns",
        )
    )
