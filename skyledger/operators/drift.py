"""Measure distribution drift between a new feed and the historical data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    expr,
    lit,
    month,
    spark_partition_id,
)

from skyledger.operators.days import get_latest_daily_records, nullify_non_finite
from skyledger.operators.ranking import with_exclusive_prefix_sum
from skyledger.operators.skew import lookup_join
from skyledger.schema import CONTINUOUS_MEASURES
from skyledger.session import materialize

_GROUP_KEY = ["month", "measure"]
_SIDES = ("new", "history")


def _count_values(history_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Count the ``new`` and ``history`` daily records per month, measure and ``value``, including nulls."""
    month_column = {"month": month("date")}
    new_daily_df = materialize(
        get_latest_daily_records(new_df, CONTINUOUS_MEASURES).withColumns(month_column)
    )
    city_months_df = new_daily_df.select("city", "month").distinct()
    baseline_df = lookup_join(
        history_df.withColumns(month_column),
        city_months_df,
        city_months_df.columns,
        ["row_id"],
        "left_semi",
    )
    baseline_daily_df = get_latest_daily_records(
        baseline_df, CONTINUOUS_MEASURES
    ).withColumns(month_column)
    return (
        nullify_non_finite(
            new_daily_df.withColumn("is_new", lit(True)).unionByName(
                baseline_daily_df.withColumn("is_new", lit(False))
            )
        )
        .unpivot(["month", "is_new"], CONTINUOUS_MEASURES, "measure", "value")
        .groupBy(*_GROUP_KEY, "value")
        .agg(count_if("is_new").alias("new"), count_if(~col("is_new")).alias("history"))
    )


def _median(side: str) -> Column:
    return expr(
        f"min(if({side} > 0 AND 2 * ({side}_below + {side}) >= {side}_count, value, NULL)) AS {side}_median"
    )


def compute_drift(history_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Compare new daily records with the same cities' history, per calendar month and measure.

    Reports each side's count and lower median of finite values. ``distance`` is the exact Kolmogorov-Smirnov statistic,
    or null if a side is empty. The distinct values are range-partitioned, so no task sorts a whole month.
    """
    partitioned_df = _count_values(history_df, new_df).repartitionByRange(
        *_GROUP_KEY, "value"
    )
    counts_df = materialize(partitioned_df.withColumn("part", spark_partition_id()))
    # The totals are small enough to broadcast: at most twelve months times eight measures.
    count_exprs = [
        expr(f"sum(nvl2(value, {side}, 0)) AS {side}_count") for side in _SIDES
    ]
    totals_df = materialize(counts_df.groupBy(*_GROUP_KEY).agg(*count_exprs))

    values_df = counts_df.where("value IS NOT NULL")
    for side in _SIDES:
        values_df = with_exclusive_prefix_sum(
            values_df, side, _GROUP_KEY, ["part"], ["value"], f"{side}_below"
        )
    new_cdf, history_cdf = (
        expr(f"try_divide({side}_below + {side}, {side}_count)") for side in _SIDES
    )
    ks_statistic = F.max(F.abs(new_cdf - history_cdf)).alias("distance")
    stats_df = (
        values_df.join(broadcast(totals_df), _GROUP_KEY)
        .groupBy(*_GROUP_KEY)
        .agg(*map(_median, _SIDES), ks_statistic)
    )
    return totals_df.join(stats_df, _GROUP_KEY, "left")
