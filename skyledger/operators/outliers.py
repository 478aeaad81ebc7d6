"""Detect, count and cap outliers using Tukey's fences.

Quartiles are order statistics, the k-th smallest of n finite values for k = ceil(n/4) and ceil(3n/4). The
fences lie 1.5 times the interquartile range (IQR) below Q1 and above Q3.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    col,
    expr,
    inline,
    lit,
    month,
    percentile_approx,
    struct,
    when,
)

from skyledger.functions.numeric import clamp_finite, double_literal, finite, is_finite
from skyledger.operators.days import get_latest_daily_records, nullify_non_finite
from skyledger.operators.quantiles import Bin, Histogram, query_histograms
from skyledger.schema import CAPPED_MEASURES, CONTINUOUS_MEASURES, DAY_KEY
from skyledger.session import create_small_dataframe

IQR_MULTIPLIER = 1.5

_FENCE_SCHEMA = (
    "value_count bigint, q1 double, q3 double, lower_fence double, upper_fence double"
)


class Fence(NamedTuple):
    """The quartiles and bounds of one measure. Without finite values they are None, and no value is an outlier."""

    value_count: int = 0
    q1: float | None = None
    q3: float | None = None
    lower: float | None = None
    upper: float | None = None

    def excludes(self, column: str) -> Column:
        """Check whether a value is finite and out of bounds. The bounds are literals, which allows predicate pushdown."""
        out_of_bounds = expr(
            f"{column} < {double_literal(self.lower)} OR {column} > {double_literal(self.upper)}"
        )
        return out_of_bounds & is_finite(column)

    def cap(self, column: str) -> Column:
        """Clamp the column to the bounds, replacing NaN and infinities with null."""
        return clamp_finite(column, self.lower, self.upper)


Fences = Mapping[str, Fence]


def _compute_fence(
    histogram: Histogram, trim_low: int = 0, trim_high: int = 0, rank_error: float = 0.0
) -> Fence:
    """Compute a column's fence, excluding the ``trim_low`` smallest and ``trim_high`` largest values."""
    value_count = histogram.size - trim_low - trim_high
    if not value_count:
        return Fence()
    q1, q3 = (
        histogram.value_at(
            trim_low + (quartile * value_count + 3) // 4, rank_error * value_count
        )
        for quartile in (1, 3)
    )
    margin = IQR_MULTIPLIER * (q3 - q1)
    return Fence(value_count, q1, q3, q1 - margin, q3 + margin)


def _count_outliers(histogram: Histogram, fence: Fence) -> tuple[int, int]:
    return (
        (histogram.count_below(fence.lower), histogram.count_above(fence.upper))
        if fence.value_count
        else (0, 0)
    )


def _build_measure_table(
    spark: SparkSession, stats: Mapping[str, Sequence], schema: str
) -> DataFrame:
    return create_small_dataframe(
        spark,
        [(name, *row) for name, row in stats.items()],
        f"measure string, {schema}",
    )


def fit_fences(df: DataFrame, measures: Sequence[str] = CAPPED_MEASURES) -> Fences:
    """Compute the exact fence of each measure."""
    return query_histograms(
        df, measures, lambda _, histogram: _compute_fence(histogram)
    )


def fences_to_dataframe(spark: SparkSession, fences: Fences) -> DataFrame:
    """Convert fences to a DataFrame with one row per measure, so they can be saved."""
    return _build_measure_table(spark, fences, _FENCE_SCHEMA)


def collect_fences(fences_df: DataFrame) -> Fences:
    """Collect the fences from ``fences_to_dataframe`` output, or from any report that extends its schema."""
    return {
        row.measure: Fence(
            row.value_count, row.q1, row.q3, row.lower_fence, row.upper_fence
        )
        for row in fences_df.collect()
    }


def count_outliers(df: DataFrame, rank_error: float = 0.01) -> DataFrame:
    """Return the fences of the continuous measures, with the exact number of ``outliers`` beyond those fences.

    Allowing a relative ``rank_error`` in the quartiles saves scans when most values are distinct.
    """

    def compute_stats(_: str, histogram: Histogram) -> tuple:
        fence = _compute_fence(histogram, rank_error=rank_error)
        return *fence, sum(_count_outliers(histogram, fence))

    schema = f"{_FENCE_SCHEMA}, outliers bigint"
    return _build_measure_table(
        df.sparkSession,
        query_histograms(df, CONTINUOUS_MEASURES, compute_stats),
        schema,
    )


def build_capping_report(df: DataFrame) -> DataFrame:
    """Report each measure's exact fences and its outlier counts before capping and, with refitted fences, after it.

    Capping is simulated on the histogram, so the recount needs no separate scan.
    """

    def compute_stats(measure: str, histogram: Histogram) -> tuple:
        fence = _compute_fence(histogram)

        def cap_value(value: float) -> float:
            return (
                min(max(value, fence.lower), fence.upper)
                if measure in CAPPED_MEASURES
                else value
            )

        capped = Histogram(
            Bin(cap_value(bin_min), cap_value(bin_max), size)
            for bin_min, bin_max, size in histogram.bins
        )
        return (
            *fence,
            measure in CAPPED_MEASURES,
            *_count_outliers(histogram, fence),
            sum(_count_outliers(capped, _compute_fence(capped))),
        )

    schema = f"{_FENCE_SCHEMA}, capped boolean, below_before bigint, above_before bigint, outliers_after bigint"
    return _build_measure_table(
        df.sparkSession,
        query_histograms(df, CONTINUOUS_MEASURES, compute_stats),
        schema,
    )


def trim_until_stable(
    df: DataFrame, measures: Sequence[str] = CONTINUOUS_MEASURES
) -> DataFrame:
    """Remove outliers and refit the fences until no outliers remain; report the final fences per measure.

    The remaining values are always contiguous in sorted order, so trimming adjusts two ranks without a rescan.
    """

    def compute_stats(_: str, histogram: Histogram) -> tuple:
        iterations, removed_counts = 0, (0, 0)
        while True:
            fence = _compute_fence(histogram, *removed_counts)
            outlier_counts = tuple(
                map(max, removed_counts, _count_outliers(histogram, fence))
            )
            if outlier_counts == removed_counts:
                return (
                    iterations,
                    fence.value_count,
                    sum(removed_counts),
                    fence.lower,
                    fence.upper,
                )
            iterations = iterations + 1
            removed_counts = outlier_counts

    schema = "rounds int, kept bigint, removed bigint, lower_fence double, upper_fence double"
    return _build_measure_table(
        df.sparkSession, query_histograms(df, measures, compute_stats), schema
    )


def cap(df: DataFrame, fences: Fences) -> DataFrame:
    """Replace NaN and infinities with null, and clamp temperature and wind outliers to their fences."""
    return df.withColumns(
        {
            name: fences[name].cap(name) if name in CAPPED_MEASURES else finite(name)
            for name in CONTINUOUS_MEASURES
        }
    )


def count_values_to_cap(fences: Fences) -> Column:
    """Count the values in each row that ``cap`` would clamp to a fence."""
    return sum(
        when(fences[name].excludes(name), 1).otherwise(0) for name in CAPPED_MEASURES
    )


def outlier_rows(df: DataFrame, measure: str, fence: Fence) -> DataFrame:
    """Return rows where ``measure`` is finite and outside the fence, with the bounds added as columns."""
    bound_columns = {
        "lower_fence": lit(fence.lower).cast("double"),
        "upper_fence": lit(fence.upper).cast("double"),
    }
    return df.where(fence.excludes(measure)).withColumns(bound_columns)


def find_local_outliers(
    observations: DataFrame, measures: Sequence[str] = CAPPED_MEASURES
) -> DataFrame:
    """Find daily values outside the fences for their city and calendar month, pooled across years.

    A group has at most 31 rows per year. That is far below the accuracy of the quantile sketch, so it retains
    every value and the quartiles are exact.
    """
    city_month_window = Window.partitionBy("city", month("date"))
    daily_df = nullify_non_finite(
        get_latest_daily_records(observations, measures)
    ).withColumns(
        {
            f"quartiles_{name}": percentile_approx(name, [0.25, 0.75], 10**7).over(
                city_month_window
            )
            for name in measures
        }
    )
    stack_args = ", ".join(
        f"'{name}', {name}, quartiles_{name}[0], quartiles_{name}[1]"
        for name in measures
    )
    margin = f"{IQR_MULTIPLIER}D * (q3 - q1)"
    return (
        daily_df.selectExpr(
            *DAY_KEY,
            f"stack({len(measures)}, {stack_args}) AS (measure, value, q1, q3)",
        )
        .selectExpr(
            *DAY_KEY,
            "measure",
            "value",
            f"q1 - {margin} AS lower_fence",
            f"q3 + {margin} AS upper_fence",
        )
        .where("value NOT BETWEEN lower_fence AND upper_fence")
    )


def alerts(df: DataFrame, fences: Fences) -> DataFrame:
    """Return one row per finite value outside its fences, with the ``side`` and the ``fence`` that it crossed."""
    measure_structs = [
        struct(
            lit(name).alias("measure"),
            col(name).alias("value"),
            fence.cap(name).alias("fence"),
        )
        for name, fence in fences.items()
    ]
    return (
        df.select("row_id", *DAY_KEY, inline(array(*measure_structs)))
        .where("value != fence")
        .selectExpr(
            "row_id",
            "measure",
            *DAY_KEY,
            "value",
            "if(value < fence, 'low', 'high') AS side",
            "fence",
        )
    )
