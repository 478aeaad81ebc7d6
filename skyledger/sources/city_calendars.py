"""Per-city date index for looking up adjacent dates without scanning the city's time series."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count_if, datediff, expr, inline, struct

from skyledger.schema import DAY_KEY
from skyledger.sources.tables import KeyedTable


def _compute_block_runs(days_df: DataFrame) -> DataFrame:
    """Find runs of consecutive dates per city and 64-day block, using a bitmap with one bit per day."""
    bitmaps_df = days_df.groupBy("city", expr("unix_date(date) & ~63 AS start")).agg(
        expr("bit_or(shiftleft(1L, unix_date(date) & 63)) AS days")
    )
    run_starts, run_ends = (
        f"filter(sequence(0, 63), day -> getbit(days & ~{shift}(days, 1), day) = 1)"
        for shift in ("shiftleft", "shiftrightunsigned")
    )
    run_expr = "struct(date_from_unix_date(start + since) AS since, date_from_unix_date(start + until) AS until)"
    return bitmaps_df.selectExpr(
        "city",
        f"zip_with({run_starts}, {run_ends}, (since, until) -> {run_expr}) AS runs",
    )


def _merge_runs(calendars: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping runs, returning one row per city. Group size is bounded by the date range."""
    window = Window.partitionBy("city").orderBy("since", "until")
    prev_max_end = F.max("until").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        calendars.select("city", inline("runs"))
        .withColumn("after_gap", datediff("since", prev_max_end) > 1)
        .withColumn("run", count_if("after_gap").over(window))
        .groupBy("city", "run")
        .agg(F.min("since").alias("since"), F.max("until").alias("until"))
        .groupBy("city")
        .agg(collect_list(struct("since", "until")).alias("runs"))
    )


def _before(date_col: str) -> str:
    return f"array_max(transform(runs, run -> if(run.since < {date_col}, least(run.until, {date_col} - 1), NULL)))"


def _next_day_expr(date_col: str) -> str:
    return f"array_min(transform(runs, run -> if(run.until > {date_col}, greatest(run.since, {date_col} + 1), NULL)))"


class CityCalendars:
    """Persistent index storing runs of consecutive dates, with one row per city."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, ["city"])

    def add(self, days_df: DataFrame, label: str) -> None:
        self._table.merge(_compute_block_runs(days_df), _merge_runs, label)

    def around(self, days_df: DataFrame) -> DataFrame:
        """Return each input date with its city's two preceding and two following indexed dates, regardless of gaps.

        Input dates must already be indexed. ``is_affected`` flags them and any date whose two lags depend on them.
        """
        days_df = days_df.select(*DAY_KEY).distinct()
        preceding_args = f"{_before('previous')}, false, previous, false"
        return (
            days_df.join(self._table.matching(days_df.select("city")), "city")
            .selectExpr(
                "*",
                f"{_before('date')} AS previous",
                f"{_next_day_expr('date')} AS next",
            )
            .selectExpr(
                "city",
                f"stack(5, {preceding_args}, date, true, next, true, {_next_day_expr('next')}, true) AS (date, hit)",
            )
            .where("date IS NOT NULL")
            .groupBy(*DAY_KEY)
            .agg(F.max("hit").alias("is_affected"))
        )
