"""Table maintenance jobs: compaction, upserts, quarantine and incremental summaries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when

from skyledger.functions.calendar import calendar_parts
from skyledger.operators.days import (
    HAS_CITY_AND_DATE,
    get_latest_daily_records,
    drop_null_keys,
)
from skyledger.operators.history import compact, with_merge_action
from skyledger.operators.quality import split_by_rules
from skyledger.operators.ranking import last_per_group
from skyledger.operators.repairs import build_change_log, repair_observations
from skyledger.operators.summaries import SummarySpec, summarise
from skyledger.schema import (
    DAY_COLUMNS,
    DAY_KEY,
    APPARENT_MAX,
    GUST,
    MAX_TEMP,
    MEASURES,
    MIN_TEMP,
    RAIN,
    WIND,
)
from skyledger.session import run_concurrently, staged
from skyledger.sources.tables import KeyedTable, Table


def compact_history(observations_df: DataFrame, output_dir: str) -> DataFrame:
    """Deduplicate by city and date, keeping the last appended row, and write the result to ``compacted``."""
    table = Table(observations_df.sparkSession, f"{output_dir}/compacted")
    table.replace(compact(observations_df))
    return table.read()


def quarantine_rows(observations_df: DataFrame, output_dir: str) -> DataFrame:
    """Write rows that pass the quality rules to ``clean`` and the rest to ``quarantine``; return the latter."""
    spark = observations_df.sparkSession
    valid_df, invalid_df = split_by_rules(observations_df)
    clean_table = Table(spark, f"{output_dir}/clean")
    quarantine_table = Table(spark, f"{output_dir}/quarantine")
    for draft in run_concurrently(
        spark,
        lambda: clean_table.draft(valid_df),
        lambda: quarantine_table.draft(invalid_df),
    ):
        draft.publish()
    return quarantine_table.read()


def write_repaired_history(
    observations_df: DataFrame, cities_df: DataFrame, output_dir: str
) -> DataFrame:
    """Write repaired records to ``repaired``, the change log to ``changes`` and null-key rows to ``quarantine``."""
    spark = observations_df.sparkSession
    repaired_table = Table(spark, f"{output_dir}/repaired")
    with staged(repair_observations(observations_df, cities_df)) as repaired_df:
        drafts = run_concurrently(
            spark,
            lambda: Table(spark, f"{output_dir}/quarantine").draft(
                observations_df.where(f"NOT ({HAS_CITY_AND_DATE})")
            ),
            lambda: Table(spark, f"{output_dir}/changes").draft(
                build_change_log(repaired_df)
            ),
            lambda: repaired_table.draft(repaired_df.drop("original")),
        )
    for draft in drafts:
        draft.publish()
    return repaired_table.read()


class DayHistory:
    """History table with one row per city and date, supporting batch upserts of new records and corrections."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, DAY_KEY, sort_by=["date"])

    def merge(self, batch_df: DataFrame, label: str) -> None:
        """Upsert the batch's latest record for each city and date. Idempotent for a given batch."""
        latest_df = get_latest_daily_records(batch_df, MEASURES, rereadable=True).drop(
            "row_id"
        )
        if self._table.exists():
            latest_df = with_merge_action(
                latest_df, self._table.matching(latest_df.select(*DAY_KEY))
            )
        else:
            latest_df = latest_df.withColumn("action", lit("inserted"))
        self._table.upsert(latest_df.withColumn("merged_by", lit(label)), label)

    def read_with_action(self, label: str) -> DataFrame:
        """Return all rows with their ``action`` in the latest merge, given its label; other rows are ``kept``."""
        action = when(col("merged_by") == label, col("action")).otherwise("kept")
        return self._table.read().select(*DAY_COLUMNS, action.alias("action"))


class MonthlySummaryStore:
    """Incrementally maintained monthly summary, stored with its underlying daily records.

    A correction can invalidate a monthly min or max, so the months affected by a batch are recomputed from
    their daily records. These are clustered by ``tile`` (one month of one hash bucket of cities), so most of
    the history is skipped even when a batch has a few corrections in every month.
    """

    _MONTH = ["city", "year", "month"]
    _MEASURES = [MAX_TEMP, MIN_TEMP, APPARENT_MAX, RAIN, WIND, GUST]
    _CITY_GROUPS = 32

    def __init__(self, spark: SparkSession, base_dir: str, metrics: tuple[str, ...]):
        self._summary = SummarySpec(("year", "month"), metrics, "monthly_rainfall")
        self._days = KeyedTable(
            spark, f"{base_dir}/days", ["tile", *self._MONTH, "date"], sort_by=["tile"]
        )
        self._months = KeyedTable(spark, f"{base_dir}/months", self._MONTH)

    def read(self) -> DataFrame:
        return self._months.read().drop("computed_by")

    def read_with_refreshed(self, label: str) -> DataFrame:
        """Return all months, flagging as ``refreshed`` those recomputed by the latest batch, given its label."""
        return (
            self._months.read()
            .withColumn("refreshed", col("computed_by") == label)
            .drop("computed_by")
        )

    def days_behind(self, batch_df: DataFrame) -> DataFrame:
        """Return the stored daily records for each city and month present in the batch."""
        return self._days.matching(
            self._tiled(drop_null_keys(batch_df)).select("tile", *self._MONTH)
        ).drop("tile")

    def replace_days(self, batch_df: DataFrame, label: str) -> None:
        """Upsert a batch, overwriting matching daily records regardless of ``row_id``."""
        self._days.upsert(self._days_of(batch_df), label)
        self._recompute(batch_df, label)

    def merge_days(self, batch_df: DataFrame, label: str) -> None:
        """Merge a batch from an out-of-order feed, keeping the highest ``row_id`` for each city and date."""
        self._days.merge(
            self._days_of(batch_df),
            lambda df: last_per_group(df, self._days.key, ["row_id"]),
            label,
        )
        self._recompute(batch_df, label)

    def _tiled(self, df: DataFrame) -> DataFrame:
        tile = expr(
            f"(12L * year + month) * {self._CITY_GROUPS} + pmod(xxhash64(city), {self._CITY_GROUPS})"
        )
        return df.withColumns(calendar_parts("year", "month")).withColumn("tile", tile)

    def _days_of(self, batch_df: DataFrame) -> DataFrame:
        return self._tiled(
            get_latest_daily_records(batch_df, self._MEASURES, rereadable=True)
        )

    def _recompute(self, batch_df: DataFrame, label: str) -> None:
        daily_df = (
            self.days_behind(batch_df) if self._months.exists() else self._days.read()
        )
        self._months.upsert(
            summarise(daily_df, self._summary).withColumn("computed_by", lit(label)),
            label,
        )
