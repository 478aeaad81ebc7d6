"""Incremental cleaning of new rows using the saved fit artifacts, between full cleaning runs."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from skyledger.operators.days import drop_null_keys
from skyledger.operators.features import build_city_series, build_complete_features
from skyledger.operators.outliers import collect_fences
from skyledger.plans.clean import (
    FitArtifacts,
    get_last_cleaned_arrival,
    build_processed_rows,
    get_processed_table,
)
from skyledger.schema import DAY_COLUMNS, DAY_KEY
from skyledger.session import materialize, staged
from skyledger.sources.city_calendars import CityCalendars
from skyledger.sources.raw_history import RawHistory
from skyledger.sources.tables import KeyedTable


class _HistoryDayCache:
    """Parquet cache of the raw history for lookups by city and date. Each append is parsed into it only once."""

    def __init__(self, spark: SparkSession, history_dir: str):
        self.raw = RawHistory(spark, history_dir)
        self._rows = KeyedTable(
            spark,
            f"{history_dir}/by_day",
            [*DAY_KEY, "arrival", "row_id"],
            sort_by=["date"],
        )
        self._calendars = CityCalendars(spark, f"{history_dir}/calendars")

    def catch_up(self) -> None:
        latest = self.raw.last_arrival()
        last_cached = next(
            (
                arrival
                for arrival in range(latest, 0, -1)
                if self._rows.holds(f"through-{arrival}")
            ),
            0,
        )
        if last_cached < latest:
            with staged(
                drop_null_keys(self.raw.read()).where(col("arrival") > last_cached)
            ) as uncached_df:
                self._calendars.add(uncached_df, f"through-{latest}")
                self._rows.upsert(uncached_df, f"through-{latest}")

    def append_unknown(self, df: DataFrame) -> None:
        """Append rows, deduplicated against all earlier appends except the first (the historical import)."""
        self.catch_up()
        existing_df = self._rows.matching(df.select(*DAY_KEY, "row_id")).where(
            "arrival > 1"
        )
        new_df = materialize(df.subtract(existing_df.select(*df.columns)))
        if not new_df.isEmpty():
            self.raw.append(new_df, f"new-{uuid.uuid4().hex}")
            self.catch_up()

    def around(self, keys_df: DataFrame) -> DataFrame:
        """Return all rows for the given city-days and for the city's two days before and after each."""
        return self._rows.matching(self._calendars.around(keys_df).select(*DAY_KEY))


def clean_new_rows(new_df: DataFrame, history_dir: str, output_dir: str) -> DataFrame:
    """Append new rows with a city and date to the raw history and, using the saved fit, to the processed table.

    All rows appended since the last full cleaning run are cleaned together as one feed, ordered by ``row_id``.
    A late-arriving row therefore corrects the lags of subsequent rows, and the result is unaffected by batch
    boundaries or duplicate deliveries. Older rows are only read as input to the lag features and are not
    modified. Returns the feed's rows from the processed table.
    """
    spark = new_df.sparkSession
    fit = FitArtifacts(spark, output_dir)
    processed_table = get_processed_table(spark, output_dir)
    base_version = processed_table.current()[0]
    is_new = col("arrival") > get_last_cleaned_arrival(spark, output_dir)
    history = _HistoryDayCache(spark, history_dir)
    history.append_unknown(drop_null_keys(new_df).select("row_id", *DAY_COLUMNS))

    keys_df = materialize(
        drop_null_keys(history.raw.read()).where(is_new).select(*DAY_KEY).distinct()
    )
    feed_id = when(is_new, history.raw.last_arrival()).otherwise(col("arrival"))
    with staged(history.around(keys_df).withColumn("feed", feed_id)) as staged_df:
        series_df = build_city_series(staged_df, ["feed", "row_id", "arrival"])
        features_df = build_complete_features(
            staged_df, collect_fences(fit.fences.read()), series_df
        ).where(is_new)
        processed_df = build_processed_rows(
            features_df, series_df, fit.ranges.read(), fit.encoding.read()
        )
        processed_table.draft(processed_df, "new", after=base_version.number).publish()
    return processed_table.read().where(is_new)
