"""The analysis job that writes the six summary tables, and the dashboard API that reads them."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.calendar import season_rank
from skyledger.operators.dashboard import (
    build_chart_series,
    build_page_tables,
    build_selector_options,
    union_summaries,
)
from skyledger.operators.quality import enforce_quality_gate
from skyledger.operators.summaries import (
    PUBLISHED_SUMMARIES,
    compute_period_totals,
    summarise_totals,
)
from skyledger.plans.clean import get_processed_table
from skyledger.session import cached, run_concurrently, get_shuffle_partitions
from skyledger.sources.inputs import get_scan_task_count
from skyledger.sources.run_log import RunLog
from skyledger.sources.tables import Draft, Table

_FINEST_PERIOD = ("year", "season", "month", "week_of_year")


def validate_and_publish(df: DataFrame, table_dir: str) -> str:
    """Replace a published table if the rows pass the quality gate, and return the path for plain Parquet readers.

    Raises ``QualityGateError`` otherwise. A rejected or interrupted write leaves the published rows and path unchanged.
    """
    table = Table(df.sparkSession, table_dir)
    draft = table.draft(df)
    enforce_quality_gate(draft.read())
    draft.publish()
    return table.current_folders()[0]


def write_summaries(df: DataFrame, output_dir: str, label: str = "all") -> None:
    """Overwrite the six summary tables, each sorted by city, year and period, in one pass over the input.

    The shared totals are range-partitioned by city once. Each summary then groups and sorts within those
    partitions, so a single-city lookup reads only one file.
    """
    spark = df.sparkSession

    def write_draft(totals_df: DataFrame, name: str) -> Draft:
        spec = PUBLISHED_SUMMARIES[name]
        sorted_df = summarise_totals(totals_df, spec).sortWithinPartitions(
            "city", *spec.period
        )
        return Table(spark, f"{output_dir}/{name}").draft(sorted_df, label)

    num_partitions = min(get_shuffle_partitions(spark), get_scan_task_count(df))
    with cached(
        compute_period_totals(df, _FINEST_PERIOD).repartitionByRange(
            num_partitions, "city"
        )
    ) as totals_df:
        totals_df.count()
        drafts = run_concurrently(
            spark,
            *[partial(write_draft, totals_df, name) for name in PUBLISHED_SUMMARIES],
        )
    for draft in drafts:
        draft.publish()


def publish_summaries(
    spark: SparkSession, cleaned_dir: str, output_dir: str, label: str = "all"
) -> None:
    """Summarise the processed table that the cleaning job wrote to ``cleaned_dir``."""
    write_summaries(get_processed_table(spark, cleaned_dir).read(), output_dir, label)


def read_summaries(spark: SparkSession, summaries_dir: str) -> dict[str, DataFrame]:
    """Return the six summary tables, keyed by name."""
    return {
        name: Table(spark, f"{summaries_dir}/{name}").read()
        for name in PUBLISHED_SUMMARIES
    }


def summaries_folder(warehouse: str) -> str:
    return f"{warehouse}/summaries"


class NotReadyError(Exception):
    """Raised when the done marker is absent, as the summaries may be missing or come from different runs."""


class Dashboard:
    """Serves queries from a warehouse's published summaries. Raises ``NotReadyError`` while a run is incomplete."""

    def __init__(self, spark: SparkSession, warehouse: str):
        self._spark = spark
        self._warehouse = warehouse

    def _ready_folder(self) -> str:
        if not RunLog(self._spark, self._warehouse).is_done():
            raise NotReadyError(f"The last run in {self._warehouse} has not finished")
        return summaries_folder(self._warehouse)

    def choices(self) -> DataFrame:
        """Return the available cities and years in display order."""
        return build_selector_options(
            Table(self._spark, f"{self._ready_folder()}/yearly").read()
        )

    def tables(self, requests_df: DataFrame) -> DataFrame:
        """Return the table rows for each request in a batch of ``dashboard_requests``."""
        return build_page_tables(
            requests_df,
            union_summaries(read_summaries(self._spark, self._ready_folder())),
        )

    def charts(self, requests_df: DataFrame) -> DataFrame:
        """Return the chart points for each request in a batch of ``dashboard_requests``."""
        return build_chart_series(
            requests_df,
            union_summaries(read_summaries(self._spark, self._ready_folder())),
        )

    def page(self, analysis: str, city: str, year: int | None = None) -> DataFrame:
        """Return one city's summary rows in display order. The filter is pushed down, so collecting is cheap."""
        sort_cols = [
            season_rank(col) if col == "season" else col
            for col in PUBLISHED_SUMMARIES[analysis].period
        ]
        city_df = (
            Table(self._spark, f"{self._ready_folder()}/{analysis}")
            .read()
            .where(F.col("city") == city)
        )
        return (
            city_df if year is None else city_df.where(F.col("year") == year)
        ).orderBy(*sort_cols)
