"""End-to-end queries for the cleaning job, analysis job, daily pipeline and dashboard."""

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, lit

from skyledger.functions.calendar import calendar_parts
from skyledger.operators.dashboard import build_selector_options, union_summaries
from skyledger.operators.days import get_latest_daily_records, drop_null_keys
from skyledger.operators.features import build_features
from skyledger.operators.quality import QualityGateError, split_by_rules
from skyledger.operators.ranking import last_per_group
from skyledger.operators.summaries import YEARLY, summarise
from skyledger.plans import clean, daily, publish
from skyledger.plans.clean_new import clean_new_rows
from skyledger.schema import DAY_COLUMNS, DAY_KEY, MAX_TEMP, MEASURES
from skyledger.session import scratch_folder, materialize_to_parquet
from skyledger.sources.inputs import read_input, read_observations, ensure_parallelism
from skyledger.sources.raw_history import RawHistory
from skyledger.sources.run_log import RunLog

log = logging.getLogger(__name__)


def _seed_warehouse(spark: SparkSession, data_dir: str, output_dir: str | None) -> str:
    """Import the observations into a warehouse's raw CSV history and return the warehouse path."""
    warehouse = output_dir or scratch_folder(spark, "warehouse")
    observations = ensure_parallelism(read_observations(spark, data_dir), "row_id")
    RawHistory(spark, daily.history_folder(warehouse)).append(
        observations, label="import"
    )
    return warehouse


def _build_dashboard(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> publish.Dashboard:
    """Publish summaries of the raw observations and return a dashboard backed by them."""
    warehouse = output_dir or scratch_folder(spark, "warehouse")
    with RunLog(spark, warehouse).attempt("summaries"):
        publish.write_summaries(
            read_observations(spark, data_dir), publish.summaries_folder(warehouse)
        )
    return publish.Dashboard(spark, warehouse)


def preprocess_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the cleaning job and return its rows. If the quality gate fails, they are returned but not published."""
    warehouse = _seed_warehouse(spark, data_dir, output_dir)
    try:
        cleaned = clean.clean_history(
            spark, daily.history_folder(warehouse), daily.cleaned_folder(warehouse)
        )
    except QualityGateError as error:
        log.error("The processed table was not published: %s", error)
        cleaned = error.rows
    return cleaned.drop("arrival", "city_vector")


def preprocess_new_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save preprocessing parameters on the history, then clean, scale and append only the new rows."""
    warehouse = _seed_warehouse(spark, data_dir, output_dir)
    cleaned_dir = daily.cleaned_folder(warehouse)
    if not clean.get_last_cleaned_arrival(spark, cleaned_dir):
        clean.fit_history(
            read_observations(spark, data_dir).withColumn("arrival", lit(1)),
            1,
            cleaned_dir,
        )
    appended = clean_new_rows(
        read_input(spark, data_dir, "new_observations"),
        daily.history_folder(warehouse),
        cleaned_dir,
    )
    return appended.select("row_id", *DAY_KEY, "features", "scaled_features")


def publish_summaries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the analysis job on the cleaned observations and return the union of its six summary tables."""
    warehouse = output_dir or scratch_folder(spark, "warehouse")
    cleaned_dir = daily.cleaned_folder(warehouse)
    summaries_dir = publish.summaries_folder(warehouse)
    cleaned = build_features(read_observations(spark, data_dir)).select(
        "row_id", *DAY_COLUMNS
    )
    clean.get_processed_table(spark, cleaned_dir).replace(
        cleaned.withColumns(calendar_parts("year"))
    )
    publish.publish_summaries(spark, cleaned_dir, summaries_dir)
    return union_summaries(publish.read_summaries(spark, summaries_dir))


def publish_for_plain_readers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Try to publish three drafts through the quality gate, reporting per-city stats from a plain Parquet read after each.

    The drafts are the valid history records, the full history with new rows upserted, and the valid rows of that merge.
    """
    table_dir = output_dir or scratch_folder(spark, "published")
    history, updates = (
        materialize_to_parquet(
            get_latest_daily_records(
                read_input(spark, data_dir, name), MEASURES, rereadable=True
            ).drop("row_id")
        )
        for name in ("observations", "new_observations")
    )
    combined = history.withColumn("feed", lit(0)).unionByName(
        updates.withColumn("feed", lit(1))
    )
    merged = last_per_group(combined, DAY_KEY, ["feed"], rereadable=True)
    aggregations = (
        count("*").alias("row_count"),
        F.max("date").alias("last_date"),
        avg(MAX_TEMP).alias("avg_max_temp"),
    )
    city_stats = []
    for draft_number, draft in enumerate(
        (split_by_rules(history)[0], merged, split_by_rules(merged)[0]), start=1
    ):
        try:
            path, published_draft = (
                publish.validate_and_publish(draft.select(*DAY_COLUMNS), table_dir),
                draft_number,
            )
        except QualityGateError as error:
            log.warning("Draft %d was refused: %s", draft_number, error)
        snapshot = spark.read.parquet(path).withColumns(
            {"offer": lit(draft_number), "published_draft": lit(published_draft)}
        )
        city_stats.append(
            snapshot.groupBy("offer", "city", "published_draft").agg(*aggregations)
        )
    return reduce(DataFrame.unionByName, city_stats)


def daily_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the daily pipeline and return the published yearly table, or an empty one if the quality gate fails."""
    warehouse = _seed_warehouse(spark, data_dir, output_dir)
    responses = read_input(spark, data_dir, "api_responses")
    try:
        daily.run_daily_pipeline(responses, warehouse, run_id="daily", retry_delay=1.0)
    except QualityGateError as error:
        log.error("Nothing was published: %s", error)
        return summarise(error.rows, YEARLY).where(lit(False))
    return publish.read_summaries(spark, publish.summaries_folder(warehouse))["yearly"]


def dashboard_charts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the chart series for each logged request to the six dashboard pages, in display order."""
    return _build_dashboard(spark, data_dir, output_dir).charts(
        read_input(spark, data_dir, "dashboard_requests")
    )


def dashboard_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the dashboard table for each logged request."""
    return _build_dashboard(spark, data_dir, output_dir).tables(
        read_input(spark, data_dir, "dashboard_requests")
    )


def dashboard_selectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's city and year selector options, in display order."""
    return build_selector_options(
        drop_null_keys(read_observations(spark, data_dir)).withColumns(
            calendar_parts("year")
        )
    )
