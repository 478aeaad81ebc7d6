"""Daily pipeline: fetch, append, clean, summarise and mark the run done. Stages exchange data through files.

A warehouse directory contains ``fetched``, ``history``, ``cleaned``, ``summaries`` and the ``runs`` log.
"""

import logging
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.quality import QualityGateError
from skyledger.plans.clean import (
    clean_history,
    get_last_cleaned_arrival,
    get_processed_table,
)
from skyledger.plans.ingest import append_day_file, write_day_file
from skyledger.plans.publish import publish_summaries, read_summaries, summaries_folder
from skyledger.sources.raw_history import RawHistory
from skyledger.sources.run_log import RunLog

log = logging.getLogger(__name__)

RETRIES = 3
RETRY_DELAY_SECONDS = 60.0


def history_folder(warehouse: str) -> str:
    return f"{warehouse}/history"


def cleaned_folder(warehouse: str) -> str:
    return f"{warehouse}/cleaned"


def run_stage(stage: Callable[[], None], retry_delay: float) -> None:
    """Run a stage with up to ``RETRIES`` retries. Quality gate failures are deterministic, so are not retried."""
    for retries_left in range(RETRIES, -1, -1):
        try:
            return stage()
        except Exception as error:
            if isinstance(error, QualityGateError) or not retries_left:
                raise
            log.warning(
                "Stage %s failed, %d retries left",
                stage.__name__,
                retries_left,
                exc_info=True,
            )
            time.sleep(retry_delay)


def run_daily_pipeline(
    responses_df: DataFrame,
    warehouse: str,
    run_id: str,
    retry_delay: float = RETRY_DELAY_SECONDS,
) -> None:
    """Process one day's landed responses and publish the summaries.

    Resume an interrupted run by reusing its ``run_id``: its rows are not appended twice, and the history is cleaned
    again only if it has grown since the last cleaning. A completed run is skipped.
    """
    spark = responses_df.sparkSession
    run_log = RunLog(spark, warehouse)
    history = RawHistory(spark, history_folder(warehouse))
    fetch_dir = f"{warehouse}/fetched"
    cleaned_dir = cleaned_folder(warehouse)

    def fetch() -> None:
        if not history.holds(run_id):
            write_day_file(responses_df, fetch_dir)

    def append() -> None:
        append_day_file(spark, fetch_dir, history, run_id)

    def clean() -> None:
        if get_last_cleaned_arrival(spark, cleaned_dir) != history.last_arrival():
            clean_history(spark, history_folder(warehouse), cleaned_dir, run_id)

    def summarise() -> None:
        publish_summaries(spark, cleaned_dir, summaries_folder(warehouse), run_id)

    if run_log.has_finished(run_id):
        log.info("Run %s has finished before", run_id)
        return
    with run_log.attempt(run_id):
        for stage in (fetch, append, clean, summarise):
            run_stage(stage, retry_delay)


def register_views(spark: SparkSession, warehouse: str) -> None:
    """Register temp views for the processed table (as ``weather``) and each summary (under its own name)."""
    get_processed_table(
        spark, cleaned_folder(warehouse)
    ).read().createOrReplaceTempView("weather")
    for name, summary_df in read_summaries(spark, summaries_folder(warehouse)).items():
        summary_df.createOrReplaceTempView(name)
