"""Streaming queries that process all available input files and return the resulting serving table.

Rerunning with the same ``output_dir`` resumes the stream and processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.outliers import collect_fences, fences_to_dataframe, fit_fences
from skyledger.session import scratch_folder
from skyledger.sources.inputs import read_input, read_observations, stream_input
from skyledger.sources.tables import Table
from skyledger.streaming import ingest, monitoring, serving


def stream_day_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest day files incrementally and return the latest row per city and date."""
    lines_df = stream_input(spark, data_dir, "day_file_lines")
    return ingest.ingest_day_files(
        lines_df, output_dir or scratch_folder(spark, "day-files")
    ).read()


def stream_response_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten incoming API responses and return hourly counts of calls, failures and delivered rows."""
    responses_df = stream_input(spark, data_dir, "api_responses")
    return ingest.ingest_responses(
        responses_df, output_dir or scratch_folder(spark, "responses")
    ).read()


def stream_current_conditions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest daily observation for each city as rows arrive."""
    stream_df = stream_input(spark, data_dir, "new_observations")
    return serving.upsert_current_conditions(
        stream_df, output_dir or scratch_folder(spark, "current")
    ).read()


def stream_monthly_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update monthly aggregates per city as new and revised observations arrive."""
    stream_df = stream_input(spark, data_dir, "new_observations")
    return serving.update_monthly_aggregates(
        stream_df, output_dir or scratch_folder(spark, "months")
    ).read()


def stream_weekly_extremes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update weekly extremes per city, excluding rows that arrive after the week's grace period."""
    stream_df = stream_input(spark, data_dir, "observations")
    return serving.update_weekly_extremes(
        stream_df, output_dir or scratch_folder(spark, "weeks")
    ).read()


def stream_lag_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain daily lag and rolling features, recomputing them when late or revised observations arrive."""
    stream_df = stream_input(spark, data_dir, "new_observations")
    return (
        serving.update_lag_features(
            stream_df, output_dir or scratch_folder(spark, "lags")
        )
        .read()
        .drop("row_id")
    )


def stream_outlier_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit one alert for each incoming temperature or wind value outside the historical IQR fences.

    The fences are fitted and saved on the first run, so a resumed stream uses the same thresholds.
    """
    output_dir = output_dir or scratch_folder(spark, "alerts")
    fences_table = Table(spark, f"{output_dir}/fences")
    if not fences_table.exists():
        fences_table.replace(
            fences_to_dataframe(spark, fit_fences(read_observations(spark, data_dir)))
        )
    stream_df = stream_input(spark, data_dir, "new_observations")
    return monitoring.emit_outlier_alerts(
        stream_df, collect_fences(fences_table.read()), output_dir
    ).read()


def stream_day_readiness(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track whether all expected cities have reported for each date."""
    stream_df = stream_input(spark, data_dir, "new_observations")
    cities_df = read_input(spark, data_dir, "cities")
    return monitoring.track_day_readiness(
        stream_df, cities_df, output_dir or scratch_folder(spark, "readiness")
    ).read()
