"""The cleaning job: transforms the raw history into the processed table.

The output directory contains ``processed``, ``quarantine``, ``reports`` and ``fit``, which holds the fitted
artifacts (outlier fences, value ranges and city encoding) used to produce the processed rows.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.calendar import calendar_parts
from skyledger.operators.days import HAS_CITY_AND_DATE
from skyledger.operators.encoding import fit_city_encoding, with_city_code
from skyledger.operators.features import (
    build_city_series,
    compute_feature_ranges,
    build_complete_features,
    range_aggregates,
    value_ranges,
    with_feature_vectors,
)
from skyledger.operators.outliers import (
    build_capping_report,
    collect_fences,
    fences_to_dataframe,
    fit_fences,
)
from skyledger.operators.quality import enforce_quality_gate, null_profile
from skyledger.operators.series import SlicedSeries
from skyledger.schema import DAY_COLUMNS, FEATURES, LAG_FEATURES, MEASURES, to_ddl
from skyledger.session import run_concurrently, create_small_dataframe, staged
from skyledger.sources.raw_history import RawHistory
from skyledger.sources.tables import Table

log = logging.getLogger(__name__)

_ROW_ORDER = ("arrival", "row_id")
_CALENDAR_COLUMNS = ("day", "month", "day_of_week", "year")
PROCESSED_COLUMNS = [
    *_ROW_ORDER,
    *DAY_COLUMNS,
    "city_index",
    "city_vector",
    "rain_sum_log",
    "precipitation_sum_log",
    *_CALENDAR_COLUMNS,
    *LAG_FEATURES,
    "features",
    "scaled_features",
]

# Scaling only needs the feature ranges, but including all measures lets fitting and writing reuse one shuffle.
_MIN_MAX_COLUMNS = list(dict.fromkeys([*FEATURES, *MEASURES]))


def get_processed_table(spark: SparkSession, output_dir: str) -> Table:
    """Return the processed table in the cleaning job's output directory."""
    return Table(spark, f"{output_dir}/processed", partition_by=["year"])


def get_last_cleaned_arrival(spark: SparkSession, output_dir: str) -> int:
    """Return the last ``arrival`` covered by a full clean, parsed from the table label's suffix; 0 if there is none."""
    processed = get_processed_table(spark, output_dir)
    return (
        int(processed.current()[0].label.rpartition(".")[2])
        if processed.exists()
        else 0
    )


class FitArtifacts:
    """Tables storing the parameters that the cleaning job fits on a history."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.fences = Table(spark, f"{output_dir}/fit/fences")
        self.ranges = Table(spark, f"{output_dir}/fit/value_ranges")
        self.encoding = Table(spark, f"{output_dir}/fit/city_encoding")


def build_processed_rows(
    features: DataFrame, series: SlicedSeries, ranges: DataFrame, encoding: DataFrame
) -> DataFrame:
    """Transform the output of ``build_complete_features`` to the processed table's schema."""
    encoded = with_city_code(features, encoding, series).withColumns(
        calendar_parts(*_CALENDAR_COLUMNS)
    )
    # The writer needs rows sorted by year; sorting before the vectors are added halves the bytes moved.
    return with_feature_vectors(encoded.sortWithinPartitions("year"), ranges).select(
        *PROCESSED_COLUMNS
    )


def clean_history(
    spark: SparkSession, history_dir: str, output_dir: str, label: str = "all"
) -> DataFrame:
    """Clean the full raw history, and replace the processed table if the result passes the quality gate.

    The CSV files are parsed once and their rows shuffled once. The output follows the write-audit-publish pattern.
    A failed gate raises ``QualityGateError`` and leaves the processed table and its fitted artifacts unchanged;
    the reports and the quarantine table are written either way.
    """
    artifacts = FitArtifacts(spark, output_dir)
    raw_history = RawHistory(spark, history_dir)
    processed_label = f"{label}.{raw_history.last_arrival()}"

    def write_table(name: str, df: DataFrame) -> None:
        Table(spark, f"{output_dir}/{name}").replace(df, label)

    with staged(raw_history.read(), "zstd") as history:
        outlier_report, encoding_draft, series, *_ = run_concurrently(
            spark,
            lambda: build_capping_report(history),
            lambda: artifacts.encoding.draft(fit_city_encoding(history), label),
            lambda: build_city_series(history, _ROW_ORDER),
            lambda: write_table("reports/nulls", null_profile(history)),
            lambda: write_table(
                "quarantine", history.where(f"NOT ({HAS_CITY_AND_DATE})")
            ),
        )
        fences = collect_fences(outlier_report)
        features = build_complete_features(history, fences, series)
        processed = build_processed_rows(
            features,
            series,
            value_ranges(features, _MIN_MAX_COLUMNS),
            encoding_draft.read(),
        )
        processed_draft, fences_draft, *_ = run_concurrently(
            spark,
            lambda: get_processed_table(spark, output_dir).draft(
                processed, processed_label
            ),
            lambda: artifacts.fences.draft(fences_to_dataframe(spark, fences), label),
            lambda: write_table("reports/outliers", outlier_report),
            lambda: write_table(
                "reports/rows_per_city",
                encoding_draft.read().select("city", "row_count"),
            ),
        )

    written_df = processed_draft.read()
    range_aggs = range_aggregates()
    metrics = enforce_quality_gate(written_df, *range_aggs.values())
    log.info("All %d rows passed the quality gate", metrics.total_rows)
    ranges = create_small_dataframe(
        spark,
        [[metrics[name] for name in range_aggs]],
        to_ddl(dict.fromkeys(range_aggs, "double")),
    )
    ranges_draft = artifacts.ranges.draft(ranges, label)
    for draft in (fences_draft, encoding_draft, ranges_draft, processed_draft):
        draft.publish()
    return written_df


def fit_history(history: DataFrame, last_arrival: int, output_dir: str) -> None:
    """Fit and save the artifacts for ``history`` (in ``RawHistory.read`` format), and write an empty processed table."""
    spark = history.sparkSession
    artifacts = FitArtifacts(spark, output_dir)
    fences, series = run_concurrently(
        spark,
        lambda: fit_fences(history),
        lambda: build_city_series(history, _ROW_ORDER),
    )
    features = build_complete_features(history, fences, series)
    ranges_draft, encoding_draft, fences_draft = run_concurrently(
        spark,
        lambda: artifacts.ranges.draft(compute_feature_ranges(history, fences, series)),
        lambda: artifacts.encoding.draft(fit_city_encoding(history)),
        lambda: artifacts.fences.draft(fences_to_dataframe(spark, fences)),
    )
    empty_df = build_processed_rows(
        features, series, ranges_draft.read(), encoding_draft.read()
    ).limit(0)
    for draft in (ranges_draft, encoding_draft, fences_draft):
        draft.publish()
    get_processed_table(spark, output_dir).replace(empty_df, f"fit.{last_arrival}")
