"""Queries on outliers, missing values and the quality gate."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import outliers, quality
from skyledger.operators.drift import compute_drift
from skyledger.plans.maintain import quarantine_rows, write_repaired_history
from skyledger.schema import (
    CAPPED_MEASURES,
    CONTINUOUS_MEASURES,
    DAY_KEY,
    MAX_TEMP,
    MIN_TEMP,
)
from skyledger.session import scratch_folder
from skyledger.sources.inputs import read_input, read_observations
from skyledger.sources.tables import Table


def outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles (1% rank error), IQR fences and outlier counts per continuous measure."""
    return outliers.count_outliers(read_observations(spark, data_dir))


def exact_fences(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute and save deterministic quartiles and IQR fences for the continuous measures."""
    table = Table(spark, output_dir or scratch_folder(spark, "fences"))
    table.replace(
        outliers.fences_to_dataframe(
            spark,
            outliers.fit_fences(
                read_observations(spark, data_dir), CONTINUOUS_MEASURES
            ),
        )
    )
    return table.read()


def cap_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cap each observation's temperature and wind measures at their IQR fences."""
    observations = read_observations(spark, data_dir)
    fences = outliers.fit_fences(observations)
    capped = outliers.cap(
        observations.withColumn("capped_values", outliers.count_values_to_cap(fences)),
        fences,
    )
    return capped.select("row_id", *DAY_KEY, *CAPPED_MEASURES, "capped_values")


def outlier_recount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outliers per measure before and after capping, recomputing the quartiles on the capped values."""
    report = outliers.build_capping_report(read_observations(spark, data_dir))
    return report.select(
        "measure", "capped", "below_before", "above_before", "outliers_after"
    )


def outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observations whose maximum temperature is outside the global IQR fences."""
    temperatures = read_observations(spark, data_dir).select(
        "row_id", *DAY_KEY, MAX_TEMP
    )
    return outliers.outlier_rows(
        temperatures, MAX_TEMP, outliers.fit_fences(temperatures, [MAX_TEMP])[MAX_TEMP]
    )


def local_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values that are outliers for their city and calendar month."""
    return outliers.find_local_outliers(read_observations(spark, data_dir))


def trim_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute robust IQR fences by trimming outliers and refitting until none remain."""
    return outliers.trim_until_stable(read_observations(spark, data_dir))


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality report for the raw observations. Use ``enforce_quality_gate`` to raise on failure."""
    return quality.build_quality_report(read_observations(spark, data_dir))


def quarantine_observations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the history into clean and quarantine tables, and return the quarantined rows with reasons."""
    quarantined = quarantine_rows(
        read_observations(spark, data_dir),
        output_dir or scratch_folder(spark, "quarantine"),
    )
    return quarantined.select("row_id", *DAY_KEY, MAX_TEMP, MIN_TEMP, "reasons")


def impossible_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observations with physically impossible or inconsistent values, such as a minimum above the maximum."""
    return quality.find_impossible_readings(read_observations(spark, data_dir)).select(
        "row_id", *DAY_KEY, "reasons"
    )


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in each raw column and the rows with any missing value."""
    return quality.null_profile(read_observations(spark, data_dir))


def repair_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fix misspelt cities and Fahrenheit, impossible or swapped values, and write the history with each repair recorded."""
    cities = read_input(spark, data_dir, "cities")
    target_dir = output_dir or scratch_folder(spark, "repairs")
    return write_repaired_history(
        read_observations(spark, data_dir), cities, target_dir
    )


def measure_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift between new observations and the same cities' history, e.g. after a feed change."""
    return compute_drift(
        read_observations(spark, data_dir),
        read_input(spark, data_dir, "new_observations"),
    )
