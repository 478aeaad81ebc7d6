"""The data quality gate that validates rows before publishing, and missing-value profiling."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import count, expr, inline, isnull, lag

from skyledger.operators.days import drop_null_keys, nullify_non_finite
from skyledger.operators.series import SlicedSeries
from skyledger.schema import (
    MIN_PLAUSIBLE_TEMP,
    CONTINUOUS_MEASURES,
    DAY_COLUMNS,
    APPARENT_MAX,
    APPARENT_MIN,
    GUST,
    MAX_PLAUSIBLE_TEMP,
    MAX_TEMP,
    MIN_TEMP,
    PRECIPITATION,
    RAIN,
    WEATHER_CODE,
    WIND,
    WIND_DIRECTION,
)

# Quality gate checks, in reporting order.
CHECKS = ("null_critical", "invalid_temp", "non_monotonic_time")

# Check NaN explicitly: Parquet statistics exclude it, so a pushed-down range filter would skip it.
_OUT_OF_RANGE = " OR ".join(
    f"{name} < {MIN_PLAUSIBLE_TEMP} OR {name} > {MAX_PLAUSIBLE_TEMP} OR isnan({name})"
    for name in (MAX_TEMP, MIN_TEMP)
)
_NULL_RULES = {
    "missing_city": "city IS NULL",
    "missing_date": "date IS NULL",
    "missing_temperature": f"{MAX_TEMP} IS NULL OR {MIN_TEMP} IS NULL",
}
_ROW_RULES = {**_NULL_RULES, "temperature_out_of_range": _OUT_OF_RANGE}

# The valid (min, max) range of each measure: slightly beyond the world records, in degrees Celsius,
# millimetres per day and kilometres per hour. WMO weather codes range from 0 to 99.
PHYSICAL_LIMITS = {
    MAX_TEMP: (-90, 60),
    MIN_TEMP: (-90, 60),
    APPARENT_MAX: (-120, 85),
    APPARENT_MIN: (-120, 85),
    PRECIPITATION: (0, 2000),
    RAIN: (0, 2000),
    WEATHER_CODE: (0, 99),
    WIND: (0, 410),
    GUST: (0, 410),
    WIND_DIRECTION: (0, 360),
}


def _is_sentinel(name: str) -> str:
    """Return a SQL predicate for sentinel values such as -99.9 and 999.9, which data loggers write for missing readings."""
    return f"{name} <= -99 OR {name} >= 999"


def _is_outside_limits(name: str) -> str:
    return "{} NOT BETWEEN {} AND {}".format(name, *PHYSICAL_LIMITS[name])


def is_impossible(name: str) -> Column:
    """Check whether a single measure is a sentinel or outside its physical limits. True for NaN and infinities."""
    return expr(f"{_is_sentinel(name)} OR {_is_outside_limits(name)}")


_NON_NEGATIVE_MEASURES = (PRECIPITATION, RAIN, WIND, GUST)
_CONSISTENCY_RULES = {
    "minimum_above_maximum": f"{MIN_TEMP} > {MAX_TEMP} OR {APPARENT_MIN} > {APPARENT_MAX}",
    "negative_amount": f"least({', '.join(_NON_NEGATIVE_MEASURES)}) < 0",
    "rain_above_precipitation": f"{RAIN} > {PRECIPITATION}",
    "wind_above_gust": f"{WIND} > {GUST}",
    "no_such_direction": _is_outside_limits(WIND_DIRECTION),
    "no_such_code": _is_outside_limits(WEATHER_CODE),
    "no_such_temperature": " OR ".join(
        map(_is_outside_limits, (MAX_TEMP, MIN_TEMP, APPARENT_MAX, APPARENT_MIN))
    ),
    "beyond_any_record": " OR ".join(
        f"{name} > {PHYSICAL_LIMITS[name][1]}" for name in _NON_NEGATIVE_MEASURES
    ),
    "stand_in": " OR ".join(map(_is_sentinel, PHYSICAL_LIMITS)),
}


class QualityGateError(Exception):
    """Raised when the quality gate fails. ``report`` holds the counts and ``rows`` the rejected batch, for inspection."""

    def __init__(self, report: Row, rows: DataFrame):
        super().__init__(
            f"Quality check {report.failed_check} failed for {report[report.failed_check]} rows"
        )
        self.report = report
        self.rows = rows


def _row_check_counts() -> list[Column]:
    return [
        expr(f"count_if({' OR '.join(_NULL_RULES.values())}) AS null_critical"),
        expr(f"count_if({_OUT_OF_RANGE}) AS invalid_temp"),
    ]


def _with_check_result(counts_df: DataFrame, result_column: str) -> DataFrame:
    first_failed_expr = (
        "CASE "
        + " ".join(f"WHEN {check} > 0 THEN '{check}'" for check in CHECKS)
        + " END"
    )
    return counts_df.withColumn("failed_check", expr(first_failed_expr)).withColumn(
        result_column, isnull("failed_check")
    )


def build_quality_report(rows: DataFrame, *extra_metrics: Column) -> DataFrame:
    """Return one row with each check's violation count, the first ``failed_check``, and whether the table ``passed``.

    A table's series are read in date order, so ``non_monotonic_time`` is always 0 and needs no sort. That
    check only applies to day files, which have their own line order. Any ``extra_metrics`` are aggregated
    in the same pass.
    """
    counts_df = rows.agg(
        count("*").alias("total_rows"),
        *_row_check_counts(),
        expr("0L AS non_monotonic_time"),
        *extra_metrics,
    )
    return _with_check_result(counts_df, "passed")


def enforce_quality_gate(rows: DataFrame, *extra_metrics: Column) -> Row:
    """Return the quality report, or raise ``QualityGateError`` with the name of the first failed check."""
    report = build_quality_report(rows, *extra_metrics).first()
    if not report.passed:
        raise QualityGateError(report, rows)
    return report


def validate_day_files(lines_df: DataFrame, parsed_df: DataFrame) -> DataFrame:
    """Return violation counts and a pass/fail result for every day file in ``lines_df``, based on its parsed rows."""
    dates_df = drop_null_keys(parsed_df).select("file_name", "city", "line_id", "date")
    lagged_df = SlicedSeries(dates_df, ["file_name", "city"], ["line_id"]).look_back(
        dates_df, lambda window: {"prev_date": lag("date").over(window)}
    )
    order_flags_df = lagged_df.selectExpr(
        "file_name", "bigint(date < prev_date) AS non_monotonic_time"
    )
    counts_df = (
        parsed_df.groupBy("file_name")
        .agg(count("*").alias("row_count"), *_row_check_counts())
        .unionByName(order_flags_df, allowMissingColumns=True)
        .unionByName(lines_df.select("file_name"), allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            *[
                expr(f"coalesce(sum({name}), 0) AS {name}")
                for name in ("row_count", *CHECKS)
            ]
        )
    )
    return _with_check_result(counts_df, "accepted")


def _find_violations(rows: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    reason_exprs = ", ".join(
        f"CASE WHEN {rule} THEN '{reason}' END" for reason, rule in rules.items()
    )
    return rows.where(" OR ".join(rules.values())).withColumn(
        "reasons", expr(f"array_compact(array({reason_exprs}))")
    )


def split_by_rules(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split into valid rows and rejected rows with their ``reasons``; each row appears in exactly one output."""
    return rows.where(f"NOT ({' OR '.join(_ROW_RULES.values())})"), _find_violations(
        rows, _ROW_RULES
    )


def find_impossible_readings(rows: DataFrame) -> DataFrame:
    """Return rows whose finite measures are physically impossible or mutually inconsistent, with the ``reasons``.

    This catches swapped columns and sentinel values such as -1, which can lie inside every fence and pass the gate.
    """
    return _find_violations(nullify_non_finite(rows), _CONSISTENCY_RULES)


def null_profile(rows: DataFrame) -> DataFrame:
    """Count null and NaN values per raw column; the ``any`` entry counts rows that have one in any column."""
    predicates = {
        name: (
            f"{name} IS NULL",
            f"isnan({name})" if name in CONTINUOUS_MEASURES else "false",
        )
        for name in DAY_COLUMNS
    }
    predicates["any"] = tuple(
        " OR ".join(conditions) for conditions in zip(*predicates.values())
    )
    count_exprs = ", ".join(
        f"struct('{name}' AS column_name, count(*) AS total_rows,"
        f" count_if({is_null}) AS null_rows, count_if({is_nan}) AS nan_rows)"
        for name, (is_null, is_nan) in predicates.items()
    )
    return rows.selectExpr(f"array({count_exprs}) AS profile").select(inline("profile"))
