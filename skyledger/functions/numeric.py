"""Numeric expressions for measurement columns."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, log1p

from skyledger.schema import MIN_PLAUSIBLE_TEMP, MAX_PLAUSIBLE_TEMP

# Sums of doubles depend on the order of addition. Differences below this are treated as floating-point error.
TOLERANCE = 1e-9


def double_literal(value: float | None) -> str:
    """Format a double, including infinities, as a SQL literal without losing precision."""
    return "double(NULL)" if value is None else f"double('{value!r}')"


def is_finite(value: str) -> Column:
    """Check that a value is finite. NaN fails the comparison because Spark orders it above infinity."""
    return expr(f"abs({value}) < double('inf')")


def finite(value: str) -> Column:
    """Replace NaN and infinities with null."""
    return expr(f"CASE WHEN abs({value}) < double('inf') THEN {value} END")


def clamp_finite(value: str, lower: float | None, upper: float | None) -> Column:
    """Clamp finite values to the bounds and replace non-finite values with null. A bound of None is ignored."""
    clamped = (
        f"least(greatest({value}, {double_literal(lower)}), {double_literal(upper)})"
    )
    return expr(f"CASE WHEN abs({value}) < double('inf') THEN {clamped} END")


def is_finite_non_negative(value: str) -> Column:
    """Check that a value is finite and non-negative, as required for rainfall or speed."""
    return expr(f"{value} >= 0 AND {value} < double('inf')")


def is_plausible_temperature(temperature: str) -> Column:
    """Check that an air temperature is within the range expected from a working sensor."""
    return expr(f"{temperature} BETWEEN {MIN_PLAUSIBLE_TEMP} AND {MAX_PLAUSIBLE_TEMP}")


def log_amount(value: str) -> Column:
    """Return ln(1 + x), or null if the result is not finite."""
    return log1p(finite(value))


def rounded(value: str) -> Column:
    """Round to two decimals, half away from zero, allowing for floating-point summation error.

    Spark's ``round`` converts each double via a decimal string, which costs more than the preceding aggregation.
    """
    return expr(f"rint(100 * ({value} + signum({value}) * {TOLERANCE})) / 100 + 0D")


def snapped_to_zero(value: str) -> Column:
    """Replace values within ``TOLERANCE`` of zero with exactly 0, so the sign is deterministic."""
    return expr(f"CASE WHEN abs({value}) <= {TOLERANCE} THEN 0D ELSE {value} END")


def mean_ignoring_nulls(*values: str) -> Column:
    """Return the row-wise mean of the non-null values, or null if all are null."""
    total = " + ".join(f"coalesce({value}, 0D)" for value in values)
    non_null_count = " + ".join(f"int({value} IS NOT NULL)" for value in values)
    return expr(f"try_divide({total}, {non_null_count})")
