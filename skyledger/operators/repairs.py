"""Repairs for known data quality issues: misspelt city names, wrong units, sentinel values and swapped columns."""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_append, coalesce, col, expr, struct, when

from skyledger.operators.coverage import find_unmatched_cities
from skyledger.operators.days import get_latest_daily_records
from skyledger.operators.quality import is_impossible
from skyledger.operators.skew import lookup_join
from skyledger.schema import (
    DAY_COLUMNS,
    APPARENT_MAX,
    APPARENT_MIN,
    MAX_TEMP,
    MEASURES,
    MIN_TEMP,
)
from skyledger.session import materialize

_MAX_MIN_PAIRS = ((MAX_TEMP, MIN_TEMP), (APPARENT_MAX, APPARENT_MIN))
_REPAIRABLE_COLUMNS = ("city", *MEASURES)

# Daily maxima in this range are implausible in Celsius but match a warm day in Fahrenheit.
_IS_FAHRENHEIT = " AND ".join(
    f"{name} > 60 AND {name} <= 140" for name in (MAX_TEMP, APPARENT_MAX)
)


def _apply_repair(
    df: DataFrame, repair_name: str, changes: Mapping[str, tuple[Column, Column | None]]
) -> DataFrame:
    """Apply each column's (condition, value) update, appending ``repair_name`` to ``repairs`` where any applies."""
    needs_repair = reduce(or_, (condition for condition, _ in changes.values()))
    updates = {
        **changes,
        "repairs": (needs_repair, array_append("repairs", repair_name)),
    }
    return df.withColumns(
        {name: when(*update).otherwise(col(name)) for name, update in updates.items()}
    )


def repair_observations(observations: DataFrame, cities: DataFrame) -> DataFrame:
    """Return the repaired latest record per city and day, with its list of ``repairs`` and ``original`` values.

    Repairs run in order: misspelt names are mapped to the listed city (``renamed``), Fahrenheit is converted to
    Celsius (``converted``), impossible values are set to null (``blanked``), and inverted min/max pairs are swapped
    (``swapped``). Deduplication happens after the renaming.
    """
    city_mapping = materialize(
        find_unmatched_cities(observations, cities).select("city", "listed_as").dropna()
    )
    renamed = lookup_join(
        observations, city_mapping, ["city"], ["row_id"], "left"
    ).withColumns({"spelt": col("city"), "city": coalesce("listed_as", "city")})
    daily_records = get_latest_daily_records(renamed, [*MEASURES, "spelt"]).select(
        "row_id",
        *DAY_COLUMNS,
        expr("if(spelt = city, array(), array('renamed')) AS repairs"),
        struct(col("spelt").alias("city"), *MEASURES).alias("original"),
    )
    to_celsius = {
        name: (expr(_IS_FAHRENHEIT), (col(name) - 32) * 5 / 9)
        for pair in _MAX_MIN_PAIRS
        for name in pair
    }
    swaps = {
        name: (col(min_col) > col(max_col), col(other))
        for max_col, min_col in _MAX_MIN_PAIRS
        for name, other in ((max_col, min_col), (min_col, max_col))
    }
    daily_records = _apply_repair(daily_records, "converted", to_celsius)
    daily_records = _apply_repair(
        daily_records,
        "blanked",
        {name: (is_impossible(name), None) for name in MEASURES},
    )
    return _apply_repair(daily_records, "swapped", swaps)


def build_change_log(repaired: DataFrame) -> DataFrame:
    """Return one row per changed value: ``row_id``, ``column_name``, and ``old_value`` and ``new_value`` as strings."""
    stack_args = ", ".join(
        f"'{name}', string(original.{name}), string({name})"
        for name in _REPAIRABLE_COLUMNS
    )
    return (
        repaired.where("size(repairs) > 0")
        .selectExpr(
            "row_id",
            f"stack({len(_REPAIRABLE_COLUMNS)}, {stack_args}) AS (column_name, old_value, new_value)",
        )
        .where("NOT old_value <=> new_value")
    )
