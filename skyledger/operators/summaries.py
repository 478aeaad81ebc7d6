"""Summaries of temperature, rain and wind per city and period.

Every metric is derived from mergeable partial aggregates, or totals (sums, counts, minima and maxima). Totals
computed once at a fine grain can therefore be rolled up into every summary without averaging averages.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, desc, inline, lit, struct

from skyledger.functions.calendar import SEASONS, calendar_parts
from skyledger.functions.numeric import TOLERANCE, is_finite, rounded, snapped_to_zero
from skyledger.operators.days import drop_null_keys, nullify_non_finite
from skyledger.operators.ranking import top_n_per_group
from skyledger.schema import APPARENT_MAX, GUST, MAX_TEMP, MIN_TEMP, RAIN, WIND


class SummarySpec(NamedTuple):
    """Defines a summary table: one row per city and ``period`` (calendar parts), with the metrics in ``figures``.

    The ``rainfall`` metric is aliased to ``rainfall_name`` in the output.
    """

    period: tuple[str, ...]
    figures: tuple[str, ...]
    rainfall_name: str = "rainfall"


_MEAN_METRICS = ("avg_max_temp", "avg_min_temp")
_TEMPERATURE_METRICS = (*_MEAN_METRICS, "highest_temp", "lowest_temp", "temp_range")
_CONDITION_METRICS = ("heat_stress_type", "rainfall", "max_wind_gust")

YEARLY = SummarySpec(
    ("year",),
    (*_TEMPERATURE_METRICS, "heat_stress", *_CONDITION_METRICS),
    "yearly_rainfall",
)
MONTHLY = SummarySpec(
    ("year", "month"), (*_TEMPERATURE_METRICS, *_CONDITION_METRICS), "monthly_rainfall"
)
# Calendar year with ISO week number: the last days of December can share week 1 with that year's January.
WEEKLY = SummarySpec(
    ("year", "week_of_year"),
    (*_TEMPERATURE_METRICS, *_CONDITION_METRICS),
    "weekly_rainfall",
)
ISO_WEEKLY = WEEKLY._replace(period=("iso_year", "week_of_year"))
YEARLY_RAINFALL = SummarySpec(
    ("year",),
    ("rainfall", "avg_daily_rainfall", "total_days", "num_rainy_days_per_year"),
    "total_rainfall",
)
SEASONAL_TEMPERATURE = SummarySpec(("year", "season"), _MEAN_METRICS)
SEASONAL_RAINFALL = SummarySpec(
    ("year", "season"), ("rainfall", "rainy_days"), "seasonal_rainfall"
)
SEASONAL_WIND = SummarySpec(("year", "season"), ("avg_wind_speed", "max_wind_gust"))

PUBLISHED_SUMMARIES = {
    "yearly": YEARLY,
    "monthly": MONTHLY,
    "weekly": WEEKLY,
    "seasonal_temperature": SEASONAL_TEMPERATURE,
    "seasonal_rainfall": SEASONAL_RAINFALL,
    "seasonal_wind": SEASONAL_WIND,
}

_AVERAGED_EXPRS = {
    "max_temp": MAX_TEMP,
    "min_temp": MIN_TEMP,
    "range": f"{MAX_TEMP} - {MIN_TEMP}",
    "stress": f"{MAX_TEMP} - {APPARENT_MAX}",
    "rain": RAIN,
    "wind": WIND,
}
# Column name -> (aggregate expression over input rows, function that merges the partial results).
_PARTIAL_AGGREGATES = {
    **{
        f"{name}_sum": (f"sum({expr})", "sum") for name, expr in _AVERAGED_EXPRS.items()
    },
    **{
        f"{name}_count": (f"count({expr})", "sum")
        for name, expr in _AVERAGED_EXPRS.items()
    },
    "row_count": ("count(*)", "sum"),
    "wet_count": (f"count_if({RAIN} > 0)", "sum"),
    "highest": (f"max({MAX_TEMP})", "max"),
    "lowest": (f"min({MIN_TEMP})", "min"),
    "gust": (f"max({GUST})", "max"),
}


def _mean_expr(name: str) -> str:
    return f"try_divide({name}_sum, {name}_count)"


def heat_stress_type(stress: str) -> Column:
    """Classify the mean difference between maximum air temperature and maximum apparent temperature.

    The label describes air relative to apparent temperature: ``cold`` when the air is cooler, as on humid days.
    """
    return F.expr(
        f"CASE WHEN {stress} < -{TOLERANCE} THEN 'cold' WHEN {stress} > {TOLERANCE} THEN 'heat' ELSE 'neutral' END"
    )


# Metric name -> (finalising function, SQL expression over the partial aggregates).
_METRICS = {
    "avg_max_temp": (rounded, _mean_expr("max_temp")),
    "avg_min_temp": (rounded, _mean_expr("min_temp")),
    "highest_temp": (rounded, "highest"),
    "lowest_temp": (rounded, "lowest"),
    "temp_range": (rounded, _mean_expr("range")),
    "heat_stress": (snapped_to_zero, _mean_expr("stress")),
    "heat_stress_type": (heat_stress_type, _mean_expr("stress")),
    "rainfall": (rounded, "rain_sum"),
    "avg_daily_rainfall": (rounded, _mean_expr("rain")),
    "rainy_days": (F.expr, "wet_count"),
    "num_rainy_days_per_year": (F.expr, "wet_count"),
    "days": (F.expr, "row_count"),
    "total_days": (F.expr, "row_count"),
    "avg_wind_speed": (rounded, _mean_expr("wind")),
    "max_wind_gust": (F.expr, "gust"),
}


def _merge_totals_exprs() -> list[Column]:
    return [
        F.expr(f"{merge_func}({name}) AS {name}")
        for name, (_, merge_func) in _PARTIAL_AGGREGATES.items()
    ]


def _finalise_summary(totals: DataFrame, spec: SummarySpec) -> DataFrame:
    metrics = []
    for name in spec.figures:
        finalise, expr = _METRICS[name]
        metrics.append(
            finalise(expr).alias(spec.rainfall_name if name == "rainfall" else name)
        )
    return totals.select("city", *spec.period, *metrics)


def compute_period_totals(df: DataFrame, period: Sequence[str]) -> DataFrame:
    """Compute partial aggregates per city and period. Spark prunes those that are not used downstream."""
    with_period = nullify_non_finite(drop_null_keys(df)).withColumns(
        calendar_parts(*period)
    )
    agg_exprs = [
        F.expr(f"{expr} AS {name}") for name, (expr, _) in _PARTIAL_AGGREGATES.items()
    ]
    return with_period.groupBy("city", *period).agg(*agg_exprs)


def summarise(df: DataFrame, spec: SummarySpec) -> DataFrame:
    """Summarise rows with a non-null city and date. Duplicates are counted; NaN and infinite values are ignored."""
    return _finalise_summary(compute_period_totals(df, spec.period), spec)


def summarise_totals(totals: DataFrame, spec: SummarySpec) -> DataFrame:
    """Roll up the output of ``compute_period_totals``, whose period columns must include ``spec.period``."""
    return _finalise_summary(
        totals.groupBy("city", *spec.period).agg(*_merge_totals_exprs()), spec
    )


def build_rollup(df: DataFrame) -> DataFrame:
    """Compute unrounded metrics at six rollup levels, from city, year and season up to the grand total.

    Each city is rolled up over time first. That leaves one row per city in each cross-city group,
    so a row count gives the distinct city count.
    """
    per_city = (
        compute_period_totals(df, ("year", "season"))
        .groupingSets(
            [["city", "year", "season"], ["city", "year"], ["city"]],
            "city",
            "year",
            "season",
        )
        .agg(*_merge_totals_exprs())
    )
    rollup = per_city.groupingSets(
        [["city", "year", "season"], ["year", "season"]], "city", "year", "season"
    ).agg(count("*").alias("city_count"), *_merge_totals_exprs())
    level_parts = ", ".join(
        f"nvl2({key}, '{key}', NULL)" for key in ("city", "year", "season")
    )
    return rollup.selectExpr(
        f"coalesce(nullif(concat_ws('_', {level_parts}), ''), 'all') AS level",
        "city",
        "year",
        "season",
        "row_count",
        "city_count",
        "wet_count AS rainy_days",
        f"{_mean_expr('max_temp')} AS avg_max_temp",
        "highest AS highest_temp",
        "lowest AS lowest_temp",
        "gust AS max_wind_gust",
    )


def rank_top_cities(df: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` hottest, wettest and gustiest cities per year and season, breaking ties by ascending name."""
    rankings = {
        "avg_max_temp": "hottest",
        "rainfall": "wettest",
        "max_wind_gust": "gustiest",
    }
    unpivoted = (
        summarise(df, SummarySpec(("year", "season"), tuple(rankings)))
        .withColumnsRenamed(rankings)
        .unpivot(
            ["city", "year", "season"], list(rankings.values()), "ranking", "value"
        )
        .where("value IS NOT NULL")
    )
    top_cities = top_n_per_group(
        unpivoted, ["year", "season", "ranking"], [desc("value"), "city"], n
    )
    return top_cities.select("year", "season", "ranking", "position", "city", "value")


def compute_season_quantiles(df: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Compute box-plot statistics of the maximum temperature per city and season, and over ``all`` seasons.

    The quartiles come from mergeable sketches, with a relative rank error of up to 1 / ``accuracy``.
    """
    season_filters = {name: f"season = '{name}'" for name in SEASONS} | {"all": "true"}
    agg_exprs = {
        "value_count": "count(*)",
        "lowest": f"min({MAX_TEMP})",
        "quartiles": f"percentile_approx({MAX_TEMP}, array(0.25, 0.5, 0.75), {accuracy})",
        "highest": f"max({MAX_TEMP})",
    }
    season_stats = [
        struct(
            lit(season).alias("season"),
            *[
                F.expr(f"{expr} FILTER (WHERE {predicate}) AS {name}")
                for name, expr in agg_exprs.items()
            ],
        )
        for season, predicate in season_filters.items()
    ]
    return (
        drop_null_keys(df)
        .where(is_finite(MAX_TEMP))
        .withColumns(calendar_parts("season"))
        .groupBy("city")
        .agg(array(*season_stats).alias("boxes"))
        .select("city", inline("boxes"))
        .where("value_count > 0")
        .withColumns(
            {
                name: col("quartiles")[index]
                for index, name in enumerate(("q1", "median", "q3"))
            }
        )
        .select(
            "city", "season", "value_count", "lowest", "q1", "median", "q3", "highest"
        )
    )
