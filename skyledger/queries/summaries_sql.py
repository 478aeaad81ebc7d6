"""DuckDB SQL equivalents of the summary queries."""

from skyledger.queries.shared_sql import (
    LATEST_DAYS,
    HAS_DAY_KEY,
    SEASON,
    finite_rows,
    latest_rows,
    round_two_decimals,
    zero_if_tiny,
)


def with_calendar_columns(table: str) -> str:
    return f"""(SELECT *, year(date)::INTEGER AS year, month(date)::INTEGER AS month, {SEASON} AS season,
                       weekofyear(date)::INTEGER AS week_of_year, isoyear(date)::INTEGER AS iso_year
                FROM {finite_rows(table)} WHERE {HAS_DAY_KEY})"""


_RAW_ROWS = with_calendar_columns("observations")
_STRESS = zero_if_tiny("avg(temperature_2m_max - apparent_temperature_max)")
_STRESS_TYPE = f"CASE sign({_STRESS}) WHEN -1 THEN 'cold' WHEN 1 THEN 'heat' ELSE 'neutral' END AS heat_stress_type"
_GUST = "max(wind_gusts_10m_max) AS max_wind_gust"
_RAINY_DAY_COUNT = "count(*) FILTER (rain_sum > 0)"
AVG_MAX = f"{round_two_decimals('avg(temperature_2m_max)')} AS avg_max_temp"
_MEANS = f"{AVG_MAX}, {round_two_decimals('avg(temperature_2m_min)')} AS avg_min_temp"
EXTREMES = f"""{round_two_decimals("max(temperature_2m_max)")} AS highest_temp,
               {round_two_decimals("min(temperature_2m_min)")} AS lowest_temp"""
_TEMPERATURES = f"{_MEANS}, {EXTREMES}, {round_two_decimals('avg(temperature_2m_max - temperature_2m_min)')} AS temp_range"
RAINFALL = round_two_decimals("sum(rain_sum)")

# Maps each published summary to (period column, metric SQL). ``{rain}`` is the placeholder for the rainfall alias.
_PUBLISHED_SUMMARIES = {
    "yearly": (
        None,
        f"{_TEMPERATURES}, {_STRESS} AS heat_stress, {_STRESS_TYPE}, {RAINFALL} AS {{rain}}, {_GUST}",
    ),
    "monthly": (
        "month",
        f"{_TEMPERATURES}, {_STRESS_TYPE}, {RAINFALL} AS {{rain}}, {_GUST}",
    ),
    "weekly": (
        "week_of_year",
        f"{_TEMPERATURES}, {_STRESS_TYPE}, {RAINFALL} AS {{rain}}, {_GUST}",
    ),
    "seasonal_temperature": ("season", _MEANS),
    "seasonal_rainfall": (
        "season",
        f"{RAINFALL} AS {{rain}}, {_RAINY_DAY_COUNT} AS rainy_days",
    ),
    "seasonal_wind": (
        "season",
        f"{round_two_decimals('avg(wind_speed_10m_max)')} AS avg_wind_speed, {_GUST}",
    ),
}

SUMMARY_METRIC_LIST = """avg_max_temp, avg_min_temp, highest_temp, lowest_temp, temp_range, heat_stress,
                     heat_stress_type, rainfall, rainy_days, avg_wind_speed, max_wind_gust"""


def _summary(name: str, rain_alias: str = "", year: str = "year") -> str:
    period_col, metrics = _PUBLISHED_SUMMARIES[name]
    group_by = ", ".join(key for key in ("city", year, period_col) if key)
    return f"SELECT {group_by}, {metrics.format(rain=rain_alias)} FROM {_RAW_ROWS} GROUP BY {group_by}"


def union_summaries(table: str) -> str:
    union_sql = " UNION ALL BY NAME ".join(
        f"""SELECT '{name}' AS analysis, city, year, {period_col or "'all'"}::VARCHAR AS period,
                   {metrics.format(rain="rainfall")}
            FROM {with_calendar_columns(table)} GROUP BY city, year, period"""
        for name, (period_col, metrics) in _PUBLISHED_SUMMARIES.items()
    )
    return f"(SELECT analysis, city, year, period, {SUMMARY_METRIC_LIST} FROM ({union_sql}))"


YEARLY_SUMMARY = _summary("yearly", "yearly_rainfall")
MONTHLY_SUMMARY = _summary("monthly", "monthly_rainfall")
WEEKLY_SUMMARY = _summary("weekly", "weekly_rainfall")
ISO_WEEKLY_SUMMARY = _summary("weekly", "weekly_rainfall", year="iso_year")
SEASONAL_RAINFALL = _summary("seasonal_rainfall", "seasonal_rainfall")
SEASONAL_TEMPERATURE = _summary("seasonal_temperature")
SEASONAL_WIND = _summary("seasonal_wind")

YEARLY_RAINFALL = f"""
SELECT city, year, {RAINFALL} AS total_rainfall, {round_two_decimals("avg(rain_sum)")} AS avg_daily_rainfall,
       count(*) AS total_days, {_RAINY_DAY_COUNT} AS num_rainy_days_per_year
FROM {_RAW_ROWS} GROUP BY city, year"""

SUMMARY_ROLLUP = f"""
SELECT CASE grouping(city, year, season) WHEN 0 THEN 'city_year_season' WHEN 1 THEN 'city_year' WHEN 3 THEN 'city'
            WHEN 4 THEN 'year_season' WHEN 5 THEN 'year' ELSE 'all' END AS level,
       city, year, season, count(*) AS row_count, count(DISTINCT city) AS city_count, {_RAINY_DAY_COUNT} AS rainy_days,
       avg(temperature_2m_max) AS avg_max_temp, max(temperature_2m_max) AS highest_temp,
       min(temperature_2m_min) AS lowest_temp, {_GUST}
FROM {_RAW_ROWS} GROUP BY GROUPING SETS ((city, year, season), (city, year), (city), (year, season), (year), ())
HAVING count(*) > 0"""

SEASON_TOP_CITIES = f"""
SELECT year, season, ranking,
       (row_number() OVER (PARTITION BY year, season, ranking ORDER BY value DESC, city))::INTEGER AS position,
       city, value
FROM (SELECT city, year, season, 'hottest' AS ranking, avg_max_temp AS value FROM ({SEASONAL_TEMPERATURE})
      UNION ALL SELECT city, year, season, 'wettest', seasonal_rainfall FROM ({SEASONAL_RAINFALL})
      UNION ALL SELECT city, year, season, 'gustiest', max_wind_gust FROM ({SEASONAL_WIND}))
WHERE value IS NOT NULL QUALIFY position <= 10"""

# The sorted values whose quartiles city_season_quantiles estimates.
SEASON_VALUES = f"""
SELECT city, coalesce(season, 'all') AS season, list(temperature_2m_max ORDER BY temperature_2m_max) AS ordered
FROM {_RAW_ROWS} WHERE temperature_2m_max IS NOT NULL GROUP BY GROUPING SETS ((city, season), (city))"""

REFRESH_MONTHLY_SUMMARY = f"""
WITH fresh AS {latest_rows("new_observations")},
days AS (SELECT *, true AS is_new FROM fresh
         UNION ALL SELECT *, false FROM {LATEST_DAYS} ANTI JOIN fresh USING (city, date))
SELECT city, year, month, count(*) AS days, {_MEANS}, {EXTREMES}, {RAINFALL} AS monthly_rainfall,
       bool_or(is_new) AS refreshed
FROM {with_calendar_columns("days")} GROUP BY city, year, month"""
