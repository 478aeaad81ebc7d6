"""DuckDB reference SQL for the feature queries."""

from itertools import combinations

from skyledger.queries.shared_sql import (
    COMPLETE_CTE,
    SEASON,
    TEMPERATURE_DAYS,
    VECTORS,
    format_each,
    finite_rows,
    lagged_rows,
)
from skyledger.schema import FEATURES

CALENDAR_RAIN_FEATURES = f"""
SELECT row_id, city, date, day(date)::INTEGER AS day, month(date)::INTEGER AS month, year(date)::INTEGER AS year,
       (dayofweek(date) + 1)::INTEGER AS day_of_week, weekofyear(date)::INTEGER AS week_of_year, {SEASON} AS season,
       {format_each("CASE WHEN {0} > -1 THEN ln(1 + {0}) END AS {0}_log", ["rain_sum", "precipitation_sum"])}
FROM {finite_rows("observations")}"""

LAG_ROLLING_FEATURES = f"""
SELECT row_id, city, date, temperature_2m_max, prev_date, temp_lag_1, temp_lag_2, temp_rolling_3
FROM {lagged_rows(finite_rows("observations"))}"""

DAY_LAG_FEATURES = f"""
WITH days AS {TEMPERATURE_DAYS}
SELECT today.city, today.date, today.temperature_2m_max,
       max(past.temperature_2m_max) FILTER (past.date = today.date - 1) AS temp_lag_1,
       max(past.temperature_2m_max) FILTER (past.date = today.date - 2) AS temp_lag_2,
       avg(past.temperature_2m_max) FILTER (past.date >= today.date - 2) AS temp_rolling_3,
       avg(past.temperature_2m_max) AS temp_rolling_30, count(*)::INTEGER AS days_in_30
FROM (SELECT *, date - unnest(range(30))::INTEGER AS earlier FROM days) today
JOIN days past ON past.city = today.city AND past.date = today.earlier
GROUP BY ALL"""

INTERPOLATE_MISSING_DAYS = f"""
WITH days AS {TEMPERATURE_DAYS},
hole AS (
    SELECT *, lead(date) OVER series - date AS span, lead(temperature_2m_max) OVER series AS next_temp
    FROM days WINDOW series AS (PARTITION BY city ORDER BY date) QUALIFY span BETWEEN 2 AND 8)
SELECT *, false AS filled FROM days
UNION ALL
SELECT city, date + step::INTEGER, (temperature_2m_max * (span - step) + next_temp * step) / span, true
FROM (SELECT *, unnest(range(1, span)) AS step FROM hole)"""

SMOOTHED_TEMPERATURE = f"""
WITH RECURSIVE days AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY city ORDER BY date) AS place FROM {TEMPERATURE_DAYS}),
trend AS (
    SELECT *, temperature_2m_max AS smoothed FROM days WHERE place = 1
    UNION ALL
    SELECT days.*, 0.1 * days.temperature_2m_max + 0.9 * trend.smoothed
    FROM trend JOIN days ON days.city = trend.city AND days.place = trend.place + 1)
SELECT city, date, temperature_2m_max, smoothed FROM trend"""

CITY_ENCODING = """
WITH known AS (
    SELECT city, (row_number() OVER (ORDER BY count(*) DESC, city) - 1)::INTEGER AS place
    FROM observations WHERE city IS NOT NULL GROUP BY city)
SELECT row_id, city, coalesce(place, (SELECT count(*) FROM known))::DOUBLE AS city_index,
       (SELECT count(*) FROM known)::INTEGER AS vector_size,
       CASE WHEN place IS NULL THEN [] ELSE [place] END AS one_positions
FROM (SELECT DISTINCT row_id, city FROM new_observations) LEFT JOIN known USING (city)"""

FEATURE_VECTORS = (
    f"WITH {COMPLETE_CTE} SELECT row_id, city, date, {VECTORS} FROM complete"
)

FEATURE_CORRELATIONS = f"WITH {COMPLETE_CTE} " + " UNION ALL ".join(
    f"""SELECT '{a}' AS feature_a, '{b}' AS feature_b, count(*) AS row_count,
               CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END AS correlation
        FROM complete""" for a, b in combinations(FEATURES, 2)
)

FEATURE_NULL_PROFILE = f"""
SELECT city, count(*) AS total_rows, {format_each("count(*) - count({0}) AS {0}", FEATURES)},
       count(*) FILTER ({format_each("{0} IS NULL", FEATURES, " OR ")}) AS dropped_rows
FROM {lagged_rows(finite_rows("observations"))} GROUP BY city"""
