"""DuckDB reference SQL for the model queries. For trained forecast models, the predictions are omitted."""

from skyledger.queries.shared_sql import (
    COMPLETE_CTE,
    LATEST_DAYS,
    SEASON,
    TEMPERATURE_DAYS,
    format_each,
    latest_rows,
)
from skyledger.schema import CONTINUOUS_MEASURES, FEATURES

_LAG_TEMPLATE = "(SELECT temperature_2m_max FROM days WHERE city = today.city AND date = today.date - {0}) AS back_{0}"
_LAGGED_CTE = f"""days AS {TEMPERATURE_DAYS},
lagged AS (SELECT city, date, temperature_2m_max AS actual, {format_each(_LAG_TEMPLATE, ["1", "2", "3", "365"])} FROM days today)"""

BASELINE_FORECAST_ERRORS = f"""
WITH {_LAGGED_CTE}
SELECT city, method, count(*) AS days, avg(abs(forecast - actual)) AS mae, sqrt(avg((forecast - actual) ** 2)) AS rmse
FROM (SELECT *, unnest(['yesterday', 'mean_3', 'last_year']) AS method,
             unnest([back_1, (back_1 + back_2 + back_3) / 3, back_365]) AS forecast FROM lagged)
WHERE forecast IS NOT NULL GROUP BY city, method"""

# Partial regression: the lag-2 coefficient is the slope of the target on lag 2 after regressing lag 1 out of both.
CITY_LAG_MODELS = f"""
WITH {_LAGGED_CTE},
example AS (FROM lagged WHERE back_1 IS NOT NULL AND back_2 IS NOT NULL),
reduced AS (
    SELECT *, back_2 - regr_slope(back_2, back_1) OVER (PARTITION BY city) * back_1 AS rest FROM example),
second AS (
    SELECT *, CASE WHEN min(back_1) OVER own < max(back_1) OVER own AND min(back_2) OVER own < max(back_2) OVER own
                    AND covar_pop(rest, rest) OVER own > 1e-10 * var_pop(back_2) OVER own
                   THEN covar_pop(actual, rest) OVER own / covar_pop(rest, rest) OVER own END AS weight_lag_2
    FROM reduced WINDOW own AS (PARTITION BY city)),
fitted AS (
    SELECT *, regr_slope(actual - weight_lag_2 * back_2, back_1) OVER (PARTITION BY city) AS weight_lag_1 FROM second)
SELECT city, count(*) AS examples, avg(actual - weight_lag_1 * back_1 - weight_lag_2 * back_2) AS intercept,
       max(weight_lag_1) AS weight_lag_1, max(weight_lag_2) AS weight_lag_2,
       stddev_pop(actual - weight_lag_1 * back_1 - weight_lag_2 * back_2) AS rmse
FROM fitted GROUP BY city HAVING count(*) >= 30"""

NEXT_DAY_EXAMPLES = f"""
WITH {_LAGGED_CTE}
SELECT city, date, actual, back_1 AS yesterday FROM lagged
WHERE back_1 + back_2 + back_3 IS NOT NULL AND date >= DATE '2025-07-01'"""

WEEK_AHEAD_EXAMPLES = f"""
WITH {_LAGGED_CTE},
origin AS (
    SELECT city, date AS origin_date, unnest(range(1, 8))::INTEGER AS horizon, actual AS origin_temp FROM lagged
    WHERE back_1 + back_2 IS NOT NULL AND dayname(date) = 'Sunday' AND date >= DATE '2025-07-01')
SELECT origin.city, origin_date, horizon, origin_date + horizon AS target_date, origin_temp,
       temperature_2m_max AS actual
FROM origin LEFT JOIN days ON days.city = origin.city AND days.date = origin_date + horizon"""

RAIN_EXAMPLES = f"""
WITH days AS (FROM {LATEST_DAYS} WHERE isfinite(rain_sum) AND rain_sum >= 0)
SELECT city, date, rain_sum > 0 AS rained
FROM days SEMI JOIN (SELECT city, date + 1 AS date FROM days) USING (city, date)"""

WEATHER_CODE_EXAMPLES = f"""
SELECT row_id, weather_code, date FROM observations
WHERE date IS NOT NULL AND {format_each("isfinite({0})", CONTINUOUS_MEASURES, " AND ")}"""

BACKTEST_EXAMPLES = f"""
WITH {COMPLETE_CTE}, days AS {latest_rows("complete")}
SELECT year(tomorrow.date) AS year, tomorrow.temperature_2m_max AS target, {format_each("today.{0}", FEATURES)}
FROM days today JOIN days tomorrow ON tomorrow.city = today.city AND tomorrow.date = today.date + 1"""

SEASONAL_PROFILES = f"""
SELECT city, list(mean ORDER BY place) || list(wet_share ORDER BY place) AS profile
FROM (SELECT city, list_position(['Winter', 'Summer', 'Monsoon', 'Post-Monsoon'], {SEASON}) AS place,
             avg(temperature_2m_max) AS mean, avg((rain_sum > 0)::INTEGER) AS wet_share
      FROM {LATEST_DAYS} WHERE temperature_2m_max BETWEEN -10 AND 60 AND isfinite(rain_sum) AND rain_sum >= 0
      GROUP BY city, place)
GROUP BY city HAVING count(*) = 4"""
