"""DuckDB SQL for the expected output of each streaming query once all input is processed."""

from skyledger.queries.ingest_sql import RESPONSES_CTE, LINES_CTE
from skyledger.queries.shared_sql import (
    FENCE_CTE,
    MEASURE_LIST,
    HAS_DAY_KEY,
    finite_rows,
    finite_values,
    lagged_rows,
    latest_rows,
)
from skyledger.queries.summaries_sql import (
    AVG_MAX,
    EXTREMES,
    RAINFALL,
    with_calendar_columns,
)
from skyledger.schema import CAPPED_MEASURES

STREAM_DAY_FILES = f"""
WITH {LINES_CTE}
SELECT city, date, {MEASURE_LIST}, line_id, file_name, count(*) OVER (PARTITION BY city, date) AS copies
FROM parsed WHERE {HAS_DAY_KEY} QUALIFY line_id = max(line_id) OVER (PARTITION BY city, date)"""

STREAM_RESPONSE_INGEST = f"""
WITH {RESPONSES_CTE}
SELECT to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour_start, count(*) AS calls,
       count(reason) AS failed_calls, sum(rows_delivered)::BIGINT AS rows_delivered, count(DISTINCT city) AS city_count
FROM outcome GROUP BY hour_start"""

STREAM_CURRENT_CONDITIONS = f"""
SELECT * FROM new_observations WHERE {HAS_DAY_KEY}
QUALIFY row_number() OVER (PARTITION BY city ORDER BY date DESC, row_id DESC) = 1"""

STREAM_MONTHLY_SUMMARY = f"""
SELECT city, year, month, count(*) AS days, count(*) FILTER (rain_sum > 0) AS rainy_days, {AVG_MAX}, {EXTREMES},
       {RAINFALL} AS monthly_rainfall
FROM {with_calendar_columns(latest_rows("new_observations"))} GROUP BY city, year, month"""

STREAM_WEEKLY_EXTREMES = f"""
SELECT city, week_start, count(*) FILTER (NOT late) AS on_time_rows, count(*) FILTER (late) AS late_rows,
       max(temperature_2m_max) FILTER (NOT late) AS highest_temp,
       min(temperature_2m_min) FILTER (NOT late) AS lowest_temp,
       max(wind_gusts_10m_max) FILTER (NOT late) AS max_wind_gust
FROM (SELECT *, date_trunc('week', date)::DATE AS week_start,
             make_timestamp(epoch_us(ingested_at))::DATE > week_start + 9 AS late
      FROM {finite_rows("observations")} WHERE {HAS_DAY_KEY})
GROUP BY city, week_start"""

STREAM_LAG_FEATURES = f"""
SELECT city, date, temperature_2m_max, temp_lag_1, temp_lag_2, temp_rolling_3
FROM {lagged_rows(finite_rows(latest_rows("new_observations")))}"""

STREAM_OUTLIER_ALERTS = f"""
WITH {FENCE_CTE}
SELECT DISTINCT row_id, measure, city, date, value, CASE WHEN value < lower_fence THEN 'low' ELSE 'high' END AS side,
       CASE WHEN value < lower_fence THEN lower_fence ELSE upper_fence END AS fence
FROM {finite_values("new_observations", CAPPED_MEASURES)} JOIN fence USING (measure)
WHERE value < lower_fence OR value > upper_fence"""

STREAM_DAY_READINESS = """
SELECT date, (SELECT count(*) FROM cities) AS expected_cities, count(*) AS reported_cities,
       count(*) = (SELECT count(*) FROM cities) AS ready, max(first_at) AS last_city_at
FROM (SELECT city, date, min(ingested_at) AS first_at FROM new_observations SEMI JOIN cities USING (city)
      WHERE date IS NOT NULL AND temperature_2m_max IS NOT NULL AND temperature_2m_min IS NOT NULL GROUP BY city, date)
GROUP BY date"""
