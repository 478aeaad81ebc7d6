"""DuckDB reference SQL for the end-to-end jobs."""

from skyledger.queries.history_sql import UPSERT_HISTORY
from skyledger.queries.ingest_sql import RESPONSES_CTE
from skyledger.queries.shared_sql import (
    COMPLETE_CTE,
    LATEST_DAYS,
    MEASURE_LIST,
    HAS_DAY_KEY,
    VECTORS,
    complete_rows,
    fences,
    finite_values,
)
from skyledger.queries.summaries_sql import SUMMARY_METRIC_LIST, union_summaries

PREPROCESS_HISTORY = f"""
WITH {COMPLETE_CTE},
known AS (
    SELECT city, (row_number() OVER (ORDER BY count(*) DESC, city) - 1)::DOUBLE AS city_index
    FROM observations WHERE city IS NOT NULL GROUP BY city)
SELECT row_id, city, date, {MEASURE_LIST}, city_index, rain_sum_log, precipitation_sum_log, day(date)::INTEGER AS day,
       month(date)::INTEGER AS month, (dayofweek(date) + 1)::INTEGER AS day_of_week, year(date)::INTEGER AS year,
       temp_lag_1, temp_lag_2, temp_rolling_3, {VECTORS}
FROM complete JOIN known USING (city)"""

PREPROCESS_NEW_ROWS = f"""
WITH {COMPLETE_CTE},
together AS (SELECT *, false AS is_new FROM observations UNION ALL SELECT DISTINCT *, true FROM new_observations)
SELECT row_id, city, date, {VECTORS} FROM {complete_rows("together", "date, is_new, row_id")} WHERE is_new"""

PUBLISH_SUMMARIES = f"WITH {COMPLETE_CTE} SELECT * FROM {union_summaries('complete')}"

DAILY_RUN = f"""
WITH {RESPONSES_CTE},
history AS MATERIALIZED (
    SELECT 0 AS feed, row_id AS id, 0 AS position, city, date, {MEASURE_LIST} FROM observations
    UNION ALL SELECT 1, response_id, position, city, date, {MEASURE_LIST} FROM fetched),
fence AS MATERIALIZED {fences(finite_values("history"))},
complete AS MATERIALIZED {complete_rows("history", "date, feed, id, position")}
SELECT city, year, avg_max_temp, avg_min_temp, highest_temp, lowest_temp, temp_range, heat_stress, heat_stress_type,
       rainfall AS yearly_rainfall, max_wind_gust
FROM {union_summaries("complete")}
WHERE analysis = 'yearly' AND NOT EXISTS (
    FROM complete WHERE temperature_2m_max NOT BETWEEN -10 AND 60 OR temperature_2m_min NOT BETWEEN -10 AND 60)"""

_REQUESTS_WITH_SUMMARIES = f"""(SELECT DISTINCT request_id, analysis, city, year AS asked_year FROM dashboard_requests)
JOIN {union_summaries("observations")} USING (analysis, city)"""

DASHBOARD_CHARTS = f"""
SELECT request_id,
       (row_number() OVER (PARTITION BY request_id ORDER BY year, try_cast(period AS INTEGER),
                           list_position(['Winter', 'Summer', 'Monsoon', 'Post-Monsoon'], period)))::INTEGER
           AS position,
       analysis, city, CASE WHEN analysis = 'yearly' THEN year::VARCHAR ELSE period END AS label,
       CASE analysis WHEN 'seasonal_wind' THEN avg_wind_speed WHEN 'seasonal_rainfall' THEN rainfall
                     ELSE avg_max_temp END AS value_1,
       CASE analysis WHEN 'seasonal_wind' THEN max_wind_gust ELSE avg_min_temp END AS value_2
FROM {_REQUESTS_WITH_SUMMARIES} WHERE analysis = 'yearly' OR year = asked_year"""

DASHBOARD_TABLES = f"""
SELECT request_id, analysis, city, year, period, {SUMMARY_METRIC_LIST}
FROM {_REQUESTS_WITH_SUMMARIES} WHERE analysis != 'monthly' OR year = asked_year"""

DASHBOARD_SELECTORS = f"""
SELECT 'city' AS selector, (row_number() OVER (ORDER BY city))::INTEGER AS position, city AS choice
FROM (SELECT DISTINCT city FROM observations WHERE {HAS_DAY_KEY})
UNION ALL
SELECT 'year', (row_number() OVER (ORDER BY year))::INTEGER, year::VARCHAR
FROM (SELECT DISTINCT year(date) AS year FROM observations WHERE {HAS_DAY_KEY})"""

_IS_VALID = """coalesce(temperature_2m_max BETWEEN -10 AND 60 AND temperature_2m_min BETWEEN -10 AND 60
                        AND isfinite(temperature_2m_max + temperature_2m_min), false)"""

PUBLISH_FOR_PLAIN_READERS = f"""
WITH merged AS MATERIALIZED ({UPSERT_HISTORY}),
drafts AS (
    SELECT 1 AS published_draft, city, date, temperature_2m_max FROM {LATEST_DAYS} WHERE {_IS_VALID}
    UNION ALL SELECT 2, city, date, temperature_2m_max FROM merged
    UNION ALL SELECT 3, city, date, temperature_2m_max FROM merged WHERE {_IS_VALID}),
offers AS (
    SELECT offer, if(offer = 2 AND EXISTS (FROM merged WHERE NOT {_IS_VALID}), 1, offer) AS published_draft
    FROM (VALUES (1), (2), (3)) numbers(offer))
SELECT offer, city, published_draft, count(*) AS row_count, max(date) AS last_date,
       avg(temperature_2m_max) AS avg_max_temp
FROM offers JOIN drafts USING (published_draft) GROUP BY ALL"""
