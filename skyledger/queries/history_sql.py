"""DuckDB reference SQL for the history queries."""

from skyledger.queries.shared_sql import (
    LATEST_DAYS,
    MEASURE_LIST,
    HAS_DAY_KEY,
    format_each,
    latest_rows,
)
from skyledger.schema import MEASURES

LATEST_OBSERVATIONS = f"""
SELECT *, count(*) OVER (PARTITION BY city, date) AS copies FROM observations WHERE {HAS_DAY_KEY}
QUALIFY row_id = max(row_id) OVER (PARTITION BY city, date)"""

UPSERT_HISTORY = f"""
SELECT city, date, {format_each("CASE WHEN fresh.row_id IS NULL THEN kept.{0} ELSE fresh.{0} END AS {0}", MEASURES)},
       CASE WHEN kept.row_id IS NULL THEN 'inserted' WHEN fresh.row_id IS NULL THEN 'kept'
            WHEN {format_each("kept.{0} IS NOT DISTINCT FROM fresh.{0}", MEASURES, " AND ")} THEN 'unchanged'
            ELSE 'updated' END AS action
FROM {LATEST_DAYS} kept FULL JOIN {latest_rows("new_observations")} fresh USING (city, date)"""

OBSERVATION_VERSIONS = f"""
WITH started AS (
    SELECT *, row_number() OVER fetches AS place, count(*) OVER (PARTITION BY city, date) AS total
    FROM observations WHERE {HAS_DAY_KEY}
    WINDOW fetches AS (PARTITION BY city, date ORDER BY row_id)
    QUALIFY place = 1 OR {format_each("{0} IS DISTINCT FROM lag({0}) OVER fetches", MEASURES, " OR ")})
SELECT city, date, (row_number() OVER starts)::INTEGER AS version, row_id, temperature_2m_max, rain_sum,
       ingested_at AS valid_from, lead(ingested_at) OVER starts AS valid_to,
       coalesce(lead(place) OVER starts, total + 1) - place AS copies
FROM started WINDOW starts AS (PARTITION BY city, date ORDER BY row_id)"""

DUPLICATE_DAYS = f"""
SELECT city, date, count(*) AS copies, count(DISTINCT ({MEASURE_LIST})) AS variants,
       min(row_id) AS first_row_id, max(row_id) AS last_row_id,
       max(temperature_2m_max) FILTER (isfinite(temperature_2m_max))
           - min(temperature_2m_max) FILTER (isfinite(temperature_2m_max)) AS temp_spread
FROM observations WHERE {HAS_DAY_KEY} GROUP BY city, date HAVING count(*) > 1"""

OUT_OF_ORDER_ROWS = f"""
SELECT row_id, city, date,
       max(date) OVER (PARTITION BY city ORDER BY row_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           AS latest_date_before,
       (latest_date_before - date)::INTEGER AS days_behind,
       (make_timestamp(epoch_us(ingested_at))::DATE - date)::INTEGER AS days_late
FROM observations WHERE {HAS_DAY_KEY} QUALIFY date < latest_date_before"""

DATE_GAPS = f"""
SELECT city, lag(date) OVER (PARTITION BY city ORDER BY date) AS previous_date, date AS next_date,
       (date - previous_date - 1)::INTEGER AS missing_days
FROM (SELECT DISTINCT city, date FROM observations WHERE {HAS_DAY_KEY}) QUALIFY missing_days > 0"""

MISSING_OBSERVATIONS = """
WITH grid AS (
    SELECT city, first_date, DATE '2021-01-01' + unnest(range(1826))::INTEGER AS date
    FROM (SELECT city, min(date) AS first_date FROM cities LEFT JOIN observations USING (city) GROUP BY city)),
missing AS (
    SELECT city, date FROM grid WHERE date >= first_date OR date = DATE '2025-12-31' GROUP BY city, date
    EXCEPT SELECT city, date FROM observations)
SELECT city, date, lat, lon FROM missing JOIN cities USING (city)"""

CITY_ROW_COUNTS = """
SELECT (row_number() OVER (ORDER BY count(*) DESC, city NULLS LAST))::INTEGER AS position, city,
       count(*) AS row_count, count(DISTINCT date) AS distinct_days, min(date) AS first_date, max(date) AS last_date
FROM observations GROUP BY city"""

UNLISTED_CITY_NAMES = """
SELECT *, (SELECT min(city) FROM cities
           WHERE lower(nfc_normalize(trim(cities.city, ' '))) = lower(nfc_normalize(trim(seen.city, ' ')))) AS listed_as
FROM (SELECT city, count(*) AS row_count, max(date) AS last_date
      FROM observations ANTI JOIN cities USING (city) WHERE city IS NOT NULL GROUP BY city) seen"""

# Exact counts that reporting_cities_estimate approximates.
EXACT_COVERAGE = f"""
SELECT period, count(*) AS row_count, count(DISTINCT city) AS city_count, count(DISTINCT (city, date)) AS city_days
FROM (SELECT city, date, unnest([strftime(date, '%Y-%m'), strftime(date, '%Y'), 'all']) AS period
      FROM observations WHERE {HAS_DAY_KEY})
GROUP BY period"""
