"""DuckDB reference SQL for the climate queries."""

from skyledger.queries.shared_sql import (
    LATEST_DAYS,
    SEASON,
    TEMPERATURE_DAYS,
    zero_if_tiny,
)

TEMPERATURE_TREND = f"""
SELECT city, count(*) AS days, min(date) AS first_date, max(date) AS last_date,
       {zero_if_tiny("sum(x * y) / sum(x * x) * 3652.5")} AS trend_per_decade
FROM (SELECT *, date - DATE '2000-01-01' - avg(date - DATE '2000-01-01') OVER same_month AS x,
             temperature_2m_max - avg(temperature_2m_max) OVER same_month AS y
      FROM {TEMPERATURE_DAYS} WINDOW same_month AS (PARTITION BY city, month(date)))
GROUP BY city HAVING count(*) > 365"""

MONTHLY_ANOMALIES = f"""
WITH means AS (
    SELECT city, year(date)::INTEGER AS year, month(date)::INTEGER AS month, count(*) AS days,
           avg(temperature_2m_max) AS avg_max_temp
    FROM {TEMPERATURE_DAYS} GROUP BY ALL),
normals AS (SELECT city, month, avg(avg_max_temp) AS normal FROM means GROUP BY ALL),
shifted AS (SELECT city, year + 1 AS year, month, avg_max_temp AS year_before FROM means)
SELECT city, year, month, days, avg_max_temp, normal, {zero_if_tiny("avg_max_temp - normal")} AS anomaly,
       {zero_if_tiny("avg_max_temp - year_before")} AS change_from_last_year
FROM means JOIN normals USING (city, month) LEFT JOIN shifted USING (city, year, month)"""

DAILY_NORMALS = f"""
WITH numbered AS (
    SELECT *, CASE WHEN strftime(date, '%m-%d') = '02-29' THEN 59
                   ELSE dayofyear(make_date(2001, month(date), day(date))) END::INTEGER AS day_number
    FROM {TEMPERATURE_DAYS}),
pooled AS (
    SELECT city, ((day_number + 364 + unnest(range(-7, 8))) % 365 + 1)::INTEGER AS day_number, temperature_2m_max
    FROM numbered)
SELECT city, day_number, count(*) AS pool_size, avg(temperature_2m_max) AS normal,
       list(temperature_2m_max ORDER BY temperature_2m_max)[(9 * count(*) + 9) // 10] AS hot_threshold
FROM pooled SEMI JOIN numbered USING (city, day_number) GROUP BY city, day_number"""

RECORD_HIGHS = f"""
WITH days AS {TEMPERATURE_DAYS},
broken AS (
    SELECT *, max(temperature_2m_max) OVER (PARTITION BY city, month(date) ORDER BY date
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_record
    FROM days QUALIFY temperature_2m_max > previous_record)
SELECT *, (SELECT min(date) FROM days WHERE days.city = broken.city AND month(days.date) = month(broken.date)
                                        AND days.temperature_2m_max = previous_record) AS previous_record_date
FROM broken"""

HEAT_WAVES = f"""
SELECT city, min(date) AS start_date, max(date) AS end_date, count(*)::INTEGER AS days,
       max(temperature_2m_max) AS peak_temp, first(date ORDER BY temperature_2m_max DESC, date) AS peak_date,
       avg(temperature_2m_max) AS mean_temp
FROM (SELECT *, date - row_number() OVER (PARTITION BY city ORDER BY date)::INTEGER AS run
      FROM {TEMPERATURE_DAYS} WHERE temperature_2m_max >= 40)
GROUP BY city, run HAVING count(*) >= 3"""

RAIN_SPELLS = f"""
WITH days AS (
    SELECT city, date, rain_sum, year(date)::INTEGER AS year, CASE WHEN rain_sum > 0 THEN 'wet' ELSE 'dry' END AS kind
    FROM {LATEST_DAYS} WHERE isfinite(rain_sum) AND rain_sum >= 0),
spell AS (
    SELECT city, year, kind, count(*) AS length, min(date) AS start_date, sum(rain_sum) AS rainfall
    FROM (SELECT *, date - row_number() OVER (PARTITION BY city, kind ORDER BY date)::INTEGER AS run FROM days)
    GROUP BY city, year, kind, run)
SELECT city, year, kind, count(*) OVER alike AS spells, (sum(length) OVER alike)::BIGINT AS total_days,
       length::INTEGER AS longest_days, start_date AS longest_start, rainfall AS longest_rainfall
FROM spell WINDOW alike AS (PARTITION BY city, year, kind)
QUALIFY row_number() OVER (alike ORDER BY length DESC, start_date) = 1"""

WIND_ROSE = f"""
SELECT city, season, sector, count(*) AS days, count(*) / sum(count(*)) OVER (PARTITION BY city, season) AS share,
       avg(wind_speed_10m_max) AS avg_wind_speed
FROM (SELECT *, {SEASON} AS season,
             ['N', 'NE', 'E', 'SE', 'S', 'SW', 'W', 'NW', 'N'][(wind_direction_10m_dominant + 22) // 45 + 1] AS sector
      FROM {LATEST_DAYS}
      WHERE wind_direction_10m_dominant BETWEEN 0 AND 360 AND isfinite(wind_speed_10m_max) AND wind_speed_10m_max >= 0)
GROUP BY city, season, sector"""

NEIGHBOUR_CHECK = f"""
WITH days AS {TEMPERATURE_DAYS},
nearest AS (
    SELECT here.city, there.city AS neighbour, row_number() OVER (PARTITION BY here.city ORDER BY round(
        2 * 6371000 * asin(sqrt(least(1, pow(sin(radians(there.lat - here.lat) / 2), 2) + cos(radians(here.lat))
            * cos(radians(there.lat)) * pow(sin(radians(there.lon - here.lon) / 2), 2))))), there.city) AS place
    FROM cities here JOIN cities there ON here.city != there.city QUALIFY place <= 3)
SELECT own.city, own.date, own.temperature_2m_max, count(other.city)::INTEGER AS neighbours_reporting,
       avg(other.temperature_2m_max) AS neighbour_mean, arg_min(other.city, place) AS nearest_reporting
FROM (FROM days SEMI JOIN cities USING (city)) own
LEFT JOIN nearest ON nearest.city = own.city
LEFT JOIN days other ON other.city = nearest.neighbour AND other.date = own.date
GROUP BY ALL"""

# Connected components: each hot cell-day starts with a unique label and adopts the minimum label of its neighbours.
REGIONAL_HEAT_EVENTS = f"""
WITH RECURSIVE hot AS MATERIALIZED (
    SELECT *, dense_rank() OVER (ORDER BY date, north, east) AS node
    FROM (SELECT *, floor(2 * lat) AS north, floor(2 * lon) AS east
          FROM {TEMPERATURE_DAYS} JOIN cities USING (city) WHERE temperature_2m_max >= 40)),
cell_day AS (SELECT DISTINCT node, date, north, east FROM hot),
link AS MATERIALIZED (
    SELECT a.node, b.node AS other FROM cell_day a JOIN cell_day b USING (date)
    WHERE abs(a.north - b.north) <= 1 AND abs(a.east - b.east) <= 1
    UNION ALL
    SELECT a.node, b.node FROM cell_day a JOIN cell_day b USING (north, east) WHERE abs(a.date - b.date) = 1),
labelled(node, event) USING KEY (node) AS (
    SELECT node, node FROM cell_day
    UNION ALL
    SELECT link.other, min(changed.event)
    FROM labelled changed JOIN link ON link.node = changed.node JOIN recurring.labelled known ON known.node = link.other
    WHERE changed.event < known.event GROUP BY link.other)
SELECT min(date) AS start_date, first(city ORDER BY date, city) AS first_city, max(date) AS end_date,
       count(*) AS city_days, count(DISTINCT city) AS city_count, count(DISTINCT (north, east)) AS cell_count,
       max(temperature_2m_max) AS peak_temp
FROM hot JOIN labelled USING (node) GROUP BY event"""
