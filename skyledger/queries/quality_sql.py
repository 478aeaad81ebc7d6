"""DuckDB reference SQL for the data quality queries."""

from skyledger.operators.quality import PHYSICAL_LIMITS
from skyledger.queries.history_sql import UNLISTED_CITY_NAMES
from skyledger.queries.shared_sql import (
    FENCE_CTE,
    LATEST_DAYS,
    MEASURE_LIST,
    MEASURE_NAMES,
    capped_rows,
    format_each,
    fences,
    finite_rows,
    finite_values,
    latest_rows,
)
from skyledger.schema import CAPPED_MEASURES, CONTINUOUS_MEASURES, DAY_COLUMNS

_IS_OUTLIER = "(value < lower_fence OR value > upper_fence)"
_MISSING_TEMPERATURE = "temperature_2m_max IS NULL OR temperature_2m_min IS NULL"
_OUT_OF_RANGE = format_each(
    "{0} < -10 OR {0} > 60 OR isnan({0})",
    ["temperature_2m_max", "temperature_2m_min"],
    " OR ",
)

EXACT_FENCES = f"""
WITH {FENCE_CTE}
SELECT measure, coalesce(value_count, 0) AS value_count, q1, q3, lower_fence, upper_fence
FROM {MEASURE_NAMES} LEFT JOIN fence USING (measure)"""

CAP_OUTLIERS = f"""
WITH {FENCE_CTE}
SELECT row_id, capped.city, capped.date, {format_each("capped.{0}", CAPPED_MEASURES)},
       {format_each("(capped.{0} IS DISTINCT FROM plain.{0})::INTEGER", CAPPED_MEASURES, " + ")} AS capped_values
FROM {capped_rows("observations")} capped JOIN {finite_rows("observations")} plain USING (row_id)"""

OUTLIER_RECOUNT = f"""
WITH {FENCE_CTE},
judged AS (SELECT * FROM {finite_values("observations")} JOIN fence USING (measure)),
moved AS (
    SELECT measure, CASE WHEN measure IN {CAPPED_MEASURES} THEN least(greatest(value, lower_fence), upper_fence)
                         ELSE value END AS value
    FROM judged),
rejudged AS (SELECT * FROM moved JOIN {fences("moved")} USING (measure))
SELECT measure, measure IN {CAPPED_MEASURES} AS capped,
       (SELECT count(*) FROM judged WHERE measure = named.measure AND value < lower_fence) AS below_before,
       (SELECT count(*) FROM judged WHERE measure = named.measure AND value > upper_fence) AS above_before,
       (SELECT count(*) FROM rejudged WHERE measure = named.measure AND {_IS_OUTLIER}) AS outliers_after
FROM {MEASURE_NAMES} named"""

OUTLIER_ROWS = f"""
WITH {FENCE_CTE}
SELECT row_id, city, date, temperature_2m_max, lower_fence, upper_fence
FROM {finite_values("observations", ["temperature_2m_max"])} JOIN fence USING (measure) WHERE {_IS_OUTLIER}"""

LOCAL_OUTLIERS = f"""
WITH latest AS {LATEST_DAYS},
reading AS (SELECT *, month(date) AS month FROM {finite_values("latest", CAPPED_MEASURES)})
SELECT city, date, measure, value, lower_fence, upper_fence
FROM reading JOIN {fences("reading", "city, month, measure")} USING (city, month, measure) WHERE {_IS_OUTLIER}"""

TRIM_UNTIL_STABLE = f"""
WITH RECURSIVE trimmed AS (
    SELECT measure, -1 AS rounds, list(value ORDER BY value) AS remaining, count(*) AS total,
           NULL::DOUBLE AS lower_fence, NULL::DOUBLE AS upper_fence, false AS stable
    FROM {finite_values("observations")} GROUP BY measure
    UNION ALL
    SELECT measure, rounds + 1, list_filter(remaining, lambda x: x BETWEEN low AND high), total, low, high,
           remaining[1] >= low AND remaining[-1] <= high
    FROM (SELECT *, remaining[(len(remaining) + 3) // 4] AS q1, remaining[(3 * len(remaining) + 3) // 4] AS q3,
                 q1 - 1.5::DOUBLE * (q3 - q1) AS low, q3 + 1.5::DOUBLE * (q3 - q1) AS high
          FROM trimmed WHERE NOT stable))
SELECT measure, coalesce(rounds, 0) AS rounds, coalesce(len(remaining), 0) AS kept,
       coalesce(total - len(remaining), 0) AS removed, lower_fence, upper_fence
FROM {MEASURE_NAMES} LEFT JOIN (FROM trimmed WHERE stable) USING (measure)"""

QUALITY_GATE = f"""
SELECT count(*) AS total_rows,
       count(*) FILTER (city IS NULL OR date IS NULL OR {_MISSING_TEMPERATURE}) AS null_critical,
       count(*) FILTER ({_OUT_OF_RANGE}) AS invalid_temp,
       count(*) FILTER (date < prev_date) AS non_monotonic_time,
       CASE WHEN null_critical > 0 THEN 'null_critical' WHEN invalid_temp > 0 THEN 'invalid_temp'
            WHEN non_monotonic_time > 0 THEN 'non_monotonic_time' END AS failed_check,
       failed_check IS NULL AS passed
FROM (SELECT *, lag(date) OVER (PARTITION BY city ORDER BY date) AS prev_date FROM observations)"""

QUARANTINE_OBSERVATIONS = f"""
SELECT * FROM (
    SELECT row_id, city, date, temperature_2m_max, temperature_2m_min, list_filter(
        [CASE WHEN city IS NULL THEN 'missing_city' END, CASE WHEN date IS NULL THEN 'missing_date' END,
         CASE WHEN {_MISSING_TEMPERATURE} THEN 'missing_temperature' END,
         CASE WHEN {_OUT_OF_RANGE} THEN 'temperature_out_of_range' END],
        lambda reason: reason IS NOT NULL) AS reasons
    FROM observations)
WHERE len(reasons) > 0"""

IMPOSSIBLE_READINGS = f"""
SELECT * FROM (
    SELECT row_id, city, date, list_filter(
        [CASE WHEN temperature_2m_min > temperature_2m_max OR apparent_temperature_min > apparent_temperature_max
              THEN 'minimum_above_maximum' END,
         CASE WHEN precipitation_sum < 0 OR rain_sum < 0 OR wind_speed_10m_max < 0 OR wind_gusts_10m_max < 0
              THEN 'negative_amount' END,
         CASE WHEN rain_sum > precipitation_sum THEN 'rain_above_precipitation' END,
         CASE WHEN wind_speed_10m_max > wind_gusts_10m_max THEN 'wind_above_gust' END,
         CASE WHEN wind_direction_10m_dominant < 0 OR wind_direction_10m_dominant > 360 THEN 'no_such_direction' END,
         CASE WHEN weather_code < 0 OR weather_code > 99 THEN 'no_such_code' END,
         CASE WHEN least(temperature_2m_max, temperature_2m_min) < -90
                OR greatest(temperature_2m_max, temperature_2m_min) > 60
                OR least(apparent_temperature_max, apparent_temperature_min) < -120
                OR greatest(apparent_temperature_max, apparent_temperature_min) > 85 THEN 'no_such_temperature' END,
         CASE WHEN greatest(precipitation_sum, rain_sum) > 2000
                OR greatest(wind_speed_10m_max, wind_gusts_10m_max) > 410 THEN 'beyond_any_record' END,
         CASE WHEN least({MEASURE_LIST}) <= -99 OR greatest({MEASURE_LIST}) >= 999 THEN 'stand_in' END],
        lambda reason: reason IS NOT NULL) AS reasons
    FROM {finite_rows("observations")})
WHERE len(reasons) > 0"""


def _null_profile_sql(label: str, columns: list[str]) -> str:
    is_nan = (
        format_each(
            "isnan({0})",
            [name for name in columns if name in CONTINUOUS_MEASURES],
            " OR ",
        )
        or "false"
    )
    return f"""SELECT '{label}' AS column_name, count(*) AS total_rows,
                      count(*) FILTER ({format_each("{0} IS NULL", columns, " OR ")}) AS null_rows,
                      count(*) FILTER ({is_nan}) AS nan_rows
               FROM observations"""


NULL_PROFILE = " UNION ALL ".join(
    [
        *(_null_profile_sql(name, [name]) for name in DAY_COLUMNS),
        _null_profile_sql("any", DAY_COLUMNS),
    ]
)


_TEMPERATURES = CONTINUOUS_MEASURES[:4]
_NULLIFY_IMPOSSIBLE = ", ".join(
    f"""CASE WHEN isfinite({name}::DOUBLE) AND {name} BETWEEN {low} AND {high} AND {name} > -99 AND {name} < 999
             THEN {name} END AS {name}"""
    for name, (low, high) in PHYSICAL_LIMITS.items()
)
_ORDERED_MIN_MAX = ", ".join(
    f"if({prefix}_min > {prefix}_max, {prefix}_{other_suffix}, {prefix}_{suffix}) AS {prefix}_{suffix}"
    for prefix in ("temperature_2m", "apparent_temperature")
    for suffix, other_suffix in (("max", "min"), ("min", "max"))
)
_NON_NULL_COUNT = format_each(
    "({0} IS NOT NULL)::INTEGER", list(PHYSICAL_LIMITS), " + "
)

REPAIR_HISTORY = f"""
WITH named AS (
    SELECT row_id, coalesce(listed_as, city) AS city, date, {MEASURE_LIST}, listed_as IS NOT NULL AS renamed,
           temperature_2m_max > 60 AND temperature_2m_max <= 140
               AND apparent_temperature_max > 60 AND apparent_temperature_max <= 140 AS converted
    FROM observations LEFT JOIN ({UNLISTED_CITY_NAMES}) USING (city)),
celsius AS (
    SELECT * REPLACE ({format_each("if(converted, ({0} - 32) * 5 / 9, {0}) AS {0}", _TEMPERATURES)}), {_NON_NULL_COUNT} AS present
    FROM {latest_rows("named")}),
possible AS (SELECT * REPLACE ({_NULLIFY_IMPOSSIBLE}) FROM celsius),
noted AS (
    SELECT row_id, city, date, {MEASURE_LIST}, list_filter(
        [if(renamed, 'renamed', NULL), if(converted, 'converted', NULL), if({_NON_NULL_COUNT} < present, 'blanked', NULL),
         if(temperature_2m_min > temperature_2m_max OR apparent_temperature_min > apparent_temperature_max,
            'swapped', NULL)],
        lambda repair: repair IS NOT NULL) AS repairs
    FROM possible)
SELECT * REPLACE ({_ORDERED_MIN_MAX}) FROM noted"""

MEASURE_DRIFT = f"""
WITH fresh AS (SELECT *, month(date)::INTEGER AS month FROM {latest_rows("new_observations")}),
past AS (FROM (SELECT *, month(date)::INTEGER AS month FROM {LATEST_DAYS}) SEMI JOIN fresh USING (city, month)),
readings AS (
    SELECT month, is_new, unnest({CONTINUOUS_MEASURES}) AS measure,
           unnest([{format_each("if(isfinite({0}), {0}, NULL)", CONTINUOUS_MEASURES)}]) AS value
    FROM (SELECT *, true AS is_new FROM fresh UNION ALL SELECT *, false FROM past)),
sides AS (SELECT *, if(is_new, value, NULL) AS new_value, if(is_new, NULL, value) AS old_value FROM readings),
shares AS (
    SELECT *, count(new_value) OVER up_to / nullif(count(new_value) OVER whole, 0)
              - count(old_value) OVER up_to / nullif(count(old_value) OVER whole, 0) AS difference
    FROM sides WINDOW whole AS (PARTITION BY month, measure), up_to AS (PARTITION BY month, measure ORDER BY value))
SELECT month, measure, count(new_value) AS new_count, count(old_value) AS history_count,
       quantile_disc(new_value, 0.5) AS new_median, quantile_disc(old_value, 0.5) AS history_median,
       max(abs(difference)) AS distance
FROM shares GROUP BY month, measure"""
