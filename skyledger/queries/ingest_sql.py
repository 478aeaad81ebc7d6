"""DuckDB reference SQL for the ingest queries.

Malformed CSV quoting and duplicate JSON keys are not covered here and are tested separately.
"""

from skyledger.queries.shared_sql import (
    LATEST_DAYS,
    MEASURE_LIST,
    HAS_DAY_KEY,
    format_each,
    finite_rows,
    latest_rows,
)
from skyledger.schema import DAY_COLUMNS, DAY_TYPES, MEASURES
from skyledger.sources.responses import LIST_NAMES

_NUMBER_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
_LISTS = list(LIST_NAMES.values())


def _typed(expr: str, data_type: str) -> str:
    number = f"try_cast({expr} AS DOUBLE)"
    is_number = f"regexp_full_match({expr}, '{_NUMBER_PATTERN}') AND isfinite({number})"
    is_date = rf"regexp_full_match({expr}, '\d\d\d\d-\d\d-\d\d') AND {expr} >= '0001'"
    return {
        "date": f"CASE WHEN {is_date} THEN try_cast({expr} AS DATE) END",
        "double": f"CASE WHEN {is_number} THEN {number} END",
        "int": f"CASE WHEN {is_number} AND {number} = floor({number}) THEN try_cast({number} AS INTEGER) END",
    }[data_type]


_ELEMENTS = ", ".join(
    f"{_typed(f'json_extract_string(list_{name}, position)', DAY_TYPES[column])} AS {column}"
    for column, name in LIST_NAMES.items()
)

# CTEs that classify each response and explode it into daily rows.
RESPONSES_CTE = f"""
document AS (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM api_responses),
listed AS (SELECT *, {format_each("json_extract(doc, '$.daily.{0}') AS list_{0}", _LISTS)} FROM document),
measured AS (SELECT *, least({format_each("json_array_length(list_{0})", _LISTS)})::INTEGER AS shortest FROM listed),
judged AS (
    SELECT *, CASE
        WHEN http_status IS NULL THEN 'no_answer'
        WHEN http_status >= 400 THEN 'http_error'
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
        WHEN json_type(doc, '$.daily') IS DISTINCT FROM 'OBJECT' THEN 'no_daily'
        WHEN {format_each("json_type(list_{0}) IS DISTINCT FROM 'ARRAY'", _LISTS, " OR ")} THEN 'missing_list'
        WHEN shortest < json_array_length(list_time) THEN 'short_list' END AS reason
    FROM measured),
outcome AS MATERIALIZED (
    SELECT *, CASE WHEN reason IS NULL OR reason = 'short_list' THEN shortest ELSE 0 END AS rows_delivered FROM judged),
fetched AS MATERIALIZED (
    SELECT response_id, position, city, {_ELEMENTS}
    FROM (SELECT *, unnest(range(rows_delivered))::INTEGER AS position FROM outcome))"""

_FIELDS = {
    name: f"trim(fields[{index}], ' ')"
    for index, name in enumerate(DAY_COLUMNS, start=1)
    if name != "city"
}
_CAST_FAILED = " OR ".join(
    f"({name} IS NULL AND coalesce({expr}, '') != '')" for name, expr in _FIELDS.items()
)

# CTEs that skip blank and header lines, split the rest into fields and cast them to the schema types.
LINES_CTE = f"""
record AS (
    SELECT * FROM (
        SELECT *, list_transform(
            regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
            lambda field: CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END) AS fields
        FROM day_file_lines WHERE trim(line, ' ') != '')
    WHERE fields[1:2] != ['city', 'date']),
parsed AS MATERIALIZED (
    SELECT * EXCLUDE (fields), len(fields) != 12 OR {_CAST_FAILED} AS malformed
    FROM (SELECT fields, line_id, file_name, nullif(fields[1], '') AS city,
                 {", ".join(f"{_typed(expr, DAY_TYPES[name])} AS {name}" for name, expr in _FIELDS.items())}
          FROM record))"""

FETCH_REQUESTS = f"""
SELECT *, printf('latitude=%.4f&longitude=%.4f&daily=%s&timezone=%s&start_date=%s&end_date=%s', lat, lon,
                 '{",".join(_LISTS[1:])}', 'Asia%2FKolkata', start_date::VARCHAR, end_date::VARCHAR) AS query_string
FROM (
    SELECT city, lat, lon,
           coalesce((SELECT max(date) + 1 FROM observations
                     WHERE observations.city = cities.city AND date < DATE '2026-01-01'
                       AND temperature_2m_max IS NOT NULL AND temperature_2m_min IS NOT NULL),
                    DATE '2026-01-01') AS start_date,
           DATE '2026-01-01' AS end_date
    FROM cities)"""

FETCH_TO_DAY_FILE = f"WITH {RESPONSES_CTE} SELECT * FROM fetched"

RESPONSE_FAILURES = f"""
WITH {RESPONSES_CTE}
SELECT response_id, city, start_date, end_date, reason, rows_delivered,
       EXISTS (FROM outcome later
               WHERE later.reason IS NULL AND later.response_id > failed.response_id AND later.city = failed.city
                 AND later.start_date = failed.start_date AND later.end_date = failed.end_date) AS recovered
FROM outcome failed WHERE reason IS NOT NULL"""

REFETCH_RANGES = f"""
WITH {RESPONSES_CTE},
expected AS (SELECT *, DATE '2026-01-01' + unnest(range(21))::INTEGER AS date FROM cities),
undelivered AS (
    SELECT *, date - row_number() OVER (PARTITION BY city ORDER BY date)::INTEGER AS run
    FROM expected
    ANTI JOIN (FROM fetched WHERE temperature_2m_max IS NOT NULL AND temperature_2m_min IS NOT NULL) USING (city, date))
SELECT city, lat, lon, min(date) AS start_date, max(date) AS end_date, count(*)::INTEGER AS days
FROM undelivered GROUP BY city, lat, lon, run"""

RECONCILE_RESPONSES = f"""
WITH {RESPONSES_CTE},
compared AS (
    SELECT city, date, response_id, row_id, list_filter(
        [{format_each("CASE WHEN row_id IS NOT NULL AND fresh.{0} IS DISTINCT FROM kept.{0} THEN '{0}' END", MEASURES)}],
        lambda name: name IS NOT NULL) AS changed_columns
    FROM {latest_rows("fetched", "response_id DESC, position DESC")} fresh
    LEFT JOIN {finite_rows(LATEST_DAYS)} kept USING (city, date))
SELECT city, date, response_id, row_id,
       CASE WHEN row_id IS NULL THEN 'new' WHEN len(changed_columns) = 0 THEN 'same' ELSE 'changed' END AS status,
       changed_columns
FROM compared"""

PARSE_DAY_FILES = f"WITH {LINES_CTE} SELECT * FROM parsed"

INFER_DAY_FILE_TYPES = rf"""
WITH {LINES_CTE},
field AS (
    SELECT file_name, position, nullif(trim(fields[position], ' '), '') AS content
    FROM (SELECT *, unnest(range(1, 13))::INTEGER AS position FROM record)),
inferred AS (
    SELECT file_name, position, {DAY_COLUMNS}[position] AS column_name, count(content) AS value_count,
           CASE WHEN count(content) = 0 THEN 'empty'
                WHEN bool_and(regexp_full_match(content, '[+-]?\d{{1,9}}')) THEN 'int'
                WHEN bool_and(regexp_full_match(content, '{_NUMBER_PATTERN}|NaN')) THEN 'double'
                WHEN count({_typed("content", "date")}) = count(content) THEN 'date'
                ELSE 'string' END AS inferred_type
    FROM field GROUP BY file_name, position)
SELECT *, NOT (inferred_type IN ('empty', {list(DAY_TYPES.values())}[position]) OR position = 1
               OR (inferred_type = 'int' AND position > 2)) AS drifted
FROM inferred"""

DAY_FILE_GATE = f"""
WITH {LINES_CTE},
stepped AS (
    SELECT line_id, date < lag(date) OVER (PARTITION BY file_name, city ORDER BY line_id) AS backwards
    FROM parsed WHERE {HAS_DAY_KEY}),
counted AS (
    SELECT file_name, count(line_id) AS row_count,
           count(line_id) FILTER (NOT ({HAS_DAY_KEY}) OR temperature_2m_max IS NULL OR temperature_2m_min IS NULL)
               AS null_critical,
           count(*) FILTER (temperature_2m_max NOT BETWEEN -10 AND 60 OR temperature_2m_min NOT BETWEEN -10 AND 60)
               AS invalid_temp,
           count(*) FILTER (backwards) AS non_monotonic_time
    FROM (SELECT DISTINCT file_name FROM day_file_lines)
    LEFT JOIN parsed USING (file_name) LEFT JOIN stepped USING (line_id)
    GROUP BY file_name)
SELECT *, CASE WHEN null_critical > 0 THEN 'null_critical' WHEN invalid_temp > 0 THEN 'invalid_temp'
               WHEN non_monotonic_time > 0 THEN 'non_monotonic_time' END AS failed_check,
       failed_check IS NULL AS accepted
FROM counted"""

APPEND_DAY_FILES = f"""
WITH {LINES_CTE}
SELECT nullif(city, '') AS city, date, {MEASURE_LIST} FROM observations
UNION ALL SELECT city, date, {MEASURE_LIST} FROM parsed"""
