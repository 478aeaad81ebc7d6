"""Shared DuckDB SQL fragments, written for readability rather than performance."""

from skyledger.schema import CAPPED_MEASURES, CONTINUOUS_MEASURES, FEATURES, MEASURES

HAS_DAY_KEY = "city IS NOT NULL AND date IS NOT NULL"
MEASURE_LIST = ", ".join(MEASURES)
SEASON = """CASE WHEN month(date) IN (12, 1, 2) THEN 'Winter' WHEN month(date) <= 6 THEN 'Summer'
                 WHEN month(date) <= 9 THEN 'Monsoon' WHEN month(date) <= 11 THEN 'Post-Monsoon' END"""
MEASURE_NAMES = f"(SELECT unnest({CONTINUOUS_MEASURES}) AS measure)"


def format_each(template: str, names: list[str], separator: str = ", ") -> str:
    """Substitute each name for ``{0}`` in the template and join the results."""
    return separator.join(template.format(name) for name in names)


def round_two_decimals(expr: str) -> str:
    return f"round({expr} + sign({expr}) * 1e-9, 2)"


def zero_if_tiny(expr: str) -> str:
    return f"CASE WHEN abs({expr}) <= 1e-9 THEN 0 ELSE {expr} END"


def finite_rows(table: str) -> str:
    return f"(SELECT * REPLACE ({format_each('CASE WHEN isfinite({0}) THEN {0} END AS {0}', CONTINUOUS_MEASURES)}) FROM {table})"


def latest_rows(table: str, order_by: str = "row_id DESC") -> str:
    return f"""(SELECT * FROM {table} WHERE {HAS_DAY_KEY}
                QUALIFY row_number() OVER (PARTITION BY city, date ORDER BY {order_by}) = 1)"""


def finite_values(table: str, measures: list[str] = CONTINUOUS_MEASURES) -> str:
    select_template = f"SELECT *, '{{0}}' AS measure, {{0}} AS value FROM {table} WHERE isfinite({{0}})"
    return f"({format_each(select_template, measures, ' UNION ALL ')})"


def fences(values_table: str, group_by: str = "measure") -> str:
    return f"""(
        SELECT *, q1 - 1.5::DOUBLE * (q3 - q1) AS lower_fence, q3 + 1.5::DOUBLE * (q3 - q1) AS upper_fence
        FROM (SELECT {group_by}, count(*) AS value_count,
                     list(value ORDER BY value)[(count(*) + 3) // 4] AS q1,
                     list(value ORDER BY value)[(3 * count(*) + 3) // 4] AS q3
              FROM {values_table} GROUP BY {group_by}))"""


def capped_rows(table: str) -> str:
    """Build a subquery that caps outliers at the IQR fences. Requires a relation named ``fence`` in scope."""
    lower, upper = (
        f"(SELECT {side}_fence FROM fence WHERE measure = '{{0}}')"
        for side in ("lower", "upper")
    )
    cap_template = f"CASE WHEN {{0}} < {lower} THEN {lower} WHEN {{0}} > {upper} THEN {upper} ELSE {{0}} END AS {{0}}"
    return f"(SELECT * REPLACE ({format_each(cap_template, CAPPED_MEASURES)}) FROM {finite_rows(table)})"


def lagged_rows(table: str, order_by: str = "date, row_id") -> str:
    return f"""(
        SELECT *, lag(date) OVER series AS prev_date,
               lag(temperature_2m_max, 1) OVER series AS temp_lag_1,
               lag(temperature_2m_max, 2) OVER series AS temp_lag_2,
               avg(temperature_2m_max) OVER (series ROWS 2 PRECEDING) AS temp_rolling_3,
               CASE WHEN rain_sum > -1 THEN ln(1 + rain_sum) END AS rain_sum_log,
               CASE WHEN precipitation_sum > -1 THEN ln(1 + precipitation_sum) END AS precipitation_sum_log
        FROM {table} WHERE {HAS_DAY_KEY}
        WINDOW series AS (PARTITION BY city ORDER BY {order_by}))"""


def complete_rows(table: str, order_by: str = "date, row_id") -> str:
    is_complete = format_each("{0} IS NOT NULL", FEATURES, " AND ")
    return f"(SELECT * FROM {lagged_rows(capped_rows(table), order_by)} WHERE {is_complete})"


LATEST_DAYS = latest_rows("observations")
TEMPERATURE_DAYS = f"""(SELECT city, date, temperature_2m_max FROM {LATEST_DAYS}
                        WHERE temperature_2m_max BETWEEN -10 AND 60)"""

# CTEs for the observations' IQR fences and the rows retained by the cleaning job.
FENCE_CTE = f"fence AS MATERIALIZED {fences(finite_values('observations'))}"
COMPLETE_CTE = f"{FENCE_CTE}, complete AS MATERIALIZED {complete_rows('observations')}"

_MIN_MAX_SCALE_TEMPLATE = """CASE WHEN (SELECT min({0}) = max({0}) FROM complete) THEN 0.5
                  ELSE ({0} - (SELECT min({0}) FROM complete)) / (SELECT max({0}) - min({0}) FROM complete) END"""
VECTORS = f"""[{", ".join(FEATURES)}] AS features,
              CASE WHEN EXISTS (FROM complete) THEN [{format_each(_MIN_MAX_SCALE_TEMPLATE, FEATURES)}] END AS scaled_features"""
