"""Edge-case tests for column expressions."""

import math
from datetime import UTC, date, datetime

import pytest

from skyledger.functions import calendar, geo, numeric, text
from skyledger.session import create_small_dataframe

CASES = {
    "season": (
        calendar.season,
        "date",
        {date(2024, 12, 1): "Winter", date(2024, 6, 30): "Summer", None: None},
    ),
    "iso_year": (
        calendar.iso_year,
        "date",
        {date(2024, 12, 30): 2025, date(2021, 1, 3): 2020},
    ),
    "week_start": (calendar.week_start, "date", {date(2025, 1, 5): date(2024, 12, 30)}),
    "day_number": (
        calendar.day_number,
        "date",
        {date(2024, 2, 29): 59, date(2024, 3, 1): 60, date(2100, 3, 1): 60},
    ),
    "utc_day": (
        calendar.utc_day,
        "timestamp",
        {datetime(1969, 12, 31, 23, 59, tzinfo=UTC): date(1969, 12, 31)},
    ),
    "rounded": (
        numeric.rounded,
        "double",
        {2.675: 2.68, -2.675: -2.68, 0.125: 0.13, 0.12499: 0.12, None: None},
    ),
    "snapped_to_zero": (numeric.snapped_to_zero, "double", {-1e-12: 0.0, 1e-8: 1e-8}),
    "finite": (
        numeric.finite,
        "double",
        {math.nan: None, -math.inf: None, 1e308: 1e308},
    ),
    "log_amount": (
        numeric.log_amount,
        "double",
        {-1.0: None, 0.0: 0.0, math.inf: None},
    ),
    "compass_sector": (
        geo.compass_sector,
        "int",
        {22: "N", 23: "NE", 337: "NW", 338: "N", 360: "N"},
    ),
    "read_date": (
        text.read_date,
        "string",
        {"2024-02-29": date(2024, 2, 29), "2026-02-29": None, "2026-1-2": None},
    ),
    "read_double": (
        text.read_double,
        "string",
        {"-.5e1": -5.0, "1d": None, "NaN": None, "1e999": None, "1\n": None},
    ),
    "read_int": (
        text.read_int,
        "string",
        {"3.0": 3, "3.7": None, "-2147483648": -(2**31), "2147483648": None},
    ),
    "folded_name": (
        text.folded_name,
        "string",
        {" CAFÉ ": "café", "\tA": "\ta", None: None},
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_expression_handles_edge_cases(spark, name):
    expression, data_type, expected = CASES[name]
    input_df = create_small_dataframe(
        spark, [(value,) for value in expected], f"value {data_type}"
    )
    assert [
        result for (result,) in input_df.select(expression("value")).collect()
    ] == list(expected.values())
