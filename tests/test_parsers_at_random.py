"""Fuzz the CSV and JSON parsers against pure-Python reference implementations."""

import csv
import json
import math
import random
import re
from datetime import date

from skyledger.schema import DAY_COLUMNS, DAY_TYPES
from skyledger.sources.day_files import parse_lines
from skyledger.sources.raw_history import RawHistory
from skyledger.sources.responses import LIST_NAMES, explode_daily_rows, parse_responses
from tests import samples

FUZZ_TOKENS = ["a", " ", ",", '"', "\\", "#", "\r", "\t", "\0", "é", "1", "city"]
FIELD_VALUES = [
    "",
    " ",
    "3",
    "3.0",
    " -2.5 ",
    "1e3",
    "1e",
    "+.5",
    "NaN",
    "\t3",
    "2026-01-02",
    "2026-02-30",
    "4294967296",
]


def try_cast(text: str, data_type: str):
    try:
        if data_type == "date":
            return (
                date.fromisoformat(text)
                if re.fullmatch(r"\d{4}-\d\d-\d\d", text, re.ASCII)
                else None
            )
        number = float(text) if re.fullmatch(r"[0-9eE.+-]+", text) else math.nan
    except ValueError:
        return None
    is_valid = math.isfinite(number) and (
        data_type == "double" or (number.is_integer() and -(2**31) <= number < 2**31)
    )
    return number if is_valid else None


def generate_csv_line(rng: random.Random) -> str:
    """Generate a correctly quoted CSV line with a random field count and random contents."""

    def generate_field() -> str:
        noise = "".join(rng.choices(FUZZ_TOKENS, k=3))
        text = rng.choice([*FIELD_VALUES, "city", "date", noise, noise, noise[:1]])
        must_quote = any(char in text for char in ',"\r')
        return (
            '"' + text.replace('"', '""') + '"'
            if must_quote or rng.random() < 0.1
            else text
        )

    return ",".join(
        generate_field() for _ in range(rng.choice([1, 2, 11, 12, 12, 12, 13]))
    )


def reference_parse_line(line: str) -> tuple | None:
    (fields,) = csv.reader([line])
    if not line.strip(" ") or fields[:2] == ["city", "date"]:
        return None
    raw_values = [field.strip(" ") for field in fields[1:]] + [""] * 11
    values = [
        try_cast(text, DAY_TYPES[column])
        for column, text in zip(DAY_COLUMNS[1:], raw_values)
    ]
    has_cast_failure = any(
        text and value is None for text, value in zip(raw_values, values)
    )
    return fields[0] or None, *values, has_cast_failure or len(fields) != 12


def test_csv_parser_matches_reference_on_random_lines(spark):
    rng = random.Random(7)
    lines = [generate_csv_line(rng) for _ in range(10_000)]
    parsed_df = parse_lines(
        samples.create_dataframe(
            spark, "day_file_lines", samples.day_file_lines({"day.csv": lines})
        )
    )
    actual = {
        row[0]: row[1:]
        for row in parsed_df.select("line_id", *DAY_COLUMNS, "malformed").collect()
    }
    assert [
        (line, actual.get(i))
        for i, line in enumerate(lines)
        if actual.get(i) != reference_parse_line(line)
    ] == []


def generate_response_body(rng: random.Random) -> str:
    """Generate a JSON response body that may contain duplicate keys, wrong value types or a corrupted character."""

    def generate_json_value() -> str:
        return json.dumps(
            rng.choice(
                [
                    None,
                    True,
                    2,
                    2.5,
                    "[1]",
                    "{}",
                    [],
                    [[1]],
                    {},
                    {"time": [1]},
                    *FIELD_VALUES,
                ]
            )
        )

    def generate_json_object(members: list[tuple[str, str]]) -> str:
        extra = [
            (rng.choice([*dict(members), "other"]), generate_json_value())
            for _ in range(rng.choice([0, 0, 0, 1, 2]))
        ]
        shuffled = rng.sample(members + extra, len(members + extra))
        return "{" + ", ".join(f'"{key}": {value}' for key, value in shuffled) + "}"

    body = generate_json_object(
        [
            (
                "daily",
                generate_json_object(
                    [
                        (name, f"[{generate_json_value()}, {generate_json_value()}]")
                        for name in LIST_NAMES.values()
                    ]
                ),
            )
        ]
    )
    if rng.random() < 0.3:
        offset = rng.choice([0, len(body) - 1, len(body), rng.randrange(len(body))])
        body = (
            body[:offset]
            + rng.choice(["", *'{}[],:" 0x\n'])
            + body[offset + rng.randint(0, 1) :]
        )
    return body


def reference_parse_response(body: str) -> tuple[str | None, list[tuple]]:
    try:
        payload = json.loads(body)
    except ValueError:
        payload = None
    if not isinstance(payload, dict):
        return "bad_json", []
    if not isinstance(payload.get("daily"), dict):
        return "no_daily", []
    arrays = {column: payload["daily"].get(name) for column, name in LIST_NAMES.items()}
    if not all(isinstance(elements, list) for elements in arrays.values()):
        return "missing_list", []
    rows = list(
        zip(
            *(
                [try_cast(str(value), DAY_TYPES[column]) for value in arrays[column]]
                for column in arrays
            )
        )
    )
    return "short_list" if len(rows) < len(arrays["date"]) else None, rows


def test_response_parser_matches_reference_on_random_bodies(spark):
    rng = random.Random(8)
    bodies = [generate_response_body(rng) for _ in range(10_000)]
    responses = [
        {"response_id": i, "http_status": 200, "body": body}
        for i, body in enumerate(bodies)
    ]
    parsed_df = parse_responses(
        samples.create_dataframe(spark, "api_responses", responses)
    )
    actual = {
        response_id: (reason, [])
        for response_id, reason in parsed_df.select("response_id", "reason").collect()
    }
    for row in (
        explode_daily_rows(parsed_df)
        .orderBy("position")
        .select("response_id", *LIST_NAMES)
        .collect()
    ):
        actual[row.response_id][1].append(row[1:])
    assert [
        (body, actual[i])
        for i, body in enumerate(bodies)
        if actual[i] != reference_parse_response(body)
    ] == []


def test_random_city_names_round_trip_through_csv_history(spark, tmp_path):
    rng = random.Random(9)
    names = [
        "".join(rng.choices([*FUZZ_TOKENS, "\n"], k=rng.randint(0, 4)))
        for _ in range(5000)
    ]
    rows = [{"row_id": row_id, "city": name} for row_id, name in enumerate(names)]
    history = RawHistory(spark, str(tmp_path))
    history.append(samples.create_dataframe(spark, "observations", rows), "import")
    assert [row.city for row in history.read().orderBy("row_id").collect()] == names
