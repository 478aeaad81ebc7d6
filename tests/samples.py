"""Small input tables for the tests. All names, readings, malformed lines and invalid responses are synthetic."""

import csv
import io
import json
import math
import random
from collections.abc import Iterable, Mapping
from contextlib import AbstractContextManager
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import skew
from skyledger.operators.summaries import PUBLISHED_SUMMARIES
from skyledger.schema import (
    CONTINUOUS_MEASURES,
    DAY_COLUMNS,
    INPUT_TYPES,
    MAX_TEMP,
    MEASURES,
    WIND_DIRECTION,
)
from skyledger.sources.responses import LIST_NAMES

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}

NOON = datetime(2026, 1, 1, 12, tzinfo=UTC)
SKEWED_CITY = "Busy"
CITIES = {
    SKEWED_CITY: (20.1, 75.1),
    "Twin": (20.1, 75.1),
    'Ash "Old Town"': (20.6, 74.9),
    "Elm, North Bank": (20.99, 75.6),
    "Caf\N{LATIN SMALL LETTER E WITH ACUTE}": (-0.2, 179.9),
    "\N{GRINNING FACE}": (0.2, -179.9),
    "\N{FULLWIDTH LATIN CAPITAL LETTER A}": (89.9, 0.0),
    "Never Seen": (21.2, 75.7),
}
UNLISTED_CITIES = ["", " busy", "Cafe\N{COMBINING ACUTE ACCENT}", "Gone", "Back\\slash"]
_BAD_VALUES = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    -0.0,
    -1.0,
    -99.9,
    999.9,
    -10.0,
    60.0,
    60.1,
    40.0,
]
_BAD_FIELDS = (
    "| |n/a|NaN|Infinity|1e999| 3.0 |+2e1|.5|7.|3000000000|1d|2026-02-30".split("|")
)


class Stopped(Exception):
    """Simulates a crash of the whole application."""


def simulate_large_tables() -> AbstractContextManager:
    """Treat small tables as large: slice or salt hot keys and disable lookup broadcasts."""
    return patch.multiple(
        skew, MIN_SLICE_ROWS=8, SAMPLES_PER_SLICE=4, MAX_BROADCAST_BYTES=-1
    )


def table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named input schema. Missing columns are null."""
    schema = pa.schema(
        {
            column: _ARROW_TYPES[data_type]
            for column, data_type in INPUT_TYPES[name].items()
        }
    )
    return pa.Table.from_pylist(list(rows), schema)


def create_dataframe(
    spark: SparkSession, name: str, rows: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(table(name, rows))


def write_inputs(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name in INPUT_TYPES:
        pq.write_table(table(name, tables.get(name, [])), data_dir / f"{name}.parquet")
    return str(data_dir)


def reading(rng: random.Random, city: str | None, day: date | None) -> dict:
    """Generate a realistic daily weather observation."""
    high = rng.uniform(31, 44)
    rain = rng.choice([0.0, 0.0, rng.uniform(0, 30)])
    values = [
        high,
        high - rng.uniform(8, 14),
        high + rng.uniform(-2, 2),
        high - rng.uniform(7, 15),
    ]
    values += [
        rain,
        rain,
        61 if rain else 1,
        rng.uniform(5, 20),
        rng.uniform(20, 40),
        rng.randint(0, 360),
    ]
    return {
        "city": city,
        "date": day,
        **{name: round(value, 1) for name, value in zip(MEASURES, values)},
    }


def generate_clean_observations(
    cities: Iterable[str], num_days: int, start: date = date(2025, 12, 1)
) -> list[dict]:
    """Generate one valid observation per city and day."""
    rng = random.Random(1)
    rows = [
        reading(rng, city, start + timedelta(offset))
        for offset in range(num_days)
        for city in cities
    ]
    return [
        {**row, "row_id": index, "ingested_at": NOON} for index, row in enumerate(rows)
    ]


def _corrupt_row(rng: random.Random, row: dict) -> dict:
    for name in CONTINUOUS_MEASURES:
        if rng.random() < 0.02:
            row[name] = rng.choice(_BAD_VALUES)
    for name in ("city", "date", "weather_code"):
        if rng.random() < 0.01:
            row[name] = None
    if rng.random() < 0.05:
        row[WIND_DIRECTION] = rng.choice([None, -1, 22, 23, 337, 338, 360, 999])
    return row


def _add_ingestion_metadata(rng: random.Random, rows: list[dict]) -> list[dict]:
    """Add row IDs and ingestion timestamps up to two weeks late. IDs start below zero and have gaps."""
    for row in rows:
        delay = timedelta(hours=rng.choice([1, 23, 23.9, 70, 340]))
        row["ingested_at"] = (
            datetime.combine(row["date"] or NOON.date(), datetime.min.time(), UTC)
            + delay
        )
    rows.sort(key=lambda row: row["ingested_at"])
    rows_with_ids = [
        {**row, "row_id": 7 * index - 500} for index, row in enumerate(rows)
    ]
    return rng.sample(rows_with_ids, len(rows_with_ids))


def generate_dirty_observations(rng: random.Random) -> list[dict]:
    """Generate a history with gaps, duplicates, bad values and a hot (city, date) key holding a third of the rows."""
    spans = {
        city: (date(2025, 11, 20), 46)
        for city in [*list(CITIES)[:-1], *UNLISTED_CITIES]
    }
    spans |= {
        SKEWED_CITY: (date(2023, 12, 20), 600),
        "Gone": (date(1969, 12, 25), 12),
        "Line\r\nbreak": (NOON.date(), 5),
    }
    rows = [reading(rng, "Twin", date(2020, 12, 30))]
    for city, (start, num_days) in spans.items():
        for offset in range(num_days):
            if rng.random() > 0.06 and not 100 <= offset < 108:
                row = _corrupt_row(rng, reading(rng, city, start + timedelta(offset)))
                rows += [row] * rng.choice([1] * 9 + [2])
    rows += [
        {**reading(rng, "Flat", date(2025, 6, 1) + timedelta(day)), MAX_TEMP: 33.3}
        for day in range(45)
    ]

    hot_key_row = reading(rng, SKEWED_CITY, date(2024, 2, 29))
    for index in range(len(rows) // 2):
        if not 100 < index < 450 and rng.random() < 0.3:
            hot_key_row = {
                **hot_key_row,
                MAX_TEMP: rng.choice([36.0, 37.5, 38.0, 39.1, None, math.nan]),
            }
        rows.append(hot_key_row)
    return _add_ingestion_metadata(rng, [dict(row) for row in rows])


def _generate_feed(rng: random.Random, num_rows: int) -> list[dict]:
    cities = [*CITIES, *UNLISTED_CITIES, "Newcomer", *[SKEWED_CITY] * 6]
    dates = [date(2025, 12, 28) + timedelta(offset) for offset in range(14)] + [
        date(2024, 2, 29),
        date(2024, 4, 2),
    ]
    return [
        _corrupt_row(rng, reading(rng, rng.choice(cities), rng.choice(dates)))
        for _ in range(num_rows)
    ]


def generate_dirty_new_observations(
    rng: random.Random, history: list[dict]
) -> list[dict]:
    complete_day = [reading(rng, city, date(2026, 1, 15)) for city in CITIES]
    rows = _add_ingestion_metadata(
        rng,
        _generate_feed(rng, 200) + complete_day + [dict(row) for row in history[:40]],
    )
    return rng.sample(rows + rows[:25], len(rows) + 25)


def csv_line(fields: Iterable) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(fields)
    return buffer.getvalue()


def day_file_lines(files: Mapping[str, Iterable[str]]) -> list[dict]:
    lines = [(name, line) for name, content in files.items() for line in content]
    return [
        {"line_id": index, "file_name": name, "landed_at": NOON, "line": line}
        for index, (name, line) in enumerate(lines)
    ]


def generate_dirty_day_file_lines(rng: random.Random) -> list[dict]:
    def to_dirty_line(row: dict) -> str:
        fields = [row["city"]]
        fields += [
            rng.choice(_BAD_FIELDS) if rng.random() < 0.04 else row[name]
            for name in LIST_NAMES
        ]
        return csv_line(
            rng.choice([fields] * 8 + [fields[:3], fields + [""], fields + fields])
        )

    valid_lines = [
        csv_line(row[name] for name in DAY_COLUMNS)
        for row in generate_clean_observations(CITIES, 2, NOON.date())
    ]
    return day_file_lines(
        {
            "sound.csv": valid_lines,
            "sound again.csv": valid_lines,
            "backwards.csv": reversed(valid_lines),
            "scorching.csv": ["Busy,2026-01-05,60.1,20,,,,,,,,"],
            "nothing.csv": ["", "   ", ",".join(DAY_COLUMNS), '"city","date"'],
            "large.csv": [
                ",,,,,,,,,,,",
                "a;b;c",
                "city,dates",
                *map(to_dirty_line, _generate_feed(rng, 400)),
            ],
        }
    )


def build_api_response(response_id: int, rows: list[dict], **overrides) -> dict:
    """Build an API response record from one city's observations."""
    daily = {name: [row[column] for row in rows] for column, name in LIST_NAMES.items()}
    return {
        "response_id": response_id,
        "city": rows[0]["city"] or SKEWED_CITY,
        "start_date": NOON.date(),
        "end_date": NOON.date(),
        "fetched_at": NOON + timedelta(minutes=7 * response_id),
        "http_status": 200,
        "body": json.dumps({"elevation": 3, "daily": daily}, default=str),
        **overrides,
    }


def generate_dirty_responses(rng: random.Random) -> list[dict]:
    mutations = [
        lambda body: body[:-9],
        lambda body: body + " x",
        lambda body: f"[{body}]",
        lambda body: f"\n{body}\n",
        lambda body: body.replace("daily", "Daily"),
        lambda body: body.replace("weathercode", "weather_code"),
        lambda body: body.replace('"time": [', '"time": ["2026-01-02", '),
        lambda body: body.replace('"rain_sum": [', '"rain_sum": ["2.5", "n/a", true, '),
        lambda body: rng.choice([None, "", "null", "<html></html>", '{"daily": []}']),
    ]
    responses = []
    for response_id in range(160):
        response = build_api_response(
            response_id, _generate_feed(rng, rng.randint(1, 4))
        )
        response["http_status"] = rng.choice([200] * 12 + [None, 304, 400, 503])
        if rng.random() < 0.35:
            response["body"] = rng.choice(mutations)(response["body"])
        responses.append(response)
    return responses


def generate_dirty_requests(rng: random.Random) -> list[dict]:
    requests = [
        {
            "request_id": request_id,
            "requested_at": NOON,
            "analysis": rng.choice(
                [*PUBLISHED_SUMMARIES, *PUBLISHED_SUMMARIES, "Yearly", None]
            ),
            "city": rng.choice([*CITIES, *UNLISTED_CITIES, None, *[SKEWED_CITY] * 8]),
            "year": rng.choice([2024, 2025, 2025, 1999, None]),
        }
        for request_id in range(150)
    ]
    return requests + requests[:10]


def generate_dirty_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    history = generate_dirty_observations(rng)
    return {
        "observations": history,
        "new_observations": generate_dirty_new_observations(rng, history),
        "day_file_lines": generate_dirty_day_file_lines(rng),
        "api_responses": generate_dirty_responses(rng),
        "cities": [
            {"city": city, "lat": lat, "lon": lon}
            for city, (lat, lon) in CITIES.items()
        ],
        "dashboard_requests": generate_dirty_requests(rng),
    }
