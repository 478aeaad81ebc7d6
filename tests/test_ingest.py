"""Test day file and API ingestion: job outputs and synthetic malformed input that the reference SQL cannot cover."""

import json
from pathlib import Path

import pytest

from skyledger.plans.ingest import (
    day_file,
    validate_and_route_day_files,
    parse_and_quarantine,
    quarantine_responses,
    write_day_file,
)
from skyledger.schema import DAY_COLUMNS
from skyledger.sources.day_files import to_numbered_lines, parse_lines
from skyledger.sources.inputs import read_input
from skyledger.sources.raw_history import RawHistory
from skyledger.sources.responses import LIST_NAMES, explode_daily_rows, parse_responses
from skyledger.sources.tables import Table
from tests import samples
from tests.comparison import assert_same_rows
from tests.costs import costs

CSV_FIELDS = "2026-01-02,30.5,20,31,21,0,0,3,10,25,180"
JSON_ARRAY_FIELDS = json.dumps(
    {name: ["2026-01-02" if name == "time" else 1] for name in LIST_NAMES.values()}
)[1:-1]
DAILY_JSON = f'"daily": {{{JSON_ARRAY_FIELDS}}}'


def create_lines_df(spark, files):
    return samples.create_dataframe(
        spark, "day_file_lines", samples.day_file_lines(files)
    )


def parse_response_bodies(spark, bodies):
    responses = [
        {"response_id": index, "http_status": 200, "body": body}
        for index, body in enumerate(bodies)
    ]
    return parse_responses(samples.create_dataframe(spark, "api_responses", responses))


def test_malformed_quoting_does_not_affect_other_lines(spark):
    bad_lines = [
        f'"Open,{CSV_FIELDS}',
        f'"Shut"tail,{CSV_FIELDS}',
        '"',
        f'"{"," * 30_000}',
        f'"a,"b{"," * 30_000}"',
    ]
    lines = [
        line for bad_line in bad_lines for line in (bad_line, f"Sound,{CSV_FIELDS}")
    ]
    rows = (
        parse_lines(create_lines_df(spark, {"day.csv": lines}))
        .orderBy("line_id")
        .collect()
    )
    assert len(rows) == len(lines)
    assert {
        (row.city, row.temperature_2m_max, row.malformed) for row in rows[1::2]
    } == {("Sound", 30.5, False)}


def test_very_long_lines_keep_first_twelve_fields(spark):
    long_name = 'a "b",' * 8000
    lines = [
        f'"Elm, North",{CSV_FIELDS},' * 3000,
        f"{samples.csv_line([long_name])},{CSV_FIELDS}",
    ]
    parsed_df = parse_lines(create_lines_df(spark, {"day.csv": lines})).orderBy(
        "line_id"
    )
    actual = parsed_df.select(
        "city", "wind_direction_10m_dominant", "malformed"
    ).collect()
    assert actual == [("Elm, North", 180, True), (long_name, 180, False)]


def test_line_length_does_not_affect_parsed_values(spark):
    lines = [
        f'"Shut"tail,{CSV_FIELDS},{suffix}'
        for suffix in ("x", "x" * 30_000, "," * 30_000)
    ]
    rows = (
        parse_lines(create_lines_df(spark, {"day.csv": lines}))
        .select(*DAY_COLUMNS, "malformed")
        .collect()
    )
    assert rows == rows[:1] * 3 and (rows[0].temperature_2m_max, rows[0].malformed) == (
        30.5,
        True,
    )


def test_csv_import_preserves_valid_values_and_nulls_invalid_ones(spark, tmp_path):
    bad_line = "Oak,2026-1,20d,20,31,21,0,0,3,10,25,180"
    records = [
        ",".join(DAY_COLUMNS),
        '"Elm,\nNorth",2026-01-02,30.5,20,31,21,0,0,3.0,10,25,180.0',
        "  ",
        bad_line,
    ]
    (tmp_path / "old").mkdir()
    (tmp_path / "old" / "a.csv").write_text("\n".join(records))
    history = RawHistory(spark, f"{tmp_path}/history")
    history.import_csv(f"{tmp_path}/old")
    (tmp_path / "old" / "b.csv").write_text(
        f"{records[0]}\r\nAsh,{CSV_FIELDS}\r\nYew,{CSV_FIELDS}{',' * 30_000}\r\n"
    )
    history.import_csv(f"{tmp_path}/old")

    history_df = history.read_with_malformed().orderBy("arrival", "row_id")
    assert history_df.selectExpr(
        "city", "string(date)", DAY_COLUMNS[2], DAY_COLUMNS[-1], "malformed"
    ).collect() == [
        ("Elm,\nNorth", "2026-01-02", 30.5, 180, False),
        ("Oak", None, None, 180, True),
        ("Ash", "2026-01-02", 30.5, 180, False),
        ("Yew", "2026-01-02", 30.5, 180, True),
    ]
    quarantined_row = history.quarantine().orderBy("arrival").first()
    assert (Path(quarantined_row.file_name).name, quarantined_row.line) == (
        "a.csv",
        bad_line,
    )


def test_unquoted_nan_nulls_only_its_array_element(spark):
    response = {
        "response_id": 1,
        "city": "Ash",
        "http_status": 200,
        "body": f"{{{DAILY_JSON.replace('[1]', '[NaN]', 1)}}}",
    }
    parsed_df = parse_responses(
        samples.create_dataframe(spark, "api_responses", [response])
    )
    (row,) = explode_daily_rows(parsed_df).collect()
    assert (
        parsed_df.first().reason,
        row.temperature_2m_max,
        row.temperature_2m_min,
    ) == (None, None, 1.0)


def test_lines_of_landed_files_are_numbered_in_order(spark, tmp_path):
    (tmp_path / "b.csv").write_text("third\r\nfourth")
    (tmp_path / "a.csv").write_text("first\nsecond\n")
    lines_df = to_numbered_lines(spark.read.text(str(tmp_path))).drop("landed_at")
    expected = [
        (1, "a.csv", "first"),
        (2, "a.csv", "second"),
        (3, "b.csv", "third"),
        (4, "b.csv", "fourth"),
    ]
    assert sorted(lines_df.collect()) == expected


def test_failure_reasons_for_edge_case_response_bodies(spark):
    cases = {
        f'{{"daily": 3, {DAILY_JSON}}}': None,
        f'{{"daily": {{"time": 3, {JSON_ARRAY_FIELDS}}}}}': None,
        f'{{"flaw": "x", "seal": [1], {DAILY_JSON}}}': None,
        f'{{{DAILY_JSON}, "daily": 3}}': "no_daily",
        f'{{{DAILY_JSON}, "daily": null}}': "no_daily",
        json.dumps({"daily": f"{{{JSON_ARRAY_FIELDS}}}"}): "no_daily",
        "{}": "no_daily",
        f'{{{DAILY_JSON}, "daily": {{}}}}': "missing_list",
        f'{{"daily": {{{JSON_ARRAY_FIELDS}, "time": 3}}}}': "missing_list",
        f'{{"daily": {{{JSON_ARRAY_FIELDS}, "rain_sum": {{"a": [1]}}}}}}': "missing_list",
        f'{{"daily": {{{JSON_ARRAY_FIELDS}, "rain_sum": []}}}}': "short_list",
        f"{{{DAILY_JSON}}}" * 2: "bad_json",
        f"{{{DAILY_JSON}}},{{{DAILY_JSON}}}": "bad_json",
        f"{{{DAILY_JSON}}}}}": "bad_json",
        f"{{{DAILY_JSON},}}": "bad_json",
        f"{{{DAILY_JSON}": "bad_json",
        f"{{{DAILY_JSON}}}".replace('"', "'"): "bad_json",
        f'{{{DAILY_JSON}}}], "more": [1': "bad_json",
        '"text"': "bad_json",
    }
    reasons = (
        parse_response_bodies(spark, cases)
        .orderBy("response_id")
        .select("reason")
        .collect()
    )
    assert dict(zip(cases, (reason for (reason,) in reasons))) == cases


def test_duplicate_json_key_uses_last_array_and_invalid_elements_are_null(spark):
    cases = {
        "2.5": 2.5,
        '"2.5"': 2.5,
        "1e2": 100.0,
        "1e999": None,
        "[1]": None,
        '{"a": 1}': None,
        "true": None,
    }
    bodies = [
        f'{{"daily": {{{JSON_ARRAY_FIELDS}, "rain_sum": [{element}]}}}}'
        for element in cases
    ]
    rows = (
        explode_daily_rows(parse_response_bodies(spark, bodies))
        .orderBy("response_id")
        .collect()
    )
    assert [row.rain_sum for row in rows] == list(cases.values())


def test_day_file_is_overwritten_and_round_trips(spark, odd_dir, tmp_path):
    responses_df = read_input(spark, odd_dir, "api_responses")
    write_day_file(responses_df.where("response_id < 80"), str(tmp_path))
    expected_df = write_day_file(responses_df.where("response_id >= 80"), str(tmp_path))
    day_table = day_file(spark, str(tmp_path))
    assert_same_rows(day_table.read(), expected_df.select(*DAY_COLUMNS))
    assert not any(
        "rain_sum" in part.read_text()
        for part in Path(day_table.current_folders()[0]).glob("part-*")
    )
    failed_rows = Table(spark, f"{tmp_path}/failed_responses").read().collect()
    assert failed_rows and all(
        row.response_id >= 80 and row.city is not None and row.reason
        for row in failed_rows
    )


def test_failed_responses_are_quarantined_unmodified(spark, odd_dir, tmp_path):
    responses_df = read_input(spark, odd_dir, "api_responses")
    quarantined_df = quarantine_responses(responses_df, str(tmp_path)).select(
        *responses_df.columns
    )
    assert quarantined_df.count() and quarantined_df.exceptAll(responses_df).isEmpty()


def test_malformed_lines_are_quarantined_as_text(spark, tmp_path):
    parse_and_quarantine(
        create_lines_df(
            spark, {"day.csv": [f"Sound,{CSV_FIELDS}", "Short,2026-01-02", ""]}
        ),
        str(tmp_path),
    )
    assert Table(spark, f"{tmp_path}/malformed_lines").read().collect() == [
        (1, "day.csv", "Short,2026-01-02")
    ]


def test_validation_accepts_or_rejects_entire_files(spark, tmp_path):
    files = {
        "good.csv": [f"Sound,{CSV_FIELDS}"],
        "bad.csv": [f"Sound,{CSV_FIELDS}", "", f",{CSV_FIELDS}"],
    }
    validate_and_route_day_files(create_lines_df(spark, files), str(tmp_path))
    assert [
        row.file_name
        for row in Table(spark, f"{tmp_path}/accepted_rows").read().collect()
    ] == ["good.csv"]
    rejected_df = Table(spark, f"{tmp_path}/refused_lines").read().orderBy("line_id")
    assert [row.line for row in rejected_df.collect()] == files["bad.csv"]


@pytest.mark.parametrize("stopped_at", ["files", "rows"])
def test_each_file_is_appended_exactly_once(
    spark, tmp_path, stop_before_commit, stopped_at
):
    history = RawHistory(spark, str(tmp_path))
    initial_files = {"monday.csv": [f"Ash,{CSV_FIELDS}", ",,,,,,,,,,,"]}
    all_files = {"copy of monday.csv": initial_files["monday.csv"], **initial_files}
    history.append_day_files(create_lines_df(spark, initial_files))
    initial_mtimes = {
        part: part.stat().st_mtime_ns for part in tmp_path.glob("rows/**/part-*")
    }

    stop_before_commit(stopped_at)
    with pytest.raises(samples.Stopped):
        history.append_day_files(create_lines_df(spark, all_files))
    for _ in range(2):
        history.append_day_files(create_lines_df(spark, all_files))

    assert dict(history.read().groupBy("city").count().collect()) == {"Ash": 2, None: 2}
    assert all(
        part.stat().st_mtime_ns == mtime for part, mtime in initial_mtimes.items()
    )


def test_line_numbering_does_not_sample_or_shuffle_lines(spark, tmp_path):
    for name, numbers in {
        "a.csv": range(1, 50_001),
        "b.csv": range(50_001, 50_010),
    }.items():
        (tmp_path / name).write_text("".join(f"{number:0200}\n" for number in numbers))
    text_df = spark.read.text(str(tmp_path))
    with costs(spark) as metrics:
        assert (
            to_numbered_lines(text_df).where("line_id = bigint(line)").count() == 50_009
        )
    assert metrics.shuffled < 10_000 and metrics.collected < 100_000


def test_csv_import_shuffles_no_records_and_writes_less_than_it_reads(spark, tmp_path):
    rows = samples.generate_clean_observations([f"City {n}" for n in range(30)], 700)
    csv_path = tmp_path / "old.csv"
    records = [
        DAY_COLUMNS,
        *([row[name] for name in DAY_COLUMNS] for row in rows),
        ["Oak", "2026-1"],
    ]
    csv_path.write_text("\n".join(map(samples.csv_line, records)))
    history = RawHistory(spark, f"{tmp_path}/history")
    with samples.simulate_large_tables(), costs(spark) as metrics:
        history.import_csv(str(csv_path))
        assert dict(
            history.read_with_malformed().groupBy("malformed").count().collect()
        ) == {False: len(rows), True: 1}
    assert (
        metrics.shuffled < csv_path.stat().st_size / 20
        and metrics.written < csv_path.stat().st_size
    )
