"""Build weather API requests and parse the raw responses.

A response is a JSON object whose ``daily`` field holds parallel arrays: ``time`` and one array per measure.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    format_string,
    from_json,
    lit,
    regexp_replace,
    url_encode,
    when,
    xxhash64,
)

from skyledger.functions.text import PARSERS
from skyledger.schema import DAY_COLUMNS, DAY_TYPES, MEASURES, WEATHER_CODE

# Maps each column to its source array. The API uses different names for two of them.
LIST_NAMES = {
    "date": "time",
    **{name: name for name in MEASURES},
    WEATHER_CODE: "weathercode",
}

# The time zone sent to the API to define day boundaries.
SERVICE_TIME_ZONE = "Asia/Kolkata"

# Some JSON writers emit unquoted NaN or Infinity. Allow them so that only that element becomes null
# and the rest of the response still parses.
_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "true",
    "columnNameOfCorruptRecord": "flaw",
}


def with_query_string(
    requests_df: DataFrame, time_zone: str = SERVICE_TIME_ZONE
) -> DataFrame:
    """Add each request's URL query string, built from ``lat``, ``lon``, ``start_date`` and ``end_date``."""
    query = format_string(
        "latitude=%.4f&longitude=%.4f&daily=%s&timezone=%s&start_date=%s&end_date=%s",
        "lat",
        "lon",
        lit(",".join(LIST_NAMES[name] for name in MEASURES)),
        url_encode(lit(time_zone)),
        col("start_date").cast("string"),
        col("end_date").cast("string"),
    )
    return requests_df.withColumn("query_string", query)


def _daily_type(list_type: str) -> str:
    return (
        "struct<"
        + ", ".join(f"{name}: {list_type}" for name in LIST_NAMES.values())
        + ">"
    )


def _parse_body(body: Column, daily_type: str) -> Column:
    """Parse the body as the first of two ``values``; the second is a hash sentinel the body cannot contain.

    ``from_json`` ignores trailing content after a complete value. The sentinel (``seal``) is parsed at the
    expected position only if the body has no trailing content.
    """
    envelope = format_string('{"values":[%s,{"seal":%d}]}', body, xxhash64("body"))
    schema = f"values array<struct<daily: {daily_type}, seal: string>>, flaw string"
    return from_json(envelope, schema, _JSON_OPTIONS)


def parse_responses(responses_df: DataFrame) -> DataFrame:
    """Add ``daily`` (string arrays), the failure ``reason`` (null on success) and ``rows_delivered``.

    Valid bodies are parsed once and then set to null. The typed parse cannot distinguish malformed JSON from a
    type mismatch, so the few bodies it flags as corrupt are re-parsed as strings to classify the error.
    """
    array_names = LIST_NAMES.values()
    has_missing_array = " OR ".join(
        f"daily.{name} IS NULL OR NOT coalesce(startswith(_lists.{name}, '['), true)"
        for name in array_names
    )
    min_array_size = (
        "least(" + ", ".join(f"size(daily.{name})" for name in array_names) + ")"
    )
    failure_reason = f"""CASE
        WHEN http_status IS NULL THEN 'no_answer'
        WHEN http_status >= 400 THEN 'http_error'
        WHEN NOT get(_typed.values, 1).seal <=> string(xxhash64(body)) OR get(_typed.values, 0) IS NULL
            OR _outline.flaw IS NOT NULL THEN 'bad_json'
        WHEN daily IS NULL OR NOT startswith(get(_outline.values, 0).daily, '{{') THEN 'no_daily'
        WHEN {has_missing_array} THEN 'missing_list'
        WHEN {min_array_size} < size(daily.time) THEN 'short_list'
    END"""
    typed_parse = when(
        expr("http_status < 400"),
        _parse_body(col("body"), _daily_type("array<string>")),
    )
    # Insert a space so that a string starting with a bracket is not mistaken for an array or object.
    fallback_parse = _parse_body(regexp_replace("body", r'"(?=[\[{])', '" '), "string")
    return (
        # Filters cannot be pushed below a generator, so downstream filters do not re-parse the body.
        responses_df.withColumn("_typed", explode(array(typed_parse)))
        .withColumn("_outline", when(expr("_typed.flaw IS NOT NULL"), fallback_parse))
        .withColumns(
            {
                "_lists": from_json(
                    expr("get(_outline.values, 0).daily"), _daily_type("string")
                ),
                "daily": expr("get(_typed.values, 0).daily"),
            }
        )
        .withColumn("reason", explode(array(expr(failure_reason))))
        .withColumn(
            "rows_delivered",
            expr(f"if(reason IS NULL OR reason = 'short_list', {min_array_size}, 0)"),
        )
        .withColumn("body", expr("nvl2(reason, body, NULL)"))
        .drop("_typed", "_outline", "_lists")
    )


def explode_daily_rows(parsed_df: DataFrame) -> DataFrame:
    """Return one row per response and array ``position``, up to the shortest array. Unparseable values are null."""
    array_columns = ", ".join(f"daily.{name}" for name in LIST_NAMES.values())
    daily_df = parsed_df.where("rows_delivered > 0").selectExpr(
        "response_id",
        "city",
        f"posexplode(slice(arrays_zip({array_columns}), 1, rows_delivered)) AS (position, day)",
    )
    typed_columns = {
        column: PARSERS[DAY_TYPES[column]](f"day.{name}")
        for column, name in LIST_NAMES.items()
    }
    return daily_df.withColumns(typed_columns).select(
        "response_id", "position", *DAY_COLUMNS
    )


def failed_responses(parsed_df: DataFrame) -> DataFrame:
    """Return failed or truncated responses with their full body and failure reason."""
    return parsed_df.where("reason IS NOT NULL").drop("daily")
