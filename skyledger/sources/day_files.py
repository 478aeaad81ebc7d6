"""Parse headerless CSV day files, mapping city, date and the ten measures by position.

Files are read as lines (``line_id``, ``file_name``, ``line``) and each line is parsed independently, so a
malformed line cannot corrupt adjacent records or change a column's type.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    from_csv,
    monotonically_increasing_id,
    struct,
    to_csv,
    xxhash64,
)

from skyledger.functions.text import (
    DECIMAL_PATTERN,
    PARSERS,
    SHORT_INTEGER_PATTERN,
    read_date,
)
from skyledger.schema import DAY_COLUMNS, DAY_TYPES, to_ddl
from skyledger.session import materialize, create_small_dataframe
from skyledger.sources.tables import CSV_DIALECT

_HEADER_PATTERN = r'^("?)city\1,("?)date\2(,|\z)'
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+")?+[^,]*+(?:,|\z)'
_TYPED_COLUMNS = {name: dtype for name, dtype in DAY_TYPES.items() if dtype != "string"}
_STRING_SCHEMA = to_ddl(dict.fromkeys([*DAY_COLUMNS, "ragged"], "string"))
_CSV_PARSE_OPTIONS = {**CSV_DIALECT, "columnNameOfCorruptRecord": "ragged"}

# Spark's CSV reader requires a maxColumns limit and fails the job if a record exceeds it.
_MAX_FIELDS = 1 << 22


def with_file_order_id(
    scan_df: DataFrame,
    id_col: str,
    materialize_fn: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Add a 1-based sequential ID to a file scan, ordered by file path and position within the file.

    Each file split is read in order, so the rows need no sort: only per-split counts are collected to compute ID
    offsets. ``materialize_fn`` stores the rows first because a second scan may produce different splits.
    """
    split_cols = {
        "_path": col("_metadata.file_path"),
        "_start": col("_metadata.file_block_start"),
    }
    df = materialize_fn(
        scan_df.withColumns(
            {**split_cols, "_serial": monotonically_increasing_id()}
        ).drop("_metadata")
    )
    split_stats = sorted(
        df.groupBy(*split_cols).agg(count("*"), F.min("_serial")).collect()
    )

    offsets, next_id = [], 1
    for path, start, row_count, min_serial in split_stats:
        offsets.append((path, start, next_id - min_serial))
        next_id += row_count
    offsets_df = broadcast(
        create_small_dataframe(
            scan_df.sparkSession, offsets, "_path string, _start bigint, _shift bigint"
        )
    )
    return (
        df.join(offsets_df, list(split_cols))
        .withColumn(id_col, expr("_serial + _shift"))
        .drop(*offsets_df.columns, "_serial")
    )


def to_numbered_lines(text_df: DataFrame) -> DataFrame:
    """Return the lines of a text file scan, numbered by file path and position within the file."""
    lines_df = text_df.selectExpr(
        "_metadata.file_name",
        "_metadata.file_modification_time AS landed_at",
        "value AS line",
        "_metadata",
    )
    return with_file_order_id(lines_df, "line_id").select(
        "line_id", "file_name", "landed_at", "line"
    )


def split_lines(lines_df: DataFrame) -> DataFrame:
    """Drop blank and header lines, and parse the rest into a ``fields`` struct of twelve strings.

    ``fields.ragged`` is non-null when a line does not have exactly twelve fields. Lines are truncated after the
    twelfth field so that input with missing line terminators cannot exceed the parser's limits.
    """
    truncated_line = expr(
        f"regexp_extract(line, r'^(?:{_FIELD_PATTERN}){{1,{len(DAY_COLUMNS)}}}', 0)"
    )
    fields = from_csv(truncated_line, _STRING_SCHEMA, _CSV_PARSE_OPTIONS)
    records_df = lines_df.where(
        f"trim(line) != '' AND line NOT RLIKE r'{_HEADER_PATTERN}'"
    )
    # explode() blocks predicate pushdown, so downstream filters do not re-parse the line for each field.
    return records_df.withColumn("fields", explode(array(fields)))


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each data line, adding the twelve typed columns and a ``malformed`` flag.

    The city is preserved as is. Other fields are trimmed and cast, becoming null on failure. A line is
    malformed if it has the wrong number of fields or a non-empty field fails to parse.
    """
    return _typed(split_lines(lines_df))


def _typed(records_df: DataFrame) -> DataFrame:
    typed_cols = {
        name: PARSERS[dtype](f"trim(fields.{name})")
        for name, dtype in _TYPED_COLUMNS.items()
    }
    parse_failures = [
        f"({name} IS NULL AND coalesce(trim(fields.{name}), '') != '')"
        for name in _TYPED_COLUMNS
    ]
    return (
        records_df.withColumns({"city": col("fields.city"), **typed_cols})
        .withColumn(
            "malformed",
            expr(" OR ".join(["fields.ragged IS NOT NULL", *parse_failures])),
        )
        .drop("fields")
    )


def nullify_valid_lines(records_df: DataFrame) -> DataFrame:
    """Set ``line`` to null unless the record is ``malformed``, since it duplicates the typed columns."""
    return records_df.withColumn("line", expr("if(malformed, line, NULL)"))


def read_history_csv(
    spark: SparkSession,
    path: str,
    materialize_fn: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Read CSV files with headers into the ``parse_lines`` format, allowing line breaks in quoted fields.

    Multiline parsing limits each file to one task. ``file_name`` holds the full path. Because ``materialize_fn``
    stores the parsed records, only malformed ones retain ``line``; every record has a ``line_hash`` of its text.
    """
    reader = spark.read.schema(_STRING_SCHEMA).options(
        **_CSV_PARSE_OPTIONS, multiLine=True, maxColumns=_MAX_FIELDS
    )
    records_df = reader.csv(path).select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_modification_time").alias("landed_at"),
        explode(array(struct(*DAY_COLUMNS, "ragged"))).alias("fields"),
        "_metadata",
    )
    is_skipped = r"(fields.city = 'city' AND fields.date = 'date' OR fields.ragged RLIKE r'^[ \r\n]*\z') IS TRUE"
    line_text = coalesce(
        "fields.ragged", to_csv(col("fields").dropFields("ragged"), CSV_DIALECT)
    )
    typed_df = _typed(
        records_df.withColumns({"line": line_text, "_skipped": expr(is_skipped)})
    )
    hashed_df = nullify_valid_lines(typed_df.withColumn("line_hash", xxhash64("line")))
    return (
        with_file_order_id(hashed_df, "line_id", materialize_fn)
        .where("NOT _skipped")
        .drop("_skipped")
    )


def infer_types(lines_df: DataFrame) -> DataFrame:
    """Infer the narrowest type for each file and column, and flag drift from the declared schema."""
    stack_args = ", ".join(
        f"{position}, '{name}', '{dtype}', nullif(trim(fields.{name}), '')"
        for position, (name, dtype) in enumerate(DAY_TYPES.items(), start=1)
    )
    values_df = split_lines(lines_df).selectExpr(
        "file_name",
        f"stack({len(DAY_TYPES)}, {stack_args}) AS (position, column_name, declared, text)",
    )
    type_stats_df = values_df.groupBy(
        "file_name", "position", "column_name", "declared"
    ).agg(
        count("text").alias("value_count"),
        expr(f"every(text RLIKE r'{SHORT_INTEGER_PATTERN}') AS ints"),
        expr(f"every(text RLIKE r'{DECIMAL_PATTERN}' OR text = 'NaN') AS doubles"),
        count(read_date("text")).alias("date_count"),
    )
    type_expr = """CASE WHEN value_count = 0 THEN 'empty' WHEN ints THEN 'int' WHEN doubles THEN 'double'
                       WHEN date_count = value_count THEN 'date' ELSE 'string' END"""
    is_compatible = """inferred_type IN ('empty', declared) OR declared = 'string'
                  OR (inferred_type = 'int' AND declared = 'double')"""
    return type_stats_df.withColumn("inferred_type", expr(type_expr)).selectExpr(
        "file_name",
        "position",
        "column_name",
        "value_count",
        "inferred_type",
        f"NOT ({is_compatible}) AS drifted",
    )
