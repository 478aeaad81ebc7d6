"""Shared DataFrame helpers for corpus operators: batched text processing, intermediate tables and result joins."""

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat,
    explode,
    lit,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger import session
from skyledger.llm.shipping import ship_library
from skyledger.llm.words import iter_chunk_slices
from skyledger.operators.ranking import with_exclusive_prefix_sum

# Takes a chunk of the text column and any additional input columns, and returns one array per result column.
TextBatchFn = Callable[..., Sequence]

# Writes a DataFrame to shared storage and reads it back.
MaterialiseFn = Callable[[DataFrame], DataFrame]

# Join key that identifies documents even if ``doc_id`` is null or duplicated. Equal keys get the same results.
ROW_KEY = ["id_key", "text_key"]

# Number of hash buckets per group when computing a cumulative sum.
_SHUFFLE_BUCKETS = 4096

# Upstream shuffle files are not needed once a table is written, so remove them without waiting for garbage collection.
_WRITE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def row_key_columns() -> dict[str, Column]:
    return dict(zip(ROW_KEY, [xxhash64("doc_id"), xxhash64("text")]))


def select_with_row_key(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select each document's ``ROW_KEY`` and the given columns."""
    return docs.select(
        *(value.alias(name) for name, value in row_key_columns().items()), *columns
    )


def null_safe_key(col_name: str) -> Column:
    """Encode a string column as a null-safe join key, keeping null distinct from the empty string."""
    return coalesce(concat(lit("="), col(col_name)), lit(""))


def generate_temp_name() -> str:
    return f"_{uuid.uuid4().hex}"


def _flatten_struct(df: DataFrame, struct_col: str) -> DataFrame:
    return (
        df.drop(*df.schema[struct_col].dataType.names)
        .select("*", f"{struct_col}.*")
        .drop(struct_col)
    )


def with_struct_fields(docs: DataFrame, struct_expr: Column) -> DataFrame:
    """Add the fields of an expensive struct expression as top-level columns.

    The struct is wrapped in a generator (explode) so Spark does not recompute it for each downstream filter on a field.
    """
    temp_col = generate_temp_name()
    return _flatten_struct(
        docs.select("*", explode(array(struct_expr)).alias(temp_col)), temp_col
    )


def left_join_lookup(
    docs: DataFrame, lookup_df: DataFrame, join_keys: Mapping[str, Column] | None = None
) -> DataFrame:
    """Left join the non-key columns of ``lookup_df``, which must be unique per key. Unmatched rows get nulls."""
    join_keys = join_keys or row_key_columns()
    temp_col = generate_temp_name()
    temp_keys = {f"{temp_col}_{column}": value for column, value in join_keys.items()}
    right_df = lookup_df.select(
        *join_keys, struct(*lookup_df.drop(*join_keys).columns)
    ).toDF(*temp_keys, temp_col)
    return _flatten_struct(
        docs.withColumns(temp_keys)
        .join(right_df, list(temp_keys), "left")
        .drop(*temp_keys),
        temp_col,
    )


def map_batches(
    df: DataFrame, batch_fn: Callable, schema: StructType | str
) -> DataFrame:
    """Ship this library to the executors and apply ``batch_fn`` with ``mapInArrow``."""
    ship_library(df.sparkSession)
    return df.mapInArrow(batch_fn, schema)


def _process_chunks(
    batch_fn: TextBatchFn, columns: Sequence[pa.Array], schema: pa.Schema
) -> Iterator[tuple[slice, pa.RecordBatch]]:
    for chunk in iter_chunk_slices(columns[0]):
        yield chunk, pa.RecordBatch.from_arrays(
            list(batch_fn(*(column[chunk] for column in columns))), schema=schema
        )


def make_text_udf(batch_fn: TextBatchFn, result_ddl: str) -> Callable[..., Column]:
    """Create an Arrow UDF returning a struct with schema ``result_ddl``. Its first argument is the text column."""
    ship_library(SparkSession.active())
    schema = StructType.fromDDL(result_ddl)
    arrow_schema = to_arrow_schema(schema)

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                batch.to_struct_array()
                for _, batch in _process_chunks(batch_fn, columns, arrow_schema)
            ]
        )

    return arrow_udf(apply, schema)


def map_texts(
    df: DataFrame,
    batch_fn: TextBatchFn,
    result_ddl: str,
    input_cols: Sequence[str] = ("text",),
) -> DataFrame:
    """Replace ``input_cols`` with the output of ``batch_fn``, whose schema is ``result_ddl``.

    Each chunk is yielded as soon as it is processed, so the output can be much larger than the input.
    """
    schema = StructType.fromDDL(result_ddl)
    arrow_schema = to_arrow_schema(schema)
    output_schema = StructType([*df.drop(*input_cols).schema, *schema])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passthrough = batch.drop_columns(list(input_cols))
            for chunk, result in _process_chunks(
                batch_fn, [batch[name] for name in input_cols], arrow_schema
            ):
                yield pa.RecordBatch.from_arrays(
                    [*passthrough[chunk].columns, *result.columns],
                    names=output_schema.names,
                )

    return map_batches(df, apply, output_schema)


@contextmanager
def _use_write_conf(spark: SparkSession) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in _WRITE_CONF}
    try:
        for name, value in _WRITE_CONF.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


@contextmanager
def workspace() -> Iterator[MaterialiseFn]:
    """Yield a function that materialises DataFrames in shared storage so they survive executor loss.

    The intermediate tables are cleaned up when the context exits.
    """
    with ExitStack() as stack:

        def materialise(df: DataFrame) -> DataFrame:
            with _use_write_conf(df.sparkSession):
                return stack.enter_context(session.staged(df))

        yield materialise


def persist_result(df: DataFrame) -> DataFrame:
    """Write a result to shared storage so it outlives the ``workspace`` that produced it."""
    with _use_write_conf(df.sparkSession):
        return session.materialize_to_parquet(df)


def with_cumulative_weight(
    df: DataFrame,
    weight_col: str,
    group_cols: Sequence[str],
    id_cols: Sequence[str],
    priority_cols: Sequence[str] = (),
) -> DataFrame:
    """Add ``ahead``, the exclusive prefix sum of ``weight_col`` within each group.

    Rows are ordered by ``priority_cols``, then pseudo-randomly by a hash of ``group_cols`` and ``id_cols``, so the
    order is deterministic across runs. ``priority_cols`` should have low cardinality.
    """
    row_hash = xxhash64(*group_cols, *id_cols)
    bucketed_df = df.withColumn("lot", pmod(row_hash, lit(_SHUFFLE_BUCKETS)))
    return with_exclusive_prefix_sum(
        bucketed_df,
        weight_col,
        group_cols,
        [*priority_cols, "lot"],
        [row_hash, *id_cols],
        "ahead",
    ).drop("lot")
