"""City indexing and one-hot encoding.

Spark ML's indexer and encoder hold every label in one process and in the schema metadata. Here the encoding
is a lookup table applied with a join, so city cardinality is not limited. Indices match Spark ML's: ordered
by descending frequency, with one extra index and an all-zero vector for null and unseen cities.
"""

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, count, desc, expr, from_json, lit
from pyspark.sql.types import StructType

from skyledger.operators.ranking import with_global_row_number
from skyledger.operators.series import SlicedSeries
from skyledger.operators.skew import lookup_join


def _sparse_vector(size: int, indices_expr: str) -> Column:
    """Build a Spark ML sparse vector with 1 at the given indices. JSON is the only way to avoid a Python UDF."""
    struct_expr = f"struct(0 AS type, {size} AS size, {indices_expr} AS indices, array_repeat(1D, size({indices_expr})) AS values)"
    vector_json = expr(f"to_json(struct({struct_expr} AS vector))")
    return from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"]


def fit_city_encoding(df: DataFrame) -> DataFrame:
    """Return one row per city with its ``row_count``, ``city_index`` and one-hot ``city_vector``."""
    counts_df = (
        df.where("city IS NOT NULL").groupBy("city").agg(count("*").alias("row_count"))
    )
    ranked_df = with_global_row_number(counts_df, [desc("row_count"), "city"])
    return ranked_df.select(
        "city",
        "row_count",
        expr("double(position - 1) AS city_index"),
        _sparse_vector(ranked_df.count(), "array(position - 1)").alias("city_vector"),
    )


def with_city_code(
    df: DataFrame, encoding_df: DataFrame, series: SlicedSeries | None = None
) -> DataFrame:
    """Add ``city_index`` and ``city_vector``. Pass the ``series`` of lagged rows to join within its slices."""
    num_cities = encoding_df.count()
    lookup_df = encoding_df.drop("row_count")
    encoded_df = (
        series.join_per_key(df, lookup_df)
        if series
        else lookup_join(df, lookup_df, ["city"], ["row_id"], "left")
    )
    return encoded_df.withColumns(
        {
            "city_index": coalesce("city_index", lit(float(num_cities))),
            "city_vector": coalesce(
                "city_vector", _sparse_vector(num_cities, "cast(array() AS array<int>)")
            ),
        }
    )
