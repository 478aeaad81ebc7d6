"""Helpers for comparing Spark results with DuckDB reference queries."""

import importlib
from bisect import bisect_left, bisect_right
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from skyledger.queries.catalogue import QUERIES
from skyledger.schema import INPUT_TYPES


def load_reference_sql(query_name: str) -> str | None:
    """Return a query's reference SQL, or None if the query has no exact expected result."""
    return getattr(
        importlib.import_module(f"{QUERIES[query_name].__module__}_sql"),
        query_name.upper(),
        None,
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in INPUT_TYPES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def _normalize_type(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list of {_normalize_type(data_type.value_type)}"
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def _sort_for_comparison(table: pa.Table) -> pa.Table:
    """Sort by the scalar columns, with floating-point columns last so that rounding errors do not change the order."""
    scalar_fields = [
        field for field in table.schema if not pa.types.is_list(field.type)
    ]
    scalar_fields.sort(key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in scalar_fields])


def _find_mismatched_indices(actual: pa.Array, expected: pa.Array) -> np.ndarray:
    null_mismatches = np.flatnonzero(pc.not_equal(actual.is_null(), expected.is_null()))
    if null_mismatches.size:
        return null_mismatches
    if pa.types.is_list(actual.type):
        length_mismatches = _find_mismatched_indices(
            actual.value_lengths(), expected.value_lengths()
        )
        if length_mismatches.size:
            return length_mismatches
        return np.asarray(actual.value_parent_indices())[
            _find_mismatched_indices(actual.flatten(), expected.flatten())
        ]
    if pa.types.is_floating(actual.type):
        return np.flatnonzero(
            ~np.isclose(
                np.asarray(actual), np.asarray(expected), 1e-9, 1e-9, equal_nan=True
            )
        )
    return np.flatnonzero(
        pc.not_equal(actual, expected.cast(actual.type)).fill_null(False)
    )


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order and allowing a small floating-point tolerance."""
    schemas = [
        [(field.name, _normalize_type(field.type)) for field in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"got {schemas[0]}, expected {schemas[1]}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"got {actual.num_rows} rows, expected {expected.num_rows}"
    actual, expected = _sort_for_comparison(actual), _sort_for_comparison(expected)
    for name in actual.column_names:
        mismatches = _find_mismatched_indices(
            actual[name].combine_chunks(), expected[name].combine_chunks()
        )
        assert not mismatches.size, (
            f"{name} differs in {mismatches.size} rows: "
            f"got {actual.take(mismatches[:1]).to_pylist()}, expected {expected.take(mismatches[:1]).to_pylist()}"
        )


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    assert_same_table(actual.toArrow(), expected.toArrow())


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan: the initial plan before execution, plus the final adaptive (AQE) plan after it."""
    return df._jdf.queryExecution().executedPlan().toString()


def is_approx_quantile(
    sorted_values: list[float], value: float, quantile: float
) -> bool:
    """Return whether the value is in the list, with a rank error of at most 1% of the list length plus one."""
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    tolerance = 0.01 * len(sorted_values) + 1
    return (
        min_rank <= max_rank
        and min_rank - tolerance
        <= quantile * len(sorted_values)
        <= max_rank + tolerance
    )
