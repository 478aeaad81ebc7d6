"""Row numbering, ranking and deduplication without moving a whole table or a large group into one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
    zeroifnull,
)

from skyledger.operators.sieve import split_duplicate_candidates
from skyledger.operators.skew import estimate_task_count
from skyledger.session import materialize


def with_global_row_number(
    df: DataFrame, order: Sequence[Column | str], output_col: str = "position"
) -> DataFrame:
    """Add a global 1-based row number in the given order.

    Rows are range-partitioned, sorted and numbered within each partition; only per-partition statistics are
    collected, to compute offsets. The sort is materialised because its partition boundaries are non-deterministic.
    """
    id_cols = {"_part": spark_partition_id(), "_serial": monotonically_increasing_id()}
    sorted_df = materialize(df.orderBy(*order).withColumns(id_cols))
    partition_stats = sorted(
        sorted_df.groupBy("_part").agg(count("*"), F.min("_serial")).collect()
    )

    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    next_row_number = 1
    for partition_id, row_count, min_id in partition_stats:
        offsets[partition_id] = next_row_number - min_id
        next_row_number += row_count
    row_number = expr(
        f"_serial + array({', '.join(f'{offset}L' for offset in offsets)})[_part]"
    )
    return sorted_df.withColumn(output_col, row_number).drop(*id_cols)


def with_exclusive_prefix_sum(
    df: DataFrame,
    value_col: str,
    keys: Sequence[str],
    buckets: Sequence[str],
    order: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add the sum of ``value_col`` over the preceding rows of each group, ordered by ``buckets`` and then ``order``.

    No task processes a whole group: running sums are computed per bucket, then offset by the preceding buckets'
    totals. The ``buckets`` columns must therefore split a group into a bounded number of evenly sized buckets.
    Key and bucket columns must not be null, and ``df`` is read twice.
    """
    bucket_keys = [*keys, *buckets]
    preceding_buckets = (
        Window.partitionBy(*keys)
        .orderBy(*buckets)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_rows = (
        Window.partitionBy(*bucket_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals = df.groupBy(*bucket_keys).agg(F.sum(value_col).alias(value_col))
    offsets = totals.select(
        *bucket_keys,
        zeroifnull(F.sum(value_col).over(preceding_buckets)).alias("_start"),
    )
    local_sums = df.withColumn(
        output_col, zeroifnull(F.sum(value_col).over(preceding_rows))
    )
    return (
        local_sums.join(offsets, bucket_keys)
        .withColumn(output_col, col(output_col) + col("_start"))
        .drop("_start")
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    output_col: str = "position",
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1.

    Spark also applies the group limit map-side, so a large group is never shuffled in full.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(output_col, row_number).where(f"{output_col} <= {n}")


def last_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    summed: Sequence[str] = (),
    rereadable: bool = False,
) -> DataFrame:
    """Deduplicate to the last row of each group, replacing the ``summed`` columns with their group totals.

    Rows that tie on ``order`` must be exact duplicates. This is an aggregation, so large groups are reduced
    map-side first. If the input is large and ``rereadable`` (such as a scan), it is pre-filtered for duplicate
    candidates so that rows with a unique key can skip the shuffle.
    """
    if rereadable and (num_tasks := estimate_task_count(df)) > 1:
        candidates, unique_rows = split_duplicate_candidates(df, keys, num_tasks)
        return last_per_group(candidates, keys, order, summed).union(unique_rows)
    sort_key = order[0] if len(order) == 1 else f"struct({', '.join(order)})"
    agg_exprs = [
        expr(
            f"sum({name}) AS {name}"
            if name in summed
            else f"max_by({name}, {sort_key}) AS {name}"
        )
        for name in df.columns
        if name not in keys
    ]
    return df.groupBy(*keys).agg(*agg_exprs).select(*df.columns)
