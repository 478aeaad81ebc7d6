"""Hot key detection and salted joins for skewed data.

A table is logically divided into equally sized slices, several per shuffle partition. A key is hot if its rows
exceed one slice. The slice count is capped at ``MAX_SLICES``, which bounds both the sample used to detect hot
keys and the broadcast list of those keys, regardless of table size.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, ceil, col, count, expr, xxhash64
from pyspark.sql.types import AtomicType, StringType

from skyledger.session import get_shuffle_partitions

MIN_SLICE_ROWS = 5_000
MIN_SLICES = 5
MAX_SLICES = 65_536
SLICES_PER_PARTITION = 16
SAMPLES_PER_SLICE = 64

MAX_BROADCAST_BYTES = 32 << 20

# Spark sizes tasks by compressed bytes, but readings are ten times larger in memory, so some steps size by row count.
ROWS_PER_TASK = 1_000_000


def estimate_task_count(rows: DataFrame) -> int:
    """Return 1 if the rows fit in one task; otherwise one task per ``ROWS_PER_TASK`` rows, and at least one per core."""
    num_tasks = math.ceil(rows.count() / ROWS_PER_TASK)
    return (
        max(num_tasks, rows.sparkSession.sparkContext.defaultParallelism)
        if num_tasks > 1
        else 1
    )


def sample_for_slicing(rows: DataFrame) -> DataFrame | None:
    """Sample about ``SAMPLES_PER_SLICE`` rows per slice, or return None if all rows fit in one task."""
    num_slices = min(
        MAX_SLICES, SLICES_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
    )
    row_count = rows.count()
    slice_size = max(MIN_SLICE_ROWS, math.ceil(row_count / num_slices))
    return (
        rows.sample(SAMPLES_PER_SLICE / slice_size, seed=0)
        if row_count > MIN_SLICES * slice_size
        else None
    )


def find_hot_keys(keys: DataFrame) -> DataFrame | None:
    """Return the ``_key_hash`` and salt count (``_salts``) of each hot key, or None if there are no hot keys."""
    sample = sample_for_slicing(keys)
    if sample is None:
        return None
    salt_counts = sample.groupBy(xxhash64(*keys.columns).alias("_key_hash")).agg(
        ceil(count("*") / SAMPLES_PER_SLICE).alias("_salts")
    )
    # Collect to the driver: a retried task may sample different rows, and both sides of the join must agree.
    hot_keys = salt_counts.where("_salts > 1").toArrow()
    return (
        broadcast(keys.sparkSession.createDataFrame(hot_keys))
        if hot_keys.num_rows
        else None
    )


class HotKeys:
    """The hot values of ``keys`` in ``rows``, detected once and reused across joins with the same skew."""

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        self._keys = list(keys)
        self._hot = find_hot_keys(rows.select(*keys))

    def _with_salt(self, side: DataFrame, salt_expr: str) -> DataFrame:
        joined = side.join(self._hot, xxhash64(*self._keys) == col("_key_hash"), "left")
        return joined.withColumn("_salt", expr(salt_expr)).drop(*self._hot.columns)

    def join(
        self,
        rows: DataFrame,
        facts: DataFrame,
        spread_by: Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        """Join ``rows`` to ``facts``, salting the detected hot keys. See ``salted_join``."""
        if self._hot is None:
            return rows.join(facts, self._keys, how)
        salted = self._with_salt(
            rows, f"pmod(xxhash64({', '.join(spread_by)}), coalesce(_salts, 1))"
        )
        replicated = self._with_salt(
            facts, "explode(sequence(0, coalesce(_salts, 1) - 1))"
        )
        # The sort-merge hint stops Spark from broadcasting ``rows``, which would reintroduce the skew.
        return salted.join(replicated.hint("merge"), [*self._keys, "_salt"], how).drop(
            "_salt"
        )


def salted_join(
    rows: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``rows``, which may be skewed on any key (including null), to ``facts``, which has few rows per key.

    Hot-key rows are salted by hashing the ``spread_by`` columns, which identify them. Only the ``facts`` rows of
    hot keys are replicated, once per salt. ``how`` must be an inner or left join type.
    """
    return HotKeys(rows, keys).join(rows, facts, spread_by, how)


def _estimate_size_bytes(rows: DataFrame) -> int:
    """Estimate the in-memory size: 8 bytes per row and per field, plus the length of strings and nested values."""
    size_exprs = [f"{8 * (len(rows.columns) + 1)}L"]
    for field in rows.schema:
        if isinstance(field.dataType, StringType):
            size_exprs.append(f"coalesce(octet_length({field.name}), 0)")
        elif not isinstance(field.dataType, AtomicType):
            size_exprs.append(f"octet_length(to_json(struct({field.name})))")
    return rows.selectExpr(f"coalesce(sum({' + '.join(size_exprs)}), 0)").first()[0]


def fits_broadcast(rows: DataFrame) -> bool:
    return _estimate_size_bytes(rows) <= MAX_BROADCAST_BYTES


def lookup_join(
    rows: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Broadcast-join ``facts`` if it is small enough, to avoid shuffling ``rows``; otherwise use ``salted_join``.

    Suitable for joining the full history to a batch. ``facts`` is read twice, once to estimate its size.
    """
    if fits_broadcast(facts):
        return rows.join(broadcast(facts), list(keys), how)
    return salted_join(rows, facts, keys, spread_by, how)
