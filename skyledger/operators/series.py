"""Ordered window functions over raw rows with arbitrarily skewed keys.

A window partitioned by city sends all rows of a frequently polled city to one task. ``SlicedSeries``
range-partitions such a hot key into evenly sized slices and evaluates the window per slice. Slice boundaries
come from a sample, but do not affect the results.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    collect_list,
    expr,
    greatest,
    isnotnull,
    lit,
    sort_array,
    struct,
    when,
)

from skyledger.operators import skew

SLICE_COLUMN = "_slice"

# Maximum number of preceding rows that ``look_back`` expressions may reference.
LOOKBACK_ROWS = 2


class SlicedSeries:
    """Splits ``rows`` into slices per ``keys``, sorted by ``order``; keys and order must uniquely identify a row.

    Methods expect the same rows, optionally with other columns, but excluding rows with a null key or order.
    The broadcast is bounded regardless of table size: one boundary per slice, and none for single-slice keys.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], order: Sequence[str]):
        self.keys = list(keys)
        self.order = list(order)
        self.window = Window.partitionBy(*keys, SLICE_COLUMN).orderBy(*order)
        self._marks: DataFrame | None = None
        self._most_marks = 0

        sample = skew.sample_for_slicing(rows.select(*keys, *order))
        if sample is not None:
            # Collect to the driver: a retried task may sample different rows, and all tasks need the same boundaries.
            markers = self._pick_marks(sample.dropna()).toArrow()
            if markers.num_rows:
                self._marks = broadcast(rows.sparkSession.createDataFrame(markers))
                self._most_marks = max(map(len, markers["_marks"]))

    def _pick_marks(self, sample: DataFrame) -> DataFrame:
        """Return a sorted array of markers per hot key, alternating between overlap start and slice boundary.

        Markers are actual rows, and an overlap starts ``LOOKBACK_ROWS`` sampled rows before its boundary, so it
        contains at least that many rows.
        """
        samples_per_slice = skew.SAMPLES_PER_SLICE
        row_number = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(*self.order)
        )
        return (
            sample.withColumn("_place", row_number)
            .where(
                f"_place % {samples_per_slice} IN ({samples_per_slice - LOOKBACK_ROWS}, 0)"
            )
            .groupBy(*self.keys)
            .agg(sort_array(collect_list(struct(*self.order))).alias("_marks"))
        )

    @property
    def is_cut(self) -> bool:
        return self._marks is not None

    def of_cut_keys(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key spans multiple slices. Requires ``is_cut`` to be true."""
        return rows.join(self._marks, self.keys, "left_semi")

    def _locate(self, rows: DataFrame) -> DataFrame:
        """Add ``_passed``, the number of the key's markers at or before each row, using binary search.

        The row's slice index is ``_passed // 2``; an odd value means the row is in an overlap.
        """
        located = rows.join(self._marks, self.keys, "left").withColumns(
            {"_here": when(isnotnull("_marks"), struct(*self.order)), "_passed": lit(0)}
        )
        for bit in reversed(range(self._most_marks.bit_length())):
            step = 1 << bit
            search_expr = (
                f"_passed + if(get(_marks, _passed + {step - 1}) <= _here, {step}, 0)"
            )
            located = located.withColumn("_passed", expr(search_expr))
        return located.select(*rows.columns, "_passed")

    def _sliced(self, rows: DataFrame) -> DataFrame:
        if not self.is_cut:
            return rows.withColumn(SLICE_COLUMN, lit(0))
        return (
            self._locate(rows)
            .withColumn(SLICE_COLUMN, expr("shiftright(_passed, 1)"))
            .drop("_passed")
        )

    def look_back(
        self, rows: DataFrame, build_columns: Callable[[WindowSpec], dict[str, Column]]
    ) -> DataFrame:
        """Add ``SLICE_COLUMN`` and window columns over at most ``LOOKBACK_ROWS`` preceding rows, in one shuffle.

        Overlap rows are replicated to the next slice as lookback context, and the copies are dropped afterwards.
        """
        if not self.is_cut:
            return self._sliced(rows).withColumns(build_columns(self.window))
        slice_offsets = expr("explode(if(_passed % 2 = 1, array(0, 1), array(0)))")
        return (
            self._locate(rows)
            .withColumn("_ahead", slice_offsets)
            .withColumn(SLICE_COLUMN, expr("shiftright(_passed, 1) + _ahead"))
            .withColumns(build_columns(self.window))
            .where("_ahead = 0")
            .drop("_passed", "_ahead")
        )

    def join_per_key(self, sliced: DataFrame, lookup: DataFrame) -> DataFrame:
        """Left-join ``lookup`` (one row per key) to the result of ``look_back``, using the slice index as the salt.

        ``sliced`` is already partitioned by key and slice, so only ``lookup`` is shuffled.
        """
        if not self.is_cut:
            return sliced.join(lookup, self.keys, "left")
        slice_ids = expr(
            "explode(sequence(0, shiftright(coalesce(array_size(_marks), 0), 1)))"
        )
        salted = (
            lookup.join(self._marks, self.keys, "left")
            .withColumn(SLICE_COLUMN, slice_ids)
            .drop("_marks")
        )
        return sliced.join(salted, [*self.keys, SLICE_COLUMN], "left")

    def with_earlier_max(
        self, rows: DataFrame, value_col: str, output_col: str
    ) -> DataFrame:
        """Add the running maximum of ``value_col`` per key, excluding the current row; null for the first row."""
        frame = (Window.unboundedPreceding, -1)
        local_max = self._sliced(rows).withColumn(
            output_col, F.max(value_col).over(self.window.rowsBetween(*frame))
        )
        if not self.is_cut:
            return local_max.drop(SLICE_COLUMN)
        slice_key = [*self.keys, SLICE_COLUMN]
        preceding_slices = (
            Window.partitionBy(*self.keys).orderBy(SLICE_COLUMN).rowsBetween(*frame)
        )
        preceding_max = (
            self._sliced(self.of_cut_keys(rows))
            .groupBy(*slice_key)
            .agg(F.max(value_col).alias("_carried"))
            .withColumn("_carried", F.max("_carried").over(preceding_slices))
        )
        joined = local_max.join(broadcast(preceding_max), slice_key, "left")
        return joined.select(
            *rows.columns, greatest(output_col, "_carried").alias(output_col)
        )
