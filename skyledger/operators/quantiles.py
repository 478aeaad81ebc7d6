"""Exact order statistics of whole columns, without sorting or shuffling their values.

One scan builds a fixed-size histogram of each column's finite values, tracking the min and max of every bin.
Sensor readings are quantised, so nearly every bin holds one distinct value and the counts determine any quantile.
When a result depends on the distribution within a multi-valued bin, another scan refines just that bin. A scan
shuffles and collects at most about ``BINS`` rows per column, regardless of row count and cardinality.
"""

import math
import sys
from bisect import bisect_left
from collections.abc import Callable, Iterable, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from skyledger.functions.numeric import double_literal

BINS = 32_768

# The first scan covers this range with bins of width 1/16; out-of-range values are clamped to the two edge bins.
USUAL_RANGE = (-1024.0, 1024.0)


class Bin(NamedTuple):
    """A histogram bin of ``size`` values, with minimum ``lowest`` and maximum ``highest``."""

    lowest: float
    highest: float
    size: int


class Histogram:
    """A histogram of a column's finite values, with non-overlapping bins.

    Queries treat every value in a bin as the bin's minimum. Bins that could make a result inexact are recorded
    in ``doubts`` for refinement.
    """

    def __init__(self, bins: Iterable[Bin]):
        self.bins = sorted(bins)
        self.doubts: set[Bin] = set()
        self._before = [0, *accumulate(bin_.size for bin_ in self.bins)]

    @property
    def size(self) -> int:
        return self._before[-1]

    def value_at(self, rank: int, rank_tolerance: float = 0) -> float:
        """Return the ``rank``-th smallest value (1-based), or one at most ``rank_tolerance`` ranks below it."""
        index = bisect_left(self._before, rank) - 1
        bin_ = self.bins[index]
        if (
            bin_.lowest < bin_.highest
            and rank - 1 - self._before[index] > rank_tolerance
        ):
            self.doubts.add(bin_)
        return bin_.lowest

    def count_below(self, threshold: float) -> int:
        index = bisect_left(self.bins, threshold, key=lambda bin_: bin_.lowest)
        if index and self.bins[index - 1].highest >= threshold:
            self.doubts.add(self.bins[index - 1])
        return self._before[index]

    def count_above(self, threshold: float) -> int:
        return self.size - self.count_below(math.nextafter(threshold, math.inf))


class _BinSpec(NamedTuple):
    """Binning for a column's values in [``lowest``, ``highest``]: ``steps`` bins from ``start`` to ``end``."""

    column: str
    lowest: float
    highest: float
    start: float
    end: float
    steps: int


def _count_into_bins(
    rows: DataFrame, grids: Sequence[_BinSpec]
) -> list[tuple[str, Bin]]:
    """Return a (column name, bin) pair for every non-empty bin, using a single scan."""
    lowest, highest, start, end, num_bins = (
        f"array({', '.join(double_literal(getattr(grid, field)) for grid in grids)})[grid]"
        for field in _BinSpec._fields[1:]
    )
    bin_index = f"int({num_bins} * least(greatest((value - {start}) / ({end} - {start}), 0D), 1D))"
    bin_stats = (
        rows.selectExpr(
            f"posexplode(array({', '.join(grid.column for grid in grids)})) AS (grid, value)"
        )
        .where(f"value BETWEEN {lowest} AND {highest}")
        .groupBy("grid", expr(bin_index))
        # Adding zero normalises -0.0 to 0.0, so the sign does not depend on row order.
        .agg(F.min("value") + 0.0, F.max("value") + 0.0, count("*"))
    )
    return [
        (grids[grid_index].column, Bin(*stats))
        for grid_index, _, *stats in bin_stats.collect()
    ]


def query_histograms[T](
    rows: DataFrame, columns: Sequence[str], query: Callable[[str, Histogram], T]
) -> dict[str, T]:
    """Return the exact result of ``query(column, histogram)`` for each double column.

    The query is re-run on finer histograms until no bin needs refinement. All columns share each scan.
    """
    bins: dict[str, set[Bin]] = {name: set() for name in columns}
    grids = [
        _BinSpec(name, -sys.float_info.max, sys.float_info.max, *USUAL_RANGE, BINS)
        for name in columns
    ]
    results = {}
    while grids:
        for name, bin_ in _count_into_bins(rows, grids):
            bins[name].add(bin_)
        grids = []
        for name in columns:
            histogram = Histogram(bins[name])
            results[name] = query(name, histogram)
            bins[name] -= histogram.doubts
            for low, high, _ in histogram.doubts:
                grids.append(
                    _BinSpec(
                        name,
                        low,
                        high,
                        low,
                        high,
                        max(1, BINS // len(histogram.doubts)),
                    )
                )
    return results
