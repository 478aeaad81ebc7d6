"""Completion markers that tell readers whether all published tables belong to one completed run."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from skyledger.sources.files import HadoopFiles
from skyledger.sources.tables import validate_label


class RunLog:
    """Track numbered run attempts with ``started`` and ``done`` marker files under ``<warehouse>/runs``.

    Only the latest attempt's marker counts, so a stale marker cannot make an unfinished run look complete.
    """

    def __init__(self, spark: SparkSession, warehouse: str):
        self._folder = f"{warehouse}/runs"
        self._files = HadoopFiles(spark, warehouse)

    def is_done(self) -> bool:
        """Return whether the most recently started attempt has completed."""
        return bool(self._files.glob(f"{self._folder}/{self._last_attempt()}/*.done"))

    def has_finished(self, run_id: str) -> bool:
        """Return whether any attempt of this run has completed."""
        validate_label(run_id)
        return bool(self._files.glob(f"{self._folder}/*/{run_id}.done"))

    @contextmanager
    def attempt(self, run_id: str) -> Iterator[None]:
        """Start an attempt, superseding the previous done marker, and mark it done if the block succeeds."""
        validate_label(run_id)
        marker_prefix = f"{self._folder}/{self._last_attempt() + 1}/{run_id}"
        self._files.write_text(f"{marker_prefix}.started")
        yield
        self._files.write_text(f"{marker_prefix}.done")

    def _last_attempt(self) -> int:
        attempt_dirs = self._files.glob(f"{self._folder}/[0-9]*")
        return max((int(path.rpartition("/")[2]) for path in attempt_dirs), default=0)
