"""Versioned tables with atomic writes that are safe to retry after any failure.

Spark's overwrite mode deletes the old rows before the new ones exist, and its append mode duplicates rows when a
job is retried. Each write therefore goes to its own directory, ``<table>/_versions/commit=<n>/label=<label>``, and
becomes visible only once that directory has a commit marker. Readers ignore interrupted writes, and retrying with
an already committed label is a no-op. Concurrent writers are not supported.

Parquet readers skip names that start with an underscore, so reading the table root finds no rows rather than
stale or uncommitted ones. External readers should use the paths from ``current_folders``.
"""

import json
import re
from bisect import bisect_left
from collections.abc import Callable, Collection, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql.functions import col, desc, expr, lit, trunc
from pyspark.sql.types import DateType, StructType

from skyledger.operators.ranking import top_n_per_group
from skyledger.operators.sieve import bloom_filter_join
from skyledger.session import materialize
from skyledger.sources.files import HadoopFiles

_LABEL_PATTERN = r"[A-Za-z0-9._-]+"
_FOLDER_PATTERN = re.compile(r"/commit=(\d+)/label=([^/]+)$")
_MARKER_PATTERN = re.compile(rf"/label=({_LABEL_PATTERN})/_COMMITTED\.after-(\d+)$")

# Maximum number of values in a pushed-down IN filter. Larger lookups use a range filter instead.
MAX_LOOKUP_VALUES = 4096

# RFC 4180 quoting that preserves leading and trailing whitespace and embedded line breaks.
CSV_DIALECT = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Multiline CSV files are not splittable anyway, so gzip does not reduce parallelism.
GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "FOUR"}


def validate_label(label: str) -> None:
    """Check that a label contains only path-safe characters, since labels are used in directory names."""
    if not re.fullmatch(_LABEL_PATTERN, label):
        raise ValueError(
            f"A label may hold only letters, digits, '.', '_' and '-': {label!r}"
        )


@dataclass(frozen=True, order=True)
class Commit:
    """A single table write. ``after`` is the number of the parent commit it builds on, or 0 for the empty table."""

    number: int
    label: str
    after: int


@dataclass(frozen=True)
class Draft:
    """A staged write that can be read for validation but is not part of the table until ``publish`` is called."""

    read: Callable[[], DataFrame]
    publish: Callable[[], None]


class Table:
    """A Parquet table with atomic ``replace`` and exactly-once ``append``."""

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.partition_by = list(partition_by)
        self._versions = f"{self.path}/_versions"
        self._files = HadoopFiles(spark, self.path)

    def labels(self) -> list[str]:
        """Return all committed labels, oldest first. Unlike ``holds``, this scans the full commit history."""
        return [
            commit.label
            for commit in map(self._commit, range(1, self._last_number() + 1))
            if commit
        ]

    def holds(self, label: str) -> bool:
        """Return whether this label has been committed, even if the commit was later superseded."""
        validate_label(label)
        numbers = (
            int(path.rpartition("/")[2])
            for path in self._files.glob(f"{self.path}/_labels/of-{label}/*")
        )
        return any(
            commit and commit.label == label for commit in map(self._commit, numbers)
        )

    def current_backwards(self) -> Iterator[Commit]:
        """Yield the commits in the current snapshot, newest first, without visiting superseded commits."""
        number = self._last_number()
        while number:
            if commit := self._commit(number):
                yield commit
            number = commit.after if commit else number - 1

    def exists(self) -> bool:
        return any(self.current_backwards())

    def current(self) -> list[Commit]:
        """Return the commits in the current snapshot, oldest first."""
        commits = sorted(self.current_backwards())
        if not commits:
            raise FileNotFoundError(f"No table has been written to {self.path}")
        return commits

    def read(self) -> DataFrame:
        return self.read_with_commit().drop("commit")

    def read_with_commit(self, labels: Collection[str] | None = None) -> DataFrame:
        """Read the current rows with their ``commit`` number, optionally filtered by label."""
        commits = self.current()
        df = self._scan(commits)
        if labels is not None:
            # Callers usually request most labels, so an exclusion list keeps the filter small.
            df = df.where(
                ~col("label").isin(
                    sorted({commit.label for commit in commits} - set(labels))
                )
            )
        return df.drop("label")

    def replace(self, rows: DataFrame, label: str = "all") -> None:
        """Atomically overwrite the table. Readers see the old rows until the write is committed."""
        self.draft(rows, label).publish()

    def append(self, rows: DataFrame, label: str) -> None:
        """Append rows, unless this label has already been committed."""
        if not self.holds(label):
            self.draft(rows, label, after=self._last_number()).publish()

    def draft(self, rows: DataFrame, label: str = "all", after: int = 0) -> Draft:
        """Stage rows without exposing them to readers. Publishing supersedes all commits later than ``after``."""
        commit = self._begin(label, after)
        commit_dir = self._folder(commit)
        self._writer(rows).save(commit_dir)
        self._files.write_text(f"{commit_dir}/_schema.json", rows.schema.json())
        return Draft(
            read=lambda: self._scan([commit]).drop("commit", "label"),
            publish=lambda: self._publish(commit),
        )

    def current_folders(self) -> list[str]:
        """Return the directories of the current snapshot, for use by external readers."""
        return [self._folder(commit) for commit in self.current()]

    def superseded_folders(self) -> list[str]:
        """Return the directories of superseded commits and abandoned drafts, whose ``part-*`` files can be deleted.

        Their commit markers must be retained so that retries stay idempotent.
        """
        active = [commit.number for commit in self.current()]
        matches = map(
            _FOLDER_PATTERN.search,
            self._files.glob(f"{self._versions}/commit=*/label=*"),
        )
        writes = sorted(Commit(int(match[1]), match[2], after=0) for match in matches)
        return [
            self._folder(write)
            for write in writes
            if write.number < active[-1] and write.number not in active
        ]

    def _begin(self, label: str, after: int) -> Commit:
        validate_label(label)
        return Commit(self._last_number() + 1, label, after)

    def _publish(self, commit: Commit) -> None:
        self._files.write_text(f"{self.path}/_labels/of-{commit.label}/{commit.number}")
        self._files.write_text(
            f"{self._folder(commit)}/_COMMITTED.after-{commit.after}"
        )

    def _last_number(self) -> int:
        """Return the last started write's number. Numbers are contiguous, so exponential search avoids a listing."""

        def is_unused(number: int) -> bool:
            return not self._files.exists(f"{self._versions}/commit={number}")

        upper_bound = 1
        while not is_unused(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_unused
        )

    def _commit(self, number: int) -> Commit | None:
        """Return the commit with this number, or None if it has no commit marker."""
        markers = map(
            _MARKER_PATTERN.search,
            self._files.glob(f"{self._versions}/commit={number}/label=*/_COMMITTED.*"),
        )
        return next(
            (Commit(number, marker[1], int(marker[2])) for marker in markers if marker),
            None,
        )

    def _folder(self, commit: Commit) -> str:
        return f"{self._versions}/commit={commit.number}/label={commit.label}"

    def _scan(self, commits: Sequence[Commit]) -> DataFrame:
        schema = (
            self._schema(commits[-1]).add("commit", "integer").add("label", "string")
        )
        df = (
            self._reader()
            .schema(schema)
            .option("basePath", self._versions)
            .load([*map(self._folder, commits)])
        )
        return df.select(*schema.names) if self.partition_by else df

    def _schema(self, commit: Commit) -> StructType:
        return StructType.fromJson(
            json.loads(self._files.read_text(f"{self._folder(commit)}/_schema.json"))
        )

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format("parquet")

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return (
            rows.write.format("parquet")
            .option("compression", "zstd")
            .partitionBy(*self.partition_by)
        )


class CsvTable(Table):
    """A CSV table with an explicit schema whose values round-trip losslessly."""

    # Quoted fields may span lines, so files cannot be split across tasks. Cap their size instead.
    ROWS_PER_FILE = 2_000_000

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        header: bool,
        compressed: bool = False,
    ):
        super().__init__(spark, path)
        self._declared = schema
        self._options = {
            **CSV_DIALECT,
            "header": header,
            "lineSep": "\n",
            **(GZIP_OPTIONS if compressed else {}),
        }

    def _schema(self, commit: Commit) -> StructType:
        return StructType.fromDDL(self._declared)

    def _reader(self) -> DataFrameReader:
        # With a Unicode noncharacter as nullValue, an empty field is still null but "" stays an empty string.
        return self.spark.read.format("csv").options(
            **self._options, multiLine=True, nullValue=chr(0xFFFF)
        )

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        conformed_df = rows.to(StructType.fromDDL(self._declared))
        return conformed_df.write.format("csv").options(
            **self._options, maxRecordsPerFile=self.ROWS_PER_FILE
        )


def _build_pushdown_filter(keys: DataFrame, column: str) -> Column:
    """Build a Parquet pushdown predicate that matches a superset of the column's values in ``keys``."""
    data_type = keys.schema[column].dataType
    values = [
        value
        for (value,) in keys.selectExpr(f"string({column})")
        .dropna()
        .distinct()
        .take(MAX_LOOKUP_VALUES + 1)
    ]
    # Calendar rebasing during pushdown shifts dates in the October 1582 Gregorian cutover gap to a later date.
    if len(values) <= MAX_LOOKUP_VALUES and not any(
        value.startswith("1582-10") for value in values
    ):
        literals = ", ".join(
            f"{data_type.simpleString()}('{value}')" for value in values
        )
        return expr(f"{column} IN ({literals or 'NULL'})")
    bounds = keys.selectExpr(f"string(min({column}))", f"string(max({column}))").first()
    lower, upper = (lit(bound).cast(data_type) for bound in bounds)
    return col(column).between(
        trunc(lower, "month") if data_type == DateType() else lower, upper
    )


class KeyedTable(Table):
    """A merge-on-read Parquet table with one row per non-null key, where upsert cost scales with batch size.

    Upserts are appended and override older rows at read time. Files are clustered by ``sort_by`` (date or numeric
    key columns), so a lookup reads only the row groups containing the batch's values. After ``max_upserts``, the
    newest commits are compacted into one. An older commit, such as the base, is included only once the newer
    commits total at least a quarter of its size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        sort_by: Sequence[str] = (),
        max_upserts: int = 16,
    ):
        super().__init__(spark, path)
        self.key = list(key)
        self.sort_by = list(sort_by)
        self.max_upserts = max_upserts

    def read(self) -> DataFrame:
        return self._folded(self.current())

    def _folded(self, commits: Sequence[Commit]) -> DataFrame:
        base_commit, *upsert_commits = commits
        base = self._scan([base_commit]).drop("commit", "label")
        if not upsert_commits:
            return base
        updates = self._scan(upsert_commits)
        unchanged = bloom_filter_join(
            base, updates.select(*self.key), self.key, how="left_anti"
        ).select(*base.columns)
        return unchanged.unionByName(self._last_written(updates, upsert_commits))

    def matching(self, keys: DataFrame) -> DataFrame:
        """Return the stored rows that match ``keys``, which may contain all key columns or a subset."""
        commits = self.current()
        keys = materialize(keys.distinct())
        stored_df = self._scan(commits)
        for column in self.sort_by:
            if column in keys.columns:
                stored_df = stored_df.where(_build_pushdown_filter(keys, column))
        return self._last_written(
            bloom_filter_join(stored_df, keys, keys.columns, self.key, "left_semi"),
            commits,
        )

    def _last_written(self, rows: DataFrame, commits: Sequence[Commit]) -> DataFrame:
        """Deduplicate rows by key, keeping the row from the latest commit."""
        if len(commits) > 1:
            rows = top_n_per_group(rows, self.key, [desc("commit")], 1, "_age")
        return rows.drop("commit", "label", "_age")

    def upsert(self, rows: DataFrame, label: str) -> None:
        """Insert or replace rows, which must be unique by key, unless this label has already been committed."""
        self.append(rows, label)
        commits = self.current()
        if len(commits) > self.max_upserts:
            sizes = [self._files.size(self._folder(commit)) for commit in commits]
            start_index = len(commits) - 2
            while start_index and sizes[start_index - 1] <= 4 * sum(
                sizes[start_index:]
            ):
                start_index -= 1
            self.draft(
                self._folded(commits[start_index:]),
                "compacted",
                commits[start_index].after,
            ).publish()

    def merge(
        self, rows: DataFrame, combine: Callable[[DataFrame], DataFrame], label: str
    ) -> None:
        """Apply ``combine`` to the new rows and the stored rows with matching keys, then upsert the result.

        ``combine`` must return one row per key and preserve the columns.
        """
        if self.exists():
            rows = rows.unionByName(self.matching(rows.select(*self.key)))
        self.upsert(combine(rows), label)

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        if self.sort_by:
            # Include the remaining key columns so that a skewed date is spread across multiple files.
            range_columns = list(dict.fromkeys([*self.sort_by, *self.key]))
            rows = rows.repartitionByRange(*range_columns).sortWithinPartitions(
                *self.sort_by
            )
        return super()._writer(rows)
