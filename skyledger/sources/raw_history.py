"""Append-only history of all raw ingested rows, stored as gzipped CSV files with headers."""

import uuid
from collections.abc import Callable
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, expr, lit, xxhash64

from skyledger.operators.ranking import last_per_group, with_global_row_number
from skyledger.operators.sieve import bloom_filter_join
from skyledger.operators.skew import lookup_join
from skyledger.schema import DAY_TYPES, INPUT_TYPES, to_ddl
from skyledger.session import (
    run_concurrently,
    materialize,
    create_small_dataframe,
    staged,
)
from skyledger.sources.day_files import (
    parse_lines,
    read_history_csv,
    nullify_valid_lines,
)
from skyledger.sources.tables import CsvTable, Table

_FILE_TYPES = {"file_name": "string", "landed_at": "timestamp", "digest": "bigint"}


def _compute_file_versions(
    lines_df: DataFrame, hash_expr: str = "xxhash64(line)"
) -> DataFrame:
    """Compute each file's arrival time and an order-sensitive ``digest`` of its lines using partial aggregation."""
    line_hash = expr(hash_expr).cast("decimal(20, 0)")
    weighted_sum = F.sum(line_hash * col("line_id")) - F.sum(line_hash) * F.min(
        "line_id"
    )
    digest = xxhash64(count("*"), F.sum(line_hash), weighted_sum)
    return lines_df.groupBy("file_name").agg(
        F.max("landed_at").alias("landed_at"), digest.alias("digest")
    )


def _parse_and_materialize(lines_df: DataFrame) -> DataFrame:
    return materialize(nullify_valid_lines(parse_lines(lines_df)))


class RawHistory:
    """Append-only store keyed and ordered by ``arrival`` (the commit number) and ``row_id`` within that commit.

    File metadata is written first, under the same commit label as the file's rows. It becomes visible only once
    the rows are committed, so a failure between the two writes cannot lose or duplicate a file.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._rows = CsvTable(
            spark,
            f"{path}/rows",
            to_ddl({"row_id": "bigint", **DAY_TYPES}),
            header=True,
            compressed=True,
        )
        self._files = Table(spark, f"{path}/files")
        self._malformed = Table(spark, f"{path}/malformed")

    def read(self) -> DataFrame:
        """Read all rows. Filtering on ``arrival`` prunes files from other commits."""
        return self._rows.read_with_commit().withColumnRenamed("commit", "arrival")

    def as_observations(self) -> DataFrame:
        """Return the history in the ``observations`` schema, with a global ``row_id`` across all commits."""
        df = self.read().selectExpr(
            "struct(arrival, row_id) AS place",
            *DAY_TYPES,
            "_metadata.file_modification_time AS ingested_at",
        )
        return with_global_row_number(df, ["place"], "row_id").select(
            *INPUT_TYPES["observations"]
        )

    def last_arrival(self) -> int:
        """Return the latest commit number, or 0 if there are no commits."""
        return next((commit.number for commit in self._rows.current_backwards()), 0)

    def holds(self, label: str) -> bool:
        """Return whether an append with this label has been committed."""
        return self._rows.holds(label)

    def files(self) -> DataFrame:
        """Return ``file_name``, ``landed_at`` and ``digest`` for the latest recorded version of each file."""
        if not self._files.exists():
            return create_small_dataframe(self._spark, [], to_ddl(_FILE_TYPES))
        versions_df = self._files.read_with_commit(self._rows.labels())
        return last_per_group(versions_df, ["file_name"], ["commit"]).drop("commit")

    def quarantine(self) -> DataFrame:
        """Return the ``file_name``, ``line``, ``arrival`` and ``row_id`` of each malformed record."""
        commits = [(commit.label, commit.number) for commit in self._rows.current()]
        arrivals_df = create_small_dataframe(
            self._spark, commits, "batch string, arrival int"
        )
        return lookup_join(
            self._malformed.read(), arrivals_df, ["batch"], ["row_id"]
        ).drop("batch")

    def read_with_malformed(self) -> DataFrame:
        """Read all rows with a ``malformed`` flag. Requires at least one prior file append."""
        flags_df = self.quarantine().select(
            "arrival", "row_id", lit(True).alias("malformed")
        )
        return bloom_filter_join(
            self.read(), flags_df, ["arrival", "row_id"], how="left"
        ).fillna({"malformed": False})

    def append(self, df: DataFrame, label: str) -> None:
        """Append rows idempotently, skipping labels that are already committed. ``row_id`` must be unique in ``df``."""
        self._rows.append(df, label)

    def import_csv(self, source_path: str) -> None:
        """Import CSV files with headers, skipping paths that were already imported."""
        with ExitStack() as stack:
            records_df = read_history_csv(
                self._spark, source_path, lambda df: stack.enter_context(staged(df))
            )
            if (new_records_df := self._of_unknown_files(records_df)) is not None:
                self._append_files(
                    lambda: new_records_df,
                    _compute_file_versions(new_records_df, "line_hash"),
                )

    def append_day_files(self, lines_df: DataFrame) -> None:
        """Append rows from day files, skipping file names that were already ingested."""
        if (new_lines_df := self._of_unknown_files(lines_df)) is not None:
            self._append_files(
                lambda: _parse_and_materialize(new_lines_df),
                _compute_file_versions(new_lines_df),
            )

    def append_rewritten_files(self, lines_df: DataFrame) -> None:
        """Append rows from day files that are new or whose digest differs from the latest one recorded for that name."""
        versions_df = materialize(_compute_file_versions(lines_df))
        changed_files_df = versions_df.join(
            self.files(), ["file_name", "digest"], "left_anti"
        ).select("file_name")
        new_lines_df = lookup_join(
            lines_df,
            materialize(changed_files_df),
            ["file_name"],
            ["line_id"],
            "left_semi",
        )
        self._append_files(lambda: _parse_and_materialize(new_lines_df), versions_df)

    def append_unless_repeated(self, lines_df: DataFrame) -> None:
        """Append a single day file unless its content is unchanged since the previous call.

        The content digest is stored in the commit label. For a multipart file, it depends only on the concatenated
        text, not on part names or boundaries.
        """
        single_file_df = lines_df.withColumn("file_name", lit(""))
        digest_suffix = f".{_compute_file_versions(single_file_df).agg(bit_xor('digest')).first()[0]}"
        previous_labels = (
            commit.label
            for commit in self._rows.current_backwards()
            if commit.label.startswith("text-")
        )
        if not next(previous_labels, "").endswith(digest_suffix):
            self._append_records(
                parse_lines(lines_df), f"text-{uuid.uuid4().hex}{digest_suffix}"
            )

    def _of_unknown_files(self, lines_df: DataFrame) -> DataFrame | None:
        """Return lines from files not yet ingested, or None if all files were already ingested."""
        if not self._files.exists():
            return lines_df
        new_lines_df = lookup_join(
            lines_df,
            self.files().select("file_name"),
            ["file_name"],
            ["line_id"],
            "left_anti",
        )
        return None if new_lines_df.isEmpty() else new_lines_df

    def _append_files(
        self, parse_fn: Callable[[], DataFrame], versions_df: DataFrame
    ) -> None:
        label = f"files-{uuid.uuid4().hex}"
        parsed_df, _ = run_concurrently(
            self._spark, parse_fn, lambda: self._files.append(versions_df, label)
        )
        self._append_records(parsed_df, label)

    def _append_records(self, records_df: DataFrame, label: str) -> None:
        df = records_df.withColumnRenamed("line_id", "row_id")
        malformed_df = df.where("malformed").select(
            lit(label).alias("batch"), "row_id", "file_name", "line"
        )
        pending_commit, _ = run_concurrently(
            self._spark,
            lambda: self._rows.draft(df, label, after=self.last_arrival()),
            lambda: self._malformed.append(malformed_df, label),
        )
        pending_commit.publish()
