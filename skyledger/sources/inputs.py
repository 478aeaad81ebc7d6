"""Read input tables with explicit schemas. Each is a ``<name>.parquet`` file or directory under ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from skyledger.schema import INPUT_TYPES, to_ddl

BATCH_BYTES = 64 << 30


def read_parquet(spark: SparkSession, path: str, like: str) -> DataFrame:
    """Read Parquet from ``path`` using the schema of the input table named by ``like``."""
    return spark.read.schema(to_ddl(INPUT_TYPES[like])).parquet(path)


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return read_parquet(spark, f"{data_dir}/{table_name}.parquet", like=table_name)


def read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "observations")


def file_stream_reader(
    spark: SparkSession, batch_bytes: int = BATCH_BYTES
) -> DataStreamReader:
    """Create a file stream reader with a soft limit of ``batch_bytes`` per micro-batch.

    ``maxFileAge`` is raised because by default Spark ignores files over a week older than the newest one,
    which could drop late-arriving files.
    """
    return spark.readStream.options(maxBytesPerTrigger=batch_bytes, maxFileAge="36500d")


def stream_input(
    spark: SparkSession, data_dir: str, table_name: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read an input table as a file stream."""
    # The file stream source rejects a path to a single file but accepts a glob that matches it.
    return (
        file_stream_reader(spark, batch_bytes)
        .schema(to_ddl(INPUT_TYPES[table_name]))
        .parquet(f"{data_dir}/{{{table_name}.parquet}}")
    )


def get_scan_task_count(scan_df: DataFrame) -> int:
    """Return the greater of the scan's partition count and the default parallelism."""
    return max(
        scan_df.rdd.getNumPartitions(),
        scan_df.sparkSession.sparkContext.defaultParallelism,
    )


def ensure_parallelism(scan_df: DataFrame, id_col: str) -> DataFrame:
    """Repartition a scan with too few partitions so that expensive parsing or formatting uses all cores."""
    num_partitions = get_scan_task_count(scan_df)
    return (
        scan_df
        if scan_df.rdd.getNumPartitions() == num_partitions
        else scan_df.repartition(num_partitions, id_col)
    )
