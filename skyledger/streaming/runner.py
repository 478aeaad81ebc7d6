"""Shared runner for all streaming jobs.

Corrections can arrive arbitrarily late, so no watermark could safely evict state from a state store. The jobs
keep their state in their output tables instead. Each write is tagged with its micro-batch label, so replaying a
batch after a failure skips the committed writes and runs only the remaining ones.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame


def process_available(
    stream_df: DataFrame,
    output_dir: str,
    process_batch: Callable[[DataFrame, str], None],
) -> None:
    """Run ``process_batch(batch_df, label)`` on all available data, then stop. The next call resumes from there.

    The checkpoint is stored in the output directory because its batch IDs are only valid for those tables.
    """
    query = (
        stream_df.writeStream.foreachBatch(
            lambda batch_df, batch_id: process_batch(batch_df, f"batch-{batch_id}")
        )
        .option("checkpointLocation", f"{output_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
