"""Collect Spark stage metrics for a block of code."""

from collections.abc import Iterator
from contextlib import contextmanager
from types import SimpleNamespace

from pyspark.sql import SparkSession


@contextmanager
def costs(spark: SparkSession) -> Iterator[SimpleNamespace]:
    """Yield a metrics object that is populated when the block exits.

    ``shuffled``, ``written`` and ``collected`` are byte totals; ``most_tasks`` is the maximum task count per stage.
    """
    spark_context = spark.sparkContext._jsc.sc()
    metrics = SimpleNamespace()
    first_job_id = spark_context.dagScheduler().numTotalJobs()
    yield metrics
    spark_context.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    jobs = map(
        tracker.getJobInfo,
        range(first_job_id, spark_context.dagScheduler().numTotalJobs()),
    )
    # Spark evicts skipped stages from the status store early, so some IDs may have no stage info.
    stage_ids = filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    stages = [*map(spark_context.statusStore().lastStageAttempt, stage_ids)]
    metrics.shuffled = sum(stage.shuffleWriteBytes() for stage in stages)
    metrics.written = sum(stage.outputBytes() for stage in stages)
    metrics.collected = sum(stage.resultSize() for stage in stages)
    metrics.most_tasks = max(stage.numCompleteTasks() for stage in stages)
