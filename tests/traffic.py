"""Helpers for collecting Spark input, shuffle, output and memory metrics for a block of code."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


@contextmanager
def traffic(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter that is populated with stage metrics when the context exits.

    ``shuffled`` and ``written`` are total row counts. ``task_bytes`` is the highest
    average peak execution memory per task of any stage.
    """
    sc = spark.sparkContext
    job_group_id = uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        sid
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for sid in tracker.getJobInfo(job_id).stageIds
    }
    for stage in (
        store.lastStageAttempt(sid) for sid in stage_ids if tracker.getStageInfo(sid)
    ):
        metrics.update(
            shuffled=stage.shuffleWriteRecords(), written=stage.outputRecords()
        )
        metrics["task_bytes"] = max(
            metrics["task_bytes"],
            stage.peakExecutionMemory() // max(1, stage.numTasks()),
        )


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Count rows read by all scans during ``action``, including streaming queries, which use their own job group."""
    jvm_sc = spark.sparkContext._jsc.sc()
    first_job_id = jvm_sc.dagScheduler().nextJobId()
    action()
    jvm_sc.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    job_ids = range(first_job_id, jvm_sc.dagScheduler().nextJobId())
    stage_ids = {
        sid
        for job_id in job_ids
        for sid in tracker.getJobInfo(job_id).stageIds
        if tracker.getStageInfo(sid)
    }
    return sum(
        jvm_sc.statusStore().lastStageAttempt(sid).inputRecords() for sid in stage_ids
    )
