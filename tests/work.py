"""Collect the Spark job count and shuffle write bytes for a block of code."""

import uuid
from contextlib import contextmanager
from types import SimpleNamespace


@contextmanager
def work_of(spark):
    """Yield a metrics object whose `jobs` and `shuffled_bytes` attributes are set after the block completes."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    metrics = SimpleNamespace()
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    job_ids = tracker.getJobIdsForGroup(job_group_id)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
        if tracker.getStageInfo(stage_id)
    }
    metrics.jobs = len(job_ids)
    metrics.shuffled_bytes = sum(
        status_store.lastStageAttempt(stage_id).shuffleWriteBytes()
        for stage_id in stage_ids
    )
