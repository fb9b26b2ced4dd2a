"""Collect Spark input and shuffle metrics for a block of code."""

import uuid
from collections import Counter
from contextlib import contextmanager


@contextmanager
def work_done(spark):
    """Yield a counter populated with ``rows_read`` and ``rows_shuffled`` when the block exits."""
    context = spark.sparkContext
    job_tag = uuid.uuid4().hex
    metrics = Counter()
    context.addJobTag(job_tag)
    try:
        yield metrics
    finally:
        context.removeJobTag(job_tag)
    jvm_context = context._jsc.sc()
    tracker = context.statusTracker()
    jvm_context.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, jvm_context.statusTracker().getJobIdsForTag(job_tag))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        stage = jvm_context.statusStore().lastStageAttempt(stage_id)
        metrics.update(
            rows_read=stage.inputRecords(), rows_shuffled=stage.shuffleWriteRecords()
        )
