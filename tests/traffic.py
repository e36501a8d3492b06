"""Collect shuffle write metrics for Spark jobs."""

import uuid
from collections import Counter
from contextlib import contextmanager


@contextmanager
def shuffled(spark):
    """Yield a counter of the `rows` and `bytes` shuffled by the block's jobs, populated on exit."""
    context = spark.sparkContext
    job_tag = uuid.uuid4().hex
    metrics = Counter()
    context.addJobTag(job_tag)
    try:
        yield metrics
    finally:
        context.removeJobTag(job_tag)
    jvm_context = context._jsc.sc()
    jvm_context.listenerBus().waitUntilEmpty()
    jobs = map(
        context.statusTracker().getJobInfo,
        jvm_context.statusTracker().getJobIdsForTag(job_tag),
    )
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        if context.statusTracker().getStageInfo(stage_id):
            stage = jvm_context.statusStore().lastStageAttempt(stage_id)
            metrics.update(
                rows=stage.shuffleWriteRecords(), bytes=stage.shuffleWriteBytes()
            )
