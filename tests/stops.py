"""Fault injection helpers that simulate job crashes and executor loss."""

import threading
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from unittest import mock

from forecourt.sources.batches import BatchLog


class Stopped(Exception):
    """Raised to simulate a killed process."""


@contextmanager
def stop_at_write(table, *, written):
    """Raise `Stopped` just before the next batch write to `table`, or just after if `written`."""
    original_append = BatchLog.append

    def append_with_failure(log, *args):
        if not log.path.endswith(f"/{table}"):
            return original_append(log, *args)
        if written:
            original_append(log, *args)
        raise Stopped(table)

    with mock.patch.object(BatchLog, "append", append_with_failure):
        yield


@contextmanager
def losing_executors(spark, every=3):
    """Simulate executor loss by removing all shuffle output and cached blocks.

    Targets running jobs whose ID is a multiple of `every`. Yields the set of affected job IDs.
    """
    sc = spark.sparkContext
    stop_event = threading.Event()
    affected_jobs = set()
    spark_env = sc._jsc.sc().env()

    def inject_failures():
        while not stop_event.wait(0.005):
            target_jobs = {
                job_id
                for job_id in sc.statusTracker().getActiveJobsIds()
                if job_id % every == 0
            }
            if target_jobs - affected_jobs:
                affected_jobs.update(target_jobs)
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )
                for rdd_id in sc._jsc.getPersistentRDDs():
                    spark_env.blockManager().master().removeRdd(rdd_id, True)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_failures)
        try:
            yield affected_jobs
        finally:
            stop_event.set()
        future.result()
