"""Helpers for creating a Spark session and running actions concurrently."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Default settings tuned for these jobs. They do not affect results.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default encoding, this one has statistics that let a time filter skip files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Clean up unreferenced checkpoints to limit disk usage in long-running streams.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for each expression makes 66-column plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Loops and micro-batches reuse generated code, and it exceeds the default codegen cache size.
    "spark.sql.codegen.cache.maxEntries": "5000",
    # Artifact isolation makes codegen request classes over the network. No job adds artifacts.
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the session. If `master` is omitted, the launcher's setting is used."""
    builder = SparkSession.builder.appName("forecourt").config(
        map={**SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently so stragglers do not leave the cluster idle."""
    with ThreadPoolExecutor(max(1, len(actions))) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
