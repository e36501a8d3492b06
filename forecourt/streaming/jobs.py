"""Base classes for streaming jobs: startup, checkpoint recovery and exactly-once output.

No job sets a watermark. The feed puts no limit on how late or how often an event is delivered,
and a watermark would drop late events or double-count duplicates. State is kept in RocksDB
instead, so it can grow beyond executor memory.
"""

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from forecourt.sources.batches import KeyedTable
from forecourt.sources.folders import join_path
from forecourt.sources.scratch import materialize

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# A query copies the session's settings on startup, so query starts are serialized across threads.
_QUERY_START_LOCK = threading.Lock()


def deduplicate_events(events_df: DataFrame) -> DataFrame:
    """Deduplicate a stream by `event_id`. Only the IDs are kept in state.

    Spark shuffles all duplicates of an ID to one task before dropping any. Deduplicating each Arrow
    batch before the shuffle keeps a heavily repeated event from skewing that task.
    """

    # Nested so that it is pickled by value and executors do not need this package installed.
    def deduplicate_batches(batches):
        for batch in batches:
            _, first_indices = np.unique(
                batch["event_id"].to_numpy(), return_index=True
            )
            yield batch.take(first_indices)

    return events_df.mapInArrow(deduplicate_batches, events_df.schema).dropDuplicates(
        ["event_id"]
    )


class StreamJob(ABC):
    """A streaming job that keeps its checkpoint and output in one folder and resumes on restart."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.output = join_path(folder, "output")

    @abstractmethod
    def transform(self, source_df: DataFrame) -> DataFrame:
        """Apply the job's transformations to the source stream."""

    @abstractmethod
    def sink(self, df: DataFrame) -> DataStreamWriter:
        """Configure the writer for the transformed stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the output written so far."""

    def start(self, source_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval `every`, or with `availableNow` if omitted."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self.sink(self.transform(source_df)).trigger(**trigger)
        with _QUERY_START_LOCK, _apply_default_settings(
            self.spark, _state_settings(self.spark)
        ):
            return writer.option(
                "checkpointLocation", join_path(self.folder, "progress")
            ).start()

    def catch_up(self, source_df: DataFrame) -> DataFrame:
        """Process all available input and return the result."""
        self.start(source_df).awaitTermination()
        return self.result()


class AppendingJob(StreamJob):
    """An append-only job. Spark's file sink commits a batch's files once they are fully written."""

    def sink(self, df: DataFrame) -> DataStreamWriter:
        return df.writeStream.format("parquet").option("path", self.output)

    def result(self) -> DataFrame:
        return self.spark.read.parquet(self.output)


class UpdatingJob(StreamJob):
    """A job that upserts into a keyed table. A batch replayed after a restart is applied once."""

    keys: tuple[str, ...]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = KeyedTable(spark, self.output, self.keys)

    def store(self, batch_df: DataFrame, batch: str) -> None:
        """Upsert one micro-batch into the table."""
        self.table.upsert(batch_df, batch)

    def sink(self, df: DataFrame) -> DataStreamWriter:
        return df.writeStream.outputMode("update").foreachBatch(self._take_batch)

    def result(self) -> DataFrame:
        return self.table.read()

    def _take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Evaluating the batch updates the state store, so do it once and in full, even on replay.
        self.store(materialize(batch_df), f"batch-{batch_id}")


def _state_settings(spark: SparkSession) -> dict[str, str]:
    """Return the state store settings, with one shuffle partition per core in local mode.

    Every batch commits one state store per partition, so the default 200 is too many for one node.
    """
    sc = spark.sparkContext
    if not sc.master.startswith("local"):
        return _STATE_SETTINGS
    return _STATE_SETTINGS | {
        "spark.sql.shuffle.partitions": str(sc.defaultParallelism)
    }


@contextmanager
def _apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any `settings` not already set on the session while a query starts."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
