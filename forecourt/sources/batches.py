"""Incremental, crash-safe Parquet tables with atomic batch commits.

Each batch is written to a new subfolder and is committed once Spark writes its `_SUCCESS` marker.
Readers therefore never see a partial batch, and the subfolder names serve as the commit log. A
table supports one writer at a time. An instance sees the batches committed before it was opened,
plus its own writes.
"""

import re
from collections.abc import Iterable, Sequence
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forecourt.operators.joins import LookupTable, lookup
from forecourt.operators.ranking import first_per_group
from forecourt.operators.skew import aggregate_with_salt
from forecourt.sources.folders import (
    list_completed_subfolders,
    join_path,
    list_folder,
    safe_overwrite_writer,
)

# Maximum number of lookup keys to push down to the Parquet reader for page skipping.
MAX_LISTED_KEYS = 200

_SUCCESS_MARKER_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
_DELETED = "_deleted"
_HASH = "_key_hash"
_BUCKET = "key_bucket"

# Reserved bucket with a single tombstone row, so that an empty table still persists its schema.
_SCHEMA_BUCKET = -1


class BatchLog:
    """An append-only table whose writes are idempotent by batch name."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._folders = {
            name.split("-", 1)[1]: name
            for name in list_completed_subfolders(spark, path)
        }
        self._schema = None

    @property
    def batches(self) -> list[str]:
        """The names of the committed batches, oldest first."""
        return list(self._folders)

    def folder(self, batch: str) -> str:
        """Return the path of a committed batch."""
        return join_path(self.path, self._folders[batch])

    def append(
        self, df: DataFrame, batch: str, partition_by: str | None = None
    ) -> None:
        """Append `df`, unless a batch with this name is already committed."""
        if not re.fullmatch(r"[\w.-]+", batch):
            raise ValueError(f"a batch name must be usable as a folder name: {batch!r}")
        if batch in self._folders:
            return
        folder = f"{len(self._folders):010d}-{batch}"
        path = join_path(self.path, folder)
        safe_overwrite_writer(df, path, partition_by).option(
            _SUCCESS_MARKER_SETTING, "true"
        ).parquet(path)
        self._folders[batch] = folder
        self._schema = df.schema

    def read(self, *batches: str) -> DataFrame:
        """Read the given batches, or all batches if none are given."""
        paths = [self.folder(name) for name in batches or self._folders]
        if not paths:
            raise FileNotFoundError(f"no batch has been stored in {self.path}")
        if self._schema is None:
            self._schema = self.spark.read.parquet(paths[-1]).schema
        return self.spark.read.schema(self._schema).parquet(*paths)


class KeyedTable:
    """A merge-on-read table with keyed upserts and deletes whose cost scales with the change size.

    Rows are partitioned into `buckets` folders and sorted by the hash of `bucket_by`, which is some
    or all of the keys. Reads merge in the latest changes, and key lookups scan only the matching
    buckets. After `max_changes` batches, the affected buckets are compacted. Older subfolders are
    retained for readers that may still be using them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        max_changes: int = 16,
        bucket_by: Sequence[str] | None = None,
        buckets: int | None = None,
    ):
        """Open a table. Existing tables keep their bucket count; new ones default to one per core."""
        self.keys = list(keys)
        self.bucket_by = list(bucket_by or keys)
        self.max_changes = max_changes
        self._log = BatchLog(spark, path)
        stored_bucket_count = self._log.batches and int(
            self._log.batches[0].rpartition("-")[2]
        )
        self.buckets = (
            stored_bucket_count or buckets or spark.sparkContext.defaultParallelism
        )

    @property
    def batches(self) -> list[str]:
        """The names of the applied batches, oldest first."""
        return list(
            dict.fromkeys(entry.rsplit(".", 1)[0] for entry in self._log.batches)
        )

    def replace(self, df: DataFrame, batch: str) -> None:
        """Overwrite the table with `df`. Unlike `upsert`, this allows duplicate keys."""
        self._write_buckets(self._marked(df, F.lit(False)), f"{batch}.{self._whole}")

    def upsert(
        self, df: DataFrame, batch: str, delete_where: Column | None = None
    ) -> None:
        """Upsert `df`, which must have one row per key. Skip the batch if already applied."""
        if batch in self.batches:
            return
        is_deleted = (
            F.lit(False) if delete_where is None else delete_where.eqNullSafe(True)
        )
        if not self.batches:
            self.replace(df.filter(~is_deleted), batch)
            return
        changes_df = self._marked(df, is_deleted).sortWithinPartitions(_HASH)
        self._log.append(changes_df, f"{batch}.changes")
        if len(pending := _pending_changes(self._log.batches)) >= self.max_changes:
            dirty_buckets = self._buckets_of(self._read(map(self._log.folder, pending)))
            self._write_buckets(
                self._merged(self._log.batches, dirty_buckets), f"{batch}.compacted"
            )

    def accumulate(
        self,
        totals_df: DataFrame,
        batch: str,
        merge_exprs: Sequence[Column],
        delete_where: Column | None = None,
    ) -> None:
        """Merge `totals_df` (one row per key) into the stored totals using `merge_exprs`."""
        if batch in self.batches:
            return
        if self.batches:
            updates = LookupTable(totals_df, self.keys)
            totals_df = (
                self._find(updates)
                .unionByName(updates.table)
                .groupBy(*self.keys)
                .agg(*merge_exprs)
            )
        self.upsert(totals_df, batch, delete_where)

    def rows_for(
        self,
        keys_df: DataFrame,
        on: Sequence[str] | None = None,
        before: str | None = None,
    ) -> DataFrame:
        """Return the rows of `read` that match `keys_df` on the join keys (a left semi join).

        `on` defaults to the table's keys and must include the `bucket_by` columns.
        """
        on = on or self.keys
        return self._find(LookupTable(keys_df.select(*on).distinct(), on), before)

    def changes(self, batch: str) -> DataFrame:
        """Return a batch's change rows, including deletes. Not available for the first batch."""
        return self._read([self._log.folder(f"{batch}.changes")]).drop(_DELETED, _HASH)

    def read(self, before: str | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot just `before` the named change batch."""
        return _drop_tombstones(
            self._merged(self._entries(before), range(self.buckets))
        )

    @property
    def _whole(self) -> str:
        return f"buckets-{self.buckets}"

    @cached_property
    def _schema(self) -> StructType:
        return self._log.spark.read.parquet(
            *self._bucket_folders(self._log.batches, [])
        ).schema

    def _entries(self, before: str | None) -> list[str]:
        entries = self._log.batches
        if not entries:
            raise FileNotFoundError(f"no batch has been stored in {self._log.path}")
        return (
            entries if before is None else entries[: entries.index(f"{before}.changes")]
        )

    def _marked(self, df: DataFrame, is_deleted: Column) -> DataFrame:
        return df.withColumns(
            {_DELETED: is_deleted, _HASH: F.xxhash64(*self.bucket_by)}
        )

    def _write_buckets(self, df: DataFrame, entry: str) -> None:
        sentinel_df = df.sparkSession.sql(
            f"SELECT true AS {_DELETED}, {_SCHEMA_BUCKET} AS {_BUCKET}"
        )
        bucketed_df = df.withColumn(_BUCKET, F.pmod(_HASH, F.lit(self.buckets)))
        output_df = self._dealt(
            bucketed_df.unionByName(sentinel_df, allowMissingColumns=True)
        )
        self._log.append(output_df.sortWithinPartitions(_BUCKET, _HASH), entry, _BUCKET)
        self._schema = df.schema

    def _dealt(self, df: DataFrame) -> DataFrame:
        # Unlike a repartition, a rebalance splits a skewed bucket across several write tasks.
        return df.hint("rebalance", _BUCKET)

    def _buckets_of(self, df: DataFrame) -> list[int]:
        return df.agg(F.collect_set(F.pmod(_HASH, F.lit(self.buckets)))).first()[0]

    def _find(self, key_lookup: LookupTable, before: str | None = None) -> DataFrame:
        entries = self._entries(before)
        cast_keys = (
            F.col(key).try_cast(self._schema[key].dataType) for key in self.bucket_by
        )
        hashes_df = key_lookup.table.select(F.xxhash64(*cast_keys).alias(_HASH))
        merged_df = self._merged(entries, *self._whereabouts(hashes_df))
        return key_lookup.join_to(_drop_tombstones(merged_df), "left_semi")

    def _whereabouts(self, hashes_df: DataFrame) -> tuple[Iterable[int], Column | str]:
        """Return the buckets to scan and the predicate to push down for the given key hashes."""
        hashes = [row[0] for row in hashes_df.take(MAX_LISTED_KEYS + 1)]
        if len(hashes) > MAX_LISTED_KEYS:
            return self._buckets_of(hashes_df), "true"
        return {key_hash % self.buckets for key_hash in hashes}, F.col(_HASH).isin(
            hashes
        )

    def _merged(
        self,
        entries: list[str],
        buckets: Iterable[int],
        predicate: Column | str = "true",
    ) -> DataFrame:
        """Merge pending changes into the given buckets, keeping deleted rows as tombstones."""
        base_df = self._read(self._bucket_folders(entries, buckets))
        base_df = base_df.filter(predicate).filter(~F.col(_DELETED))
        change_dfs = [
            self._read([self._log.folder(entry)])
            .filter(predicate)
            .withColumn("_age", F.lit(-i))
            for i, entry in enumerate(_pending_changes(entries))
        ]
        if not change_dfs:
            return base_df
        latest_df = pending_df = reduce(DataFrame.unionByName, change_dfs)
        if len(change_dfs) > 1:
            latest_df = first_per_group(pending_df, self.keys, ["_age"])
        unchanged_df = lookup(
            base_df, pending_df.select(*self.keys).distinct(), self.keys, "left_anti"
        )
        return unchanged_df.unionByName(latest_df.drop("_age"))

    def _bucket_folders(self, entries: list[str], buckets: Iterable[int]) -> list[str]:
        """Return the latest folder for each bucket, skipping buckets that have none."""
        missing = {f"{_BUCKET}={bucket}" for bucket in (_SCHEMA_BUCKET, *buckets)}
        paths = []
        for entry in reversed(
            [entry for entry in entries if not entry.endswith(".changes")]
        ):
            folder = self._log.folder(entry)
            found = missing.intersection(list_folder(self._log.spark, folder))
            missing = missing - found
            paths = paths + [join_path(folder, n) for n in sorted(found)]
            if not missing or entry.endswith(self._whole):
                break
        return paths

    def _read(self, folders: Iterable[str]) -> DataFrame:
        return self._log.spark.read.schema(self._schema).parquet(*folders)


class AdditiveTable(KeyedTable):
    """A table of totals whose change batches store deltas that are summed on read.

    Updates therefore need no lookup of existing rows. All non-key columns are totals, and a key is
    deleted once its `count` column sums to 0. Rows with the same `bucket_by` values form a group.
    Writes do not shuffle, so the input should already be partitioned by group.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str], count: str, **kwargs
    ):
        super().__init__(spark, path, keys, **kwargs)
        self.count = count
        if self._log.batches and not self._log.batches[0].endswith(self._whole):
            raise ValueError(
                f"{path} holds no table of differences; build it in a new folder"
            )

    def add(self, deltas_df: DataFrame, batch: str) -> None:
        """Add `deltas_df` (one row per key) to the totals. Skip the batch if already applied."""
        self.upsert(deltas_df, batch)

    def groups_changed_by(self, batch: str) -> DataFrame:
        """Return the current rows of the groups changed by `batch`, including hash collisions."""
        hashes_df = (
            self._read([self._log.folder(f"{batch}.changes")]).select(_HASH).distinct()
        )
        changed_hashes = LookupTable(hashes_df, [_HASH])
        partials_df = self._parts(
            self._log.batches, *self._whereabouts(changed_hashes.table)
        )
        return _drop_tombstones(
            self._summed(changed_hashes.join_to(partials_df, "left_semi"))
        )

    @property
    def _whole(self) -> str:
        return f"sums-{self.buckets}"

    def _dealt(self, df: DataFrame) -> DataFrame:
        return df

    def _merged(
        self,
        entries: list[str],
        buckets: Iterable[int],
        predicate: Column | str = "true",
    ) -> DataFrame:
        partials_df = self._parts(entries, buckets, predicate)
        return self._summed(partials_df) if _pending_changes(entries) else partials_df

    def _parts(
        self, entries: list[str], buckets: Iterable[int], predicate: Column | str
    ) -> DataFrame:
        partials_df = self._read(self._bucket_folders(entries, buckets))
        if pending := _pending_changes(entries):
            partials_df = partials_df.unionByName(
                self._read(map(self._log.folder, pending))
            )
        return partials_df.filter(predicate).filter(~F.col(_DELETED))

    def _summed(self, partials_df: DataFrame) -> DataFrame:
        partials_df = partials_df.drop(_DELETED, _HASH)
        sums = [
            F.sum(name).alias(name)
            for name in partials_df.columns
            if name not in self.keys
        ]
        totals_df = aggregate_with_salt(
            partials_df,
            self.bucket_by,
            lambda df: df.groupBy(*self.keys).agg(*sums),
            text=None,
        )
        cast_cols = (
            F.col(field.name).cast(field.dataType) for field in partials_df.schema
        )
        return self._marked(totals_df.select(*cast_cols), F.col(self.count) == 0)


def _drop_tombstones(df: DataFrame) -> DataFrame:
    return df.filter(~F.col(_DELETED)).drop(_DELETED, _HASH)


def _pending_changes(entries: list[str]) -> list[str]:
    """Return the change batches that have not yet been compacted into the buckets."""
    last_base_index = max(
        i for i, entry in enumerate(entries) if not entry.endswith(".changes")
    )
    return entries[last_base_index + 1 :]
