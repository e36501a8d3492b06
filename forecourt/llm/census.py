"""Find duplicate fingerprints in a corpus and the documents that share them.

There is about one hash per word, and most are unique. One row per hash would be larger than the
corpus, so hashes are shuffled in packed arrays, each hash reduced to a bucket id and a 32-bit key.
Hashes that collide on both are treated as equal. This can only cause false positives, so callers
use the result to prune texts and group the candidates, then compare the texts themselves.

A large corpus has more buckets than a batch of texts has hashes, which would leave one hash per
packed row. Hashes are therefore radix-partitioned: first by bucket range, then by narrower ranges.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.arrays import mix64, concat_ranges, run_offsets
from forecourt.llm.blocks import (
    ARROW_BATCH_BYTES,
    BLOCK_BYTES,
    iter_block_slices,
    limit_arrow_batches,
)
from forecourt.llm.texts import unflatten_bytes, flatten_bytes

MARKS_PER_BUCKET = 500_000

# Bucket id bits that each shuffle partitions by. This bounds the packed rows produced per batch.
RADIX_BITS = 14

# Hot hashes (frequent in a sample) are known duplicates and need not be shuffled to one bucket.
# Sampling only affects how a hash is routed; every hash of every text is still processed.
SAMPLE_FRACTION = 0.01
MIN_HOT_IN_SAMPLE = 16
MAX_HOT_HASHES = 500_000

# Maps a block of texts to `row`, `hash` and any 32-bit detail columns, one entry per fingerprint.
Fingerprinter = Callable[[pa.Array], dict[str, np.ndarray]]

# Types of the packed columns that are not int32.
_PACKED_TYPES = {"key": np.uint32, "owner": np.int64}


def find_duplicate_fingerprints(
    texts: DataFrame, marker: Fingerprinter, detail_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row for each fingerprint whose hash occurs more than once.

    `texts` has a bigint `owner` and a `text`. The result has the fingerprint's `owner` and
    `detail_cols`, plus two columns that are constant per hash: `leader`, one of its owners, and
    `commonness`, the log2 of its approximate count. The leader is the lowest owner seen, so a
    passage shared by the same texts has the same leader throughout.
    """
    spark = texts.sparkSession
    texts = texts.select("owner", "text")
    total, hot = sample_hot_fingerprints(
        texts, marker, SAMPLE_FRACTION, MIN_HOT_IN_SAMPLE
    )
    buckets = max(spark.sparkContext.defaultParallelism, total // MARKS_PER_BUCKET + 1)
    hot = spark.sparkContext.broadcast(hot)

    shifts = [*range((buckets - 1).bit_length() - RADIX_BITS, 0, -RADIX_BITS), 0]
    pack = partial(_pack, marker, hot, buckets, shifts[0])
    packed_df = texts.mapInArrow(pack, _pack_schema(detail_cols, shifts[0]))
    for shift, next_shift in pairwise(shifts):
        packed_df = _repartition_packs(packed_df, detail_cols, shift, next_shift)
    result_fields = [
        "owner bigint",
        *(f"{name} int" for name in detail_cols),
        "leader bigint, commonness int",
    ]

    def find_duplicates(bucket: pa.Table) -> pa.Table:
        return _find_bucket_duplicates(bucket, detail_cols, hot)

    # Buckets are equally sized, so round-robin assignment balances better than hash partitioning.
    num_partitions = min(buckets, int(spark.conf.get("spark.sql.shuffle.partitions")))
    by_bucket = packed_df.repartitionById(num_partitions, "bucket").groupBy("bucket")
    return by_bucket.applyInArrow(find_duplicates, ", ".join(result_fields))


def sample_hot_fingerprints(
    texts: DataFrame, marker: Fingerprinter, fraction: float, min_count: int
) -> tuple[int, dict[str, np.ndarray]]:
    """Sample a `fraction` of the texts to estimate the total fingerprint count and find hot hashes.

    Hot hashes are the `MAX_HOT_HASHES` most frequent of those sampled at least `min_count` times.
    They are returned as parallel arrays: `hash` (sorted), estimated `count` and `leader`.
    """

    def emit_hash_rows(batches):
        for fingerprints in _iter_fingerprints(marker, batches, BLOCK_BYTES):
            yield pa.record_batch(
                {
                    "hash": fingerprints["hash"].view(np.int64),
                    "owner": fingerprints["owner"],
                }
            )

    limit_arrow_batches(texts.sparkSession)
    sample_df = texts.select("owner", "text").sample(fraction, seed=0)
    hashes = sample_df.mapInArrow(emit_hash_rows, "hash long, owner long").rollup(
        "hash"
    )
    counts_df = hashes.agg(F.count("*").alias("seen"), F.min("owner").alias("leader"))
    top = counts_df.filter(F.col("seen") >= min_count).orderBy(F.desc("seen"), "hash")
    top = top.limit(MAX_HOT_HASHES + 1).toArrow()

    # The first row is the rollup's grand total.
    estimates = (top["seen"].to_numpy() / fraction).astype(np.int64)
    hashes = top["hash"][1:].to_numpy().astype(np.int64).view(np.uint64)
    hot = {
        "hash": hashes,
        "count": estimates[1:],
        "leader": top["leader"][1:].to_numpy(),
    }
    order = np.argsort(hashes)
    return int(estimates[:1].sum()), {
        name: values[order] for name, values in hot.items()
    }


def _iter_fingerprints(
    marker: Fingerprinter, batches, size: int
) -> Iterator[dict[str, np.ndarray]]:
    """Yield fingerprints for about `size` bytes of text at a time, replacing `row` with `owner`."""
    for batch in batches:
        for chunk in (batch[part] for part in iter_block_slices(batch["text"], size)):
            results = []
            for block in iter_block_slices(chunk["text"]):
                fingerprints = marker(chunk["text"][block])
                owners = chunk["owner"][block].to_numpy()[fingerprints.pop("row")]
                results.append({"owner": owners, **fingerprints})
            yield {
                name: np.concatenate([fingerprints[name] for fingerprints in results])
                for name in results[0]
            }


def _pack(
    marker: Fingerprinter, hot: Broadcast, buckets: int, shift: int, batches
) -> Iterator[pa.RecordBatch]:
    """Yield packed fingerprints per batch. Hot hashes are routed by owner to negative buckets."""
    hot_hashes = hot.value["hash"]
    maybe_hot = np.zeros(1 << 22, bool)
    maybe_hot[hot_hashes >> 42] = True
    for fingerprints in _iter_fingerprints(marker, batches, ARROW_BATCH_BYTES):
        hashes = fingerprints.pop("hash")
        key = hashes.astype(np.uint32)
        bucket = ((hashes >> 32) * np.uint64(buckets) >> 32).astype(np.int32)

        candidates = np.flatnonzero(maybe_hot[hashes >> 42])
        positions = np.searchsorted(hot_hashes, hashes[candidates], "right") - 1
        is_hot = hot_hashes[positions] == hashes[candidates]
        hot_indices = candidates[is_hot]
        key[hot_indices] = positions[is_hot]
        bucket[hot_indices] = -1 - (
            mix64(fingerprints["owner"][hot_indices].view(np.uint64)) % buckets
        ).view(np.int64)
        yield _pack_fingerprints({"key": key, **fingerprints}, bucket, shift)


def _repartition_packs(
    packed_df: DataFrame, detail_cols: Sequence[str], shift: int, next_shift: int
) -> DataFrame:
    """Shuffle each range of `2 ** shift` buckets in bucket-sized groups and subdivide the range."""

    def repack(packs: pa.Table) -> pa.Table:
        fingerprints = {
            name: _unpack_column(packs, name) for name in ("key", "owner", *detail_cols)
        }
        return pa.Table.from_batches(
            [
                _pack_fingerprints(
                    fingerprints, _unpack_column(packs, "target"), next_shift
                )
            ]
        )

    # Salt by partition id, which is stable across task retries even if batch boundaries change.
    salt = F.pmod(F.xxhash64("bucket", F.spark_partition_id()), F.lit(1 << shift))
    salted_groups = packed_df.withColumn("piece", salt).groupBy("bucket", "piece")
    return salted_groups.applyInArrow(repack, _pack_schema(detail_cols, next_shift))


def _pack_schema(detail_cols: Sequence[str], shift: int) -> str:
    names = ["key", "owner", *detail_cols, *(["target"] if shift else [])]
    return ", ".join(["bucket int", *(f"{name} binary" for name in names)])


def _pack_fingerprints(
    fingerprints: dict[str, np.ndarray], bucket: np.ndarray, shift: int
) -> pa.RecordBatch:
    """Pack one row per `2 ** shift` buckets. If `shift` > 0, `target` holds the final buckets."""
    if shift:
        fingerprints, bucket = {**fingerprints, "target": bucket}, bucket >> shift
    min_dtype = np.min_scalar_type(-1 - int(np.abs(bucket).max(initial=0)))
    order = np.argsort(bucket.astype(min_dtype), kind="stable")
    offsets = run_offsets(bucket[order])
    packs = {
        name: _pack_column(values[order], offsets)
        for name, values in fingerprints.items()
    }
    return pa.record_batch({"bucket": bucket[order[offsets[:-1]]], **packs})


def _byte_plane_indices(offsets: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """Yield each byte plane's indices. A packed row stores all first bytes, then all second, etc.

    Adjacent owner ids differ only in their low bytes, so the rest compress well in the shuffle.
    """
    sizes = np.diff(offsets)
    indices = concat_ranges(offsets[:-1] * width, sizes)
    stride = np.repeat(sizes, sizes)
    for _ in range(width):
        yield indices
        indices += stride


def _pack_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    width = values.itemsize
    data = np.empty(values.nbytes, np.uint8)
    for byte, indices in enumerate(_byte_plane_indices(offsets, width)):
        data[indices] = values.view(np.uint8)[byte::width]
    return unflatten_bytes(data, offsets * width).cast(pa.binary())


def _unpack_column(packs: pa.Table, name: str) -> np.ndarray:
    data, offsets = flatten_bytes(packs[name].combine_chunks())
    dtype = np.dtype(_PACKED_TYPES.get(name, np.int32))
    width = dtype.itemsize
    values = np.empty_like(data)
    for byte, indices in enumerate(_byte_plane_indices(offsets // width, width)):
        values[byte::width] = data[indices]
    return values.view(dtype)


def _find_bucket_duplicates(
    bucket: pa.Table, detail_cols: Sequence[str], hot: Broadcast
) -> pa.Table:
    keys = _unpack_column(bucket, "key")
    owners = _unpack_column(bucket, "owner")
    if bucket["bucket"][0].as_py() < 0:
        duplicates, counts, leaders = (
            slice(None),
            hot.value["count"][keys],
            hot.value["leader"][keys],
        )
    else:
        sorted_pairs = np.sort(keys.astype(np.int64) << 32 | np.arange(len(keys)))
        order = sorted_pairs & 0xFFFFFFFF
        runs = run_offsets(sorted_pairs >> 32)
        sizes = np.diff(runs)
        is_duplicate = sizes > 1
        duplicates = order[np.repeat(is_duplicate, sizes)]
        min_owners = np.minimum.reduceat(owners[order], runs[:-1])
        counts, leaders = (
            np.repeat(values[is_duplicate], sizes[is_duplicate])
            for values in (sizes, min_owners)
        )
    return pa.table(
        {
            "owner": owners[duplicates],
            **{name: _unpack_column(bucket, name)[duplicates] for name in detail_cols},
            "leader": leaders,
            "commonness": np.log2(counts).astype(np.int32),
        }
    )
