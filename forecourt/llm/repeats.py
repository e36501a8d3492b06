"""Exact substring deduplication across a corpus, using sharded suffix arrays.

A suffix array of the whole corpus would be many times its size. Instead, each fixed-width window is
anchored on its minimizer (the q-gram with the lowest hash), which identical windows share. A window
with a unique anchor cannot be a duplicate. The remaining windows are merged into candidate segments
and sharded by their anchor's `leader`. Bucket-pointer refinement then finds each shard's duplicates.

A shard too large for one task is split into sub-shards (`piece`) that are sorted separately. Each
emits one 128-bit fingerprint per final bucket, and buckets are joined on that fingerprint. To keep
the fingerprint count low, a frequent q-gram is an anchor only when a window has no alternative. The
shard of a heavily duplicated passage then receives the passage without its many distinct contexts.
"""

import math
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm import arrays
from forecourt.llm.census import sample_hot_fingerprints, find_duplicate_fingerprints
from forecourt.llm.frames import join_lookup, text_or_empty
from forecourt.llm.spans import (
    merge_spans,
    spans_or_empty,
    parts_outside_spans,
    collect_spans,
)
from forecourt.llm.suffixes import bucket_pointers
from forecourt.llm.texts import flatten_bytes
from forecourt.operators.joins import LookupTable, lookup
from forecourt.sources.scratch import materialize_with_metrics, stage

MIN_BYTES = 200

# Windows per chunk when splitting a long text into overlapping chunks.
CHUNK_WINDOWS = 128 << 10

# Target bytes of text per shard, and the size above which a shard is split for sorting.
SHARD_BYTES = 128 << 10
PIECE_BYTES = 1 << 20

# The fraction of texts to sample, and the count in that sample at which a q-gram is frequent.
# These only affect anchor selection, never the results.
SAMPLE_FRACTION = 0.002
MIN_FREQUENT_IN_SAMPLE = 3

_TEXT_KEY = ("doc_id", "text_hash")


def remove_repeats(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Remove every byte covered by a substring of `min_bytes` bytes that occurs more than once.

    `docs` has an integer `doc_id` and a `text`, which is treated as UTF-8 bytes. All occurrences
    are removed, including the first. They may overlap or share a document, but never span two.
    Adds `removed_spans`, the maximal runs of removed bytes, and `kept`, the remaining bytes. `kept`
    is binary because a span may end inside a multi-byte character.

    Null text is treated as empty. Each row is a separate document, even if its id is null or
    duplicated, so duplicate rows count as repeats of each other.
    """
    keys = {"doc_id": F.col("doc_id").cast("bigint"), "text_hash": F.xxhash64("text")}
    data = text_or_empty().cast("binary")
    chunks = _split_into_chunks(
        docs.withColumns(keys).select(*keys, data.alias("text")), min_bytes
    )
    spans = collect_spans(
        _find_repeated_spans(_shard_candidates(chunks, min_bytes), min_bytes),
        _TEXT_KEY,
        "removed_spans",
    )
    joined = join_lookup(docs, spans, may_broadcast=False, **keys)
    joined = joined.withColumn("removed_spans", spans_or_empty("removed_spans"))
    parts = parts_outside_spans(F.col("kept"), F.col("removed_spans")).cast(
        "array<string>"
    )
    return joined.withColumn("kept", data).withColumn(
        "kept", F.concat_ws("", parts).cast("binary")
    )


def _split_into_chunks(texts: DataFrame, width: int) -> DataFrame:
    """Split texts into chunks keyed by `owner`, so that each window is in exactly one chunk."""
    last_window = F.length("text") - width
    offsets = F.explode(F.sequence(F.lit(0), last_window, F.lit(CHUNK_WINDOWS)))
    return (
        texts.filter(last_window >= 0)
        .withColumn("offset", offsets)
        .withColumn(
            "text", F.substring("text", F.col("offset") + 1, CHUNK_WINDOWS + width - 1)
        )
        .withColumn("owner", F.xxhash64(*_TEXT_KEY, "offset"))
    )


def _shard_candidates(chunks: DataFrame, width: int) -> DataFrame:
    """Return the candidate duplicate segments with their `offset`, `shard` and `piece`."""
    anchor_fn = partial(
        anchor_marks, width=width, frequent=_find_frequent_qgrams(chunks, width)
    )
    anchors = find_duplicate_fingerprints(chunks, anchor_fn, ["start", "end"])
    length = F.col("end") - F.col("start") + (width - 1)
    segments, metrics = materialize_with_metrics(
        merge_spans(anchors, ["owner", "leader"]), stage, total=F.sum(length)
    )
    num_shards = math.ceil((metrics["total"] or 1) / SHARD_BYTES)
    segments = segments.withColumn(
        "shard", F.pmod(F.xxhash64("leader"), F.lit(num_shards))
    )
    sizes = segments.groupBy("shard").agg(
        F.ceil(F.sum(length) / PIECE_BYTES).alias("pieces")
    )
    sharded = lookup(segments, sizes.filter(F.col("pieces") > 1), ["shard"], "left")

    piece = F.pmod(F.xxhash64("owner", "start"), F.col("pieces")).alias("piece")
    span = F.struct("shard", piece, "start", length.alias("length"))
    spans_by_chunk = sharded.groupBy("owner").agg(F.collect_list(span).alias("cuts"))

    def extract_segment(span: Column) -> Column:
        offset = (F.col("offset") + span["start"]).alias("offset")
        text = F.substring("text", span["start"] + 1, span["length"]).alias("text")
        return F.struct(
            span["shard"].alias("shard"), span["piece"].alias("piece"), offset, text
        )

    candidate_chunks = LookupTable(
        spans_by_chunk, ["owner"], may_broadcast=False
    ).join_to(chunks)
    return candidate_chunks.select(
        *_TEXT_KEY, F.inline(F.transform("cuts", extract_segment))
    )


def _find_frequent_qgrams(chunks: DataFrame, width: int) -> np.ndarray:
    """Build a boolean table of frequent q-grams, indexed by `_slots`. May have false positives."""

    def hash_qgrams(texts: pa.Array) -> dict[str, np.ndarray]:
        data, offsets = flatten_bytes(texts)
        hashes = _qgram_hashes(data, _qgram_length(width))
        return {"row": arrays.row_numbers(offsets)[: len(hashes)], "hash": hashes}

    hashes = sample_hot_fingerprints(
        chunks, hash_qgrams, SAMPLE_FRACTION, MIN_FREQUENT_IN_SAMPLE
    )[1]["hash"]
    table = np.zeros(16 << len(hashes).bit_length(), bool)
    table[_slots(hashes, table)] = True
    return table


def _find_repeated_spans(segments: DataFrame, width: int) -> DataFrame:
    """Return the text spans that cover exactly the duplicated windows."""

    def sort_piece(piece: pa.Table) -> pa.Table:
        return _sort_piece(piece, width)

    schema = "doc_id long, text_hash long, start long, end long, fingerprint binary, alone boolean"
    spans = stage(segments.groupBy("shard", "piece").applyInArrow(sort_piece, schema))
    buckets = spans.filter(F.col("fingerprint").isNotNull())
    shared_fingerprints = (
        buckets.groupBy("fingerprint").count().filter("count > 1").drop("count")
    )
    shared_spans = lookup(
        buckets.filter("alone"), shared_fingerprints, ["fingerprint"], "left_semi"
    )
    return spans.filter(F.col("fingerprint").isNull()).unionByName(shared_spans)


def _sort_piece(piece: pa.Table, width: int) -> pa.Table:
    """Return duplicate spans within `piece`, plus one window per bucket if its shard was split."""
    data, offsets = flatten_bytes(piece["text"].combine_chunks())
    positions, pointers = bucket_pointers(data, offsets, width)
    is_unique = np.bincount(pointers)[pointers] == 1

    def to_table(rows, starts, ends, fingerprints=None, unique_flags=None) -> pa.Table:
        base_offsets = piece["offset"].to_numpy()[rows]
        nulls = pa.nulls(len(rows))
        return pa.table(
            {
                **{name: piece[name].take(rows) for name in _TEXT_KEY},
                "start": starts + base_offsets,
                "end": ends + base_offsets,
                "fingerprint": pa.array(
                    nulls if unique_flags is None else fingerprints, pa.binary()
                ),
                "alone": pa.array(
                    nulls if unique_flags is None else unique_flags, pa.bool_()
                ),
            }
        )

    spans = to_table(
        *arrays.covered_spans(
            positions[~is_unique], positions[~is_unique] + width, offsets
        )
    )
    if not piece["piece"][0].is_valid:
        return spans
    bucket_heads = np.sort(np.unique(pointers, return_index=True)[1])
    text = data.tobytes()
    head_positions = positions[bucket_heads]
    digests = [
        blake2b(text[i : i + width], digest_size=16).digest()
        for i in head_positions.tolist()
    ]
    rows = np.searchsorted(offsets, head_positions, "right") - 1
    starts = head_positions - offsets[rows]
    return pa.concat_tables(
        [
            spans,
            to_table(rows, starts, starts + width, digests, is_unique[bucket_heads]),
        ]
    )


def anchor_marks(
    texts: pa.Array, width: int, frequent: np.ndarray
) -> dict[str, np.ndarray]:
    """Return window runs [`start`, `end`) sharing an anchor, for `find_duplicate_fingerprints`."""
    data, offsets = flatten_bytes(texts)
    qgram_length = _qgram_length(width)
    hashes = _qgram_hashes(data, qgram_length)
    # Rank infrequent q-grams first, then break ties by hash and position.
    min_ranks = (
        frequent[_slots(hashes, frequent)].astype(np.uint64) << 63 | hashes >> 33 << 32
    )
    min_ranks = min_ranks | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while step := min(covered, width - qgram_length + 1 - covered):
        min_ranks = np.minimum(min_ranks[:-step], min_ranks[step:])
        covered = covered + step

    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    windows = arrays.concat_ranges(offsets[:-1], counts)
    anchors = min_ranks.astype(np.uint32)[windows]
    runs = arrays.run_offsets(anchors)
    first_windows = windows[runs[:-1]]
    last_windows = windows[runs[1:] - 1]
    rows = np.searchsorted(offsets, first_windows, "right") - 1
    hashes = hashes[anchors[runs[:-1]]]

    # Periodic text repeats the same anchor hash. Two records covering the whole run are enough to
    # flag it as a duplicate.
    hash_runs = arrays.run_offsets(rows, hashes)
    num_records = np.minimum(np.diff(hash_runs), 2)
    first = np.repeat(hash_runs[:-1], num_records)
    last = np.repeat(hash_runs[1:] - 1, num_records)
    base_offsets = offsets[rows[first]]
    return {
        "row": rows[first],
        "hash": arrays.mix64(hashes[first]),
        "start": (first_windows[first] - base_offsets).astype(np.int32),
        "end": (last_windows[last] + 1 - base_offsets).astype(np.int32),
    }


def _slots(hashes: np.ndarray, table: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & (len(table) - 1)


def _qgram_length(width: int) -> int:
    """Choose the q-gram length. Longer q-grams give fewer chance matches but more anchors."""
    return max(1, 2 * width // 5)


def _qgram_hashes(data: np.ndarray, qgram_length: int) -> np.ndarray:
    """Hash the `qgram_length` bytes starting at each position."""
    length = min(8, qgram_length)
    hashes = arrays.mix64(arrays.uint64_windows(data) >> (8 * (8 - length)))
    while step := min(length, qgram_length - length):
        left = hashes[:-step]
        hashes = (left ^ (left >> 29)) * arrays.GOLDEN_GAMMA + hashes[step:]
        length = length + step
    return hashes
