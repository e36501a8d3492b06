"""Benchmark decontamination using word-level Wu-Manber multi-pattern search.

The patterns are the sliding word windows (n-grams) of the benchmark items. The search inspects the
last block of words in each candidate window. A shift table gives the number of positions that can
safely be skipped; when the shift is zero, the block's hash bucket lists the patterns to verify.
(Wu and Manber, "A fast algorithm for multi-pattern searching", 1994.)
"""

import math
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm import arrays
from forecourt.llm.blocks import with_block_results
from forecourt.llm.frames import join_lookup, content_hash, filter_by_operator
from forecourt.llm.spans import SPANS, spans_or_empty, collect_spans, total_length
from forecourt.llm.texts import Words, split_words
from forecourt.sources.scratch import stage

# Words consist of ASCII alphanumerics and any non-ASCII characters.
SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())

WINDOW_WORDS = 10

# Benchmark text per shard. The index sent to the executors is about ten times this size.
MAX_SHARD_BYTES = 8 << 20

# Words scanned by each cursor in the vectorized search over a batch of texts.
_LANE_WORDS = 128


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    max_shard_bytes: int = MAX_SHARD_BYTES,
) -> DataFrame:
    """Annotate each document with the word spans that match a benchmark window.

    `benchmark` has `item_id` and `text`. ASCII letters are lowercased, and an item shorter than
    `window` words forms a single window. Adds `n_words`, `hit_spans` (word offsets), `n_hit` and
    `item_ids`, the distinct ids of the matched items as sorted strings.

    Null or empty text has no words in either input. Items with a null id produce matches but are
    omitted from `item_ids`. Duplicate documents each get a result; duplicate items count once. A
    benchmark larger than `max_shard_bytes` is sharded, with one scan of the documents per shard.
    """
    items = benchmark.select(F.col("item_id").cast("string"), "text").distinct()
    n_bytes = items.agg(
        F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))
    ).first()[0]
    n_shards = math.ceil((n_bytes or 1) / max_shard_bytes)
    result = (
        _search_benchmark(docs, items, window)
        if n_shards == 1
        else _search_sharded(docs, items, window, n_shards)
    )
    return result.withColumn("n_hit", total_length(F.col("hit_spans")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop documents flagged by `find_contamination`, leaving all columns unchanged."""
    search = partial(find_contamination, benchmark=benchmark, **options)
    return filter_by_operator(docs, search, F.col("n_hit") == 0)


def _search_benchmark(docs: DataFrame, items: DataFrame, window: int) -> DataFrame:
    schema = f"n_words bigint, hit_spans {SPANS}, item_ids array<string>"
    return with_block_results(
        docs, "text", BenchmarkIndex(items.toArrow(), window).search, schema
    )


def _search_sharded(
    docs: DataFrame, items: DataFrame, window: int, n_shards: int
) -> DataFrame:
    def search_shard(shard: int) -> DataFrame:
        shard_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards)) == shard
        )
        shard_hits = _search_benchmark(docs.select("text"), shard_items, window).filter(
            F.size("hit_spans") > 0
        )
        text_hash = content_hash().alias("blob")
        return stage(shard_hits.select(text_hash, "hit_spans", "item_ids").distinct())

    hits = reduce(DataFrame.unionByName, map(search_shard, range(n_shards)))
    spans = collect_spans(
        hits.select("blob", F.inline("hit_spans")), ["blob"], "hit_spans"
    )
    ids = F.sort_array(F.array_distinct(F.flatten(F.collect_list("item_ids"))))
    merged_hits = spans.join(hits.groupBy("blob").agg(ids.alias("item_ids")), "blob")
    result = join_lookup(docs, merged_hits, blob=content_hash())
    result = result.withColumns(
        {name: spans_or_empty(name) for name in ("hit_spans", "item_ids")}
    )
    return with_block_results(result, "text", _count_words, "n_words bigint")


def _words(texts: pa.Array) -> Words:
    return split_words(texts, SEPARATORS, lower=True)


def _count_words(texts: pa.Array) -> dict:
    return {"n_words": _words(texts).counts}


class BenchmarkIndex:
    """Search index over benchmark items, with one table per window length to keep shifts large."""

    def __init__(self, items: pa.Table, window: int):
        words = _words(items["text"].combine_chunks())
        self.item_ids = pc.unique(items["item_id"]).drop_null().sort()
        item_indices = pc.index_in(items["item_id"], self.item_ids).fill_null(
            len(self.item_ids)
        )
        hashes = words.hashes()
        ids = words.ids()
        lengths = np.minimum(words.counts, window)
        self.tables = []
        for length in np.unique(lengths[lengths > 0]).tolist():
            item_rows = np.flatnonzero(lengths == length)
            window_counts = words.counts[item_rows] - length + 1
            starts = arrays.concat_ranges(words.offsets[item_rows], window_counts)
            window_items = np.repeat(item_indices.to_numpy()[item_rows], window_counts)
            self.tables.append(
                WindowTable(words.values, hashes, ids, starts, window_items, length)
            )

    def search(self, texts: pa.Array) -> dict:
        """Return `n_words`, `hit_spans` and `item_ids` for a batch of texts."""
        words = _words(texts)
        hashes = words.hashes()
        starts, ends, row_item_keys = ([np.empty(0, np.int64)] for _ in range(3))
        for table in self.tables:
            rows, match_starts, patterns = table.occurrences(words, hashes)
            starts.append(match_starts)
            ends.append(match_starts + table.length)
            row_item_keys.append(table.items_of(rows, patterns))

        starts = np.concatenate(starts)
        ends = np.concatenate(ends)
        order = np.argsort(starts)
        rows, *bounds = arrays.covered_spans(starts[order], ends[order], words.offsets)
        spans = pa.StructArray.from_arrays(bounds, ["start", "end"])
        hit_rows, item_indices = np.divmod(
            np.unique(np.concatenate(row_item_keys)), 1 << 32
        )
        has_id = item_indices < len(self.item_ids)
        item_ids = self.item_ids.take(item_indices[has_id])
        return {
            "n_words": words.counts,
            "hit_spans": arrays.to_list_array(spans, rows, len(texts)),
            "item_ids": arrays.to_list_array(item_ids, hit_rows[has_id], len(texts)),
        }


class WindowTable:
    """Wu-Manber shift table and hash buckets for the distinct windows of a given `length`."""

    def __init__(self, words: pa.Array, hashes, ids, starts, item_indices, length: int):
        self.words, self.length = words, length
        self.block = min(3, math.ceil(length / 3))
        window_ids = arrays.sequence_ids(ids, length)[starts]
        _, first_indices, patterns = np.unique(
            window_ids, return_index=True, return_inverse=True
        )
        self.starts = starts[first_indices]
        self.sources = np.unique(patterns << 32 | item_indices)

        self.bits = max(12, (16 * len(first_indices)).bit_length())
        max_shift = length - self.block + 1
        self.shifts = np.full(1 << self.bits, max_shift, np.min_scalar_type(max_shift))
        for offset in range(max_shift):
            self.shifts[self._slots(hashes, self.starts + offset)] = (
                max_shift - 1 - offset
            )

        keys = self._bucket_keys(hashes, self.starts)
        self.bucketed = np.argsort(keys)
        self.keys = keys[self.bucketed]

    def occurrences(self, words: Words, hashes: np.ndarray) -> tuple:
        """Return the row index, starting word offset and pattern index of every match."""
        starts = self._unshiftable(hashes)
        rows = np.searchsorted(words.offsets, starts, "right") - 1
        within_text = starts + self.length <= words.offsets[rows + 1]
        rows = rows[within_text]
        starts = starts[within_text]

        keys = self._bucket_keys(hashes, starts)
        bucket_starts = np.searchsorted(self.keys, keys)
        candidate_counts = np.searchsorted(self.keys, keys, "right") - bucket_starts
        rows = np.repeat(rows, candidate_counts)
        starts = np.repeat(starts, candidate_counts)
        patterns = self.bucketed[arrays.concat_ranges(bucket_starts, candidate_counts)]

        is_match = np.ones(len(starts), bool)
        for offset in range(self.length):
            expected = self.words.take(self.starts[patterns] + offset)
            word_matches = pc.equal(words.values.take(starts + offset), expected)
            is_match &= word_matches.to_numpy(zero_copy_only=False)
        return rows[is_match], starts[is_match], patterns[is_match]

    def items_of(self, rows: np.ndarray, patterns: np.ndarray) -> np.ndarray:
        """Return packed `row << 32 | item` keys for the items whose patterns match each row."""
        rows, patterns = np.divmod(np.unique(rows << 32 | patterns), 1 << 32)
        starts = np.searchsorted(self.sources, patterns << 32)
        counts = np.searchsorted(self.sources, (patterns + 1) << 32) - starts
        item_indices = self.sources[arrays.concat_ranges(starts, counts)] & 0xFFFFFFFF
        return np.repeat(rows, counts) << 32 | item_indices

    def _unshiftable(self, hashes: np.ndarray) -> np.ndarray:
        """Return candidate match starts: the visited positions whose shift is zero."""
        n_positions = len(hashes) - self.length + 1
        cursors = np.arange(0, n_positions, _LANE_WORDS)
        limits = np.minimum(cursors + _LANE_WORDS, n_positions)
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[
                self._slots(hashes, cursors + self.length - self.block)
            ]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < limits
            cursors = cursors[is_active]
            limits = limits[is_active]
        return np.concatenate(candidates)

    def _slots(self, hashes: np.ndarray, block_starts: np.ndarray) -> np.ndarray:
        return arrays.sequence_hashes(hashes, block_starts, self.block) >> (
            64 - self.bits
        )

    def _bucket_keys(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Pack the bucket of each window's last block and the hash of its prefix into one key."""
        prefix_length = self.length - self.block
        prefix_hashes = arrays.sequence_hashes(hashes, starts, prefix_length) >> 32
        return self._slots(hashes, starts + prefix_length) << 32 | prefix_hashes
