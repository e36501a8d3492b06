"""Hashed TF-IDF vectors, and fold assignment for holding documents out of training."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.arrays import row_sums, run_offsets
from forecourt.llm.blocks import iter_block_slices, limit_arrow_batches

# Maps a block of texts to any number of (row indices, 32-bit term hashes) array pairs.
TermFinder = Callable[[pa.Array], Iterator[tuple[np.ndarray, np.ndarray]]]


def fold(num_folds: int) -> Column:
    """Assign each document to one of `num_folds` folds by the CRC-32 of its ID as a string."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds


class SparseRows(NamedTuple):
    """A sparse matrix in CSR format, with one row per text."""

    features: np.ndarray
    values: np.ndarray
    offsets: np.ndarray


class TfIdf:
    """Converts texts to L2-normalized vectors of `2 ** bits` features, with sublinear TF."""

    def __init__(self, docs: DataFrame, terms: TermFinder, bits: int):
        """Fit the IDF weights from each feature's document frequency across all of `docs`."""
        limit_arrow_batches(docs.sparkSession)
        self.terms = terms
        self.bits = bits
        self.size = 1 << bits
        counts = docs.select("text").mapInArrow(
            self._count_texts, "feature long, texts long"
        )
        counts = counts.groupBy("feature").agg(F.sum("texts").alias("texts")).toArrow()
        doc_freq = np.zeros(self.size + 1)
        doc_freq[counts["feature"].to_numpy()] = counts["texts"].to_numpy()
        self.idf = (1 + np.log((1 + doc_freq[-1]) / (1 + doc_freq[:-1]))).astype(
            np.float32
        )

    def vectors(self, texts: pa.Array) -> SparseRows:
        """Return the TF-IDF vectors of a block of texts. Texts with no terms get a zero vector."""
        features, counts, offsets = self._term_counts(texts)
        values = (1 + np.log(counts, dtype=np.float32)) * self.idf[features]
        norms = np.sqrt(row_sums(values * values, offsets, np.float64)).astype(
            np.float32
        )
        return SparseRows(
            features, values / np.repeat(norms, np.diff(offsets)), offsets
        )

    def _term_counts(self, texts: pa.Array) -> SparseRows:
        # Blocks are small enough to pack the row index and feature index into 32 bits.
        packed = (
            rows << self.bits | term >> (32 - self.bits)
            for rows, term in self.terms(texts)
        )
        keys = np.concatenate(list(packed))
        keys.sort()
        runs = run_offsets(keys)
        keys = keys[runs[:-1]].astype(np.int64)
        offsets = np.searchsorted(keys, np.arange(len(texts) + 1) << self.bits)
        return SparseRows(keys & (self.size - 1), np.diff(runs), offsets)

    def _count_texts(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield a partition's document frequencies; an extra last feature holds its row count."""
        doc_freq = np.zeros(self.size + 1, np.int64)
        for batch in batches:
            doc_freq[-1] += len(batch)
            for block in iter_block_slices(batch["text"]):
                np.add.at(doc_freq, self._term_counts(batch["text"][block]).features, 1)
        features = np.flatnonzero(doc_freq)
        yield pa.record_batch({"feature": features, "texts": doc_freq[features]})
