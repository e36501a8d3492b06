"""Document quality scoring with a k-nearest-neighbours (k-NN) classifier.

Texts are vectorized with TF-IDF over words and word shapes, then reduced to a few dimensions with
latent semantic analysis (LSA). The labelled vectors are broadcast. Each block of documents is
multiplied by all of them for an exact search, and votes are weighted by cosine similarity.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm import arrays
from forecourt.llm.blocks import iter_block_slices, with_block_results
from forecourt.llm.texts import flatten_bytes, split_words
from forecourt.llm.tfidf import TfIdf
from forecourt.sources.scratch import stage

FEATURE_BITS = 12

# Maximum documents per block. Bounds the memory used by the dense and similarity matrices.
_BLOCK_ROWS = 256

_SHARDS = 8
_POWER_STEPS = 3


def _build_char_class_table() -> np.ndarray:
    """Map each byte to `a` (lowercase or non-ASCII), `A` (uppercase), `0` (digit) or itself."""
    table = np.arange(256, dtype=np.uint64)
    table[128:] = ord("a")
    for chars in (string.ascii_lowercase, string.ascii_uppercase, string.digits):
        table[list(chars.encode())] = ord(chars[0])
    return table


_CHAR_CLASSES = _build_char_class_table()


@dataclass(frozen=True)
class LatentSpace:
    """An LSA projection whose `basis` spans the top singular vectors of the TF-IDF examples."""

    tfidf: TfIdf
    basis: np.ndarray

    def dense_blocks(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the TF-IDF vectors of `texts` as dense matrices of bounded size."""
        for block in (texts[block_slice] for block_slice in iter_block_slices(texts)):
            for start in range(0, len(block), _BLOCK_ROWS):
                features, values, offsets = self.tfidf.vectors(
                    block[start : start + _BLOCK_ROWS]
                )
                dense = np.zeros((len(offsets) - 1, self.tfidf.size))
                dense[arrays.row_numbers(offsets), features] = values
                yield dense

    def unit_vectors(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield blocks of L2-normalized latent vectors. Texts without words get a zero vector."""
        for dense in self.dense_blocks(texts):
            latent = dense @ self.basis
            yield latent / np.maximum(
                np.linalg.norm(latent, axis=1, keepdims=True), 1e-12
            )


@dataclass(frozen=True)
class QualityModel:
    """A k-NN model over a latent space. `examples` is a broadcast of (vectors, labels)."""

    space: LatentSpace
    examples: Broadcast
    neighbours: int

    def scores(self, texts: pa.Array) -> dict:
        """Compute the `score` column for a block of texts."""
        return {
            "score": np.concatenate(
                list(map(self._vote, self.space.unit_vectors(texts)))
            )
        }

    def _vote(self, vectors: np.ndarray) -> np.ndarray:
        example_vectors, labels = self.examples.value
        scores = np.where(vectors.any(axis=1), 0.5, 0.0)
        if not len(labels):
            return scores
        similarities = vectors @ example_vectors.T
        kth = max(0, len(labels) - self.neighbours)
        thresholds = np.maximum(
            np.partition(similarities, kth, axis=1)[:, [kth]] - 1e-12, 1e-9
        )
        rows, neighbour_indices = np.divmod(
            np.flatnonzero(similarities >= thresholds), len(labels)
        )
        weights = similarities[rows, neighbour_indices]
        total_weight = np.bincount(rows, weights, len(vectors))
        positive_weight = np.bincount(
            rows, weights * labels[neighbour_indices], len(vectors)
        )
        return np.divide(
            positive_weight, total_weight, out=scores, where=total_weight > 0
        ).round(9)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 4_096,
    dimensions: int = 48,
    neighbours: int = 7,
) -> QualityModel:
    """Fit a model on `labels`, which assigns a `quality` of 0 or 1 to some `doc_id`s in `docs`.

    Document frequencies are computed over all of `docs`. The latent space and k-NN examples use at
    most `max_examples` labelled documents, sampled by id hash, to bound the broadcast size. Null
    labels are ignored. Identical texts are deduplicated and their labels averaged.
    """
    tfidf = TfIdf(docs, words_and_shapes, FEATURE_BITS)
    examples = stage(_sample_examples(docs, labels, max_examples))
    initial_basis = np.random.default_rng(0).standard_normal((tfidf.size, dimensions))
    space = LatentSpace(tfidf, initial_basis)
    for _ in range(_POWER_STEPS):
        space = _power_step(space, examples)

    def embed(texts: pa.Array) -> dict:
        return {"vector": [row for block in space.unit_vectors(texts) for row in block]}

    embedded = with_block_results(examples, "text", embed, "vector array<double>").drop(
        "text"
    )
    embedded = embedded.toArrow().sort_by("key")
    vectors = (
        embedded["vector"].combine_chunks().flatten().to_numpy().reshape(-1, dimensions)
    )
    broadcast = docs.sparkSession.sparkContext.broadcast(
        (vectors, embedded["label"].to_numpy())
    )
    return QualityModel(space, broadcast, neighbours)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add `score`, the weighted fraction of the nearest neighbours of `text` that have label 1.

    All examples tied with the k-th neighbour are included. A text that is null or has no words
    scores 0. A text with no similar example scores 0.5, including when the model has no examples.
    """
    return with_block_results(docs, "text", model.scores, "score double")


def words_and_shapes(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield three hashed terms per word: the word, its shape, and the shape bigram ending at it.

    A shape encodes the classes of the first and last bytes, the bucketed length, and whether the
    word repeats the previous one. Shapes capture layout and style across vocabularies and languages.
    """
    words = split_words(texts)
    data, offsets = flatten_bytes(words.values)
    rows = arrays.row_numbers(words.offsets).astype(np.uint32)
    hashes = words.hashes()
    has_previous = np.ones(len(rows), bool)
    has_previous[words.offsets[:-1][words.counts > 0]] = False
    is_repeat = has_previous & (hashes == np.roll(hashes, 1))
    length_buckets = np.minimum(np.diff(offsets) >> 2, 4).view(np.uint64)
    classes = (
        _CHAR_CLASSES[data[offsets[:-1]]] << 16
        | _CHAR_CLASSES[data[offsets[1:] - 1]] << 8
    )
    shapes = classes | length_buckets << 1 | is_repeat
    shape_bigrams = (np.roll(shapes, 1) * has_previous + 1) << 32 | shapes
    for terms in (hashes, arrays.mix64(shapes), arrays.mix64(shape_bigrams)):
        yield rows, (terms >> 32).astype(np.uint32)


def _sample_examples(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Sample at most `limit` distinct texts, each with its mean `label` and a sort `key`."""
    doc_labels = labels.groupBy("doc_id").agg(
        F.avg(F.col("quality").cast("double")).alias("label")
    )
    matched_labels = doc_labels.dropna().join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    texts = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    deduplicated = texts.groupBy("text").agg(F.avg("label").alias("label"))
    return (
        deduplicated.withColumn("key", F.xxhash64("text")).orderBy("key").limit(limit)
    )


def _power_step(space: LatentSpace, examples: DataFrame) -> LatentSpace:
    """Run one step of subspace iteration towards the leading singular vectors of the examples."""

    def multiply_shard(shard: pa.Table) -> pa.Table:
        matrices = space.dense_blocks(shard.sort_by("key")["text"].combine_chunks())
        product = sum(dense.T @ (dense @ space.basis) for dense in matrices)
        return pa.table({"shard": shard["shard"][:1], "product": [product.ravel()]})

    shards = examples.withColumn("shard", F.pmod("key", F.lit(_SHARDS))).groupBy(
        "shard"
    )
    partials = shards.applyInArrow(
        multiply_shard, "shard long, product array<double>"
    ).toArrow()
    products = (
        partials.sort_by("shard")["product"].combine_chunks().flatten().to_numpy()
    )
    # Add a small multiple of the old basis to keep full rank when the examples are rank-deficient.
    total = products.reshape(-1, *space.basis.shape).sum(axis=0) + 1e-9 * space.basis
    return LatentSpace(space.tfidf, np.linalg.qr(total)[0])
