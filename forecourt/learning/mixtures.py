"""Topic mixture model fitted with full-batch expectation maximization (EM).

This is probabilistic latent semantic analysis with the Dirichlet priors of LDA. Spark's LDA trains
on random samples, and its random initialization often merges two distinct themes into one topic.
Here every iteration uses all documents, and topics are initialized from k-means centers.

Documents of similar length are packed once into dense blocks that all iterations reuse. A block
stays in the CPU cache while the topic weights of its documents converge.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.sources.scratch import materialize

# Pseudocounts added to the document-topic and topic-feature counts, respectively.
DOCUMENT_PRIOR = 0.1
FEATURE_PRIOR = 0.01

_CLUSTERS_PER_TOPIC = 4
_STEPS_PER_DOCUMENT = 15

# Target number of entries per block, and the maximum ratio between document lengths in a block.
_BLOCK_COUNTS = 8192
_BLOCK_SPREAD = 1.25


def fit_topics(
    documents: DataFrame, num_topics: int, num_iterations: int, seed: int
) -> np.ndarray:
    """Fit per-topic feature probabilities from the non-empty sparse count vectors in `features`."""
    blocks = materialize(_build_blocks(documents))
    clusters = _fit_kmeans(documents, blocks, _CLUSTERS_PER_TOPIC * num_topics, seed)
    weights = _init_topics(*clusters, num_topics)
    for _ in range(num_iterations):
        weights = (
            _expected_counts(blocks, weights / weights.sum(axis=0)) + FEATURE_PRIOR
        )
    return weights / weights.sum(axis=0)


def with_topic_distribution(
    documents: DataFrame, topic_matrix: np.ndarray
) -> DataFrame:
    """Add a `shares` column with each document's topic distribution."""
    pack_blocks = _make_block_packer()
    assign_topics = _make_topic_assigner(topic_matrix)
    num_topics = topic_matrix.shape[1]

    @F.arrow_udf("array<double>")
    def infer_topics(features: pa.Array, counts: pa.Array) -> pa.Array:
        distributions = np.full((len(features), num_topics), 1 / num_topics)
        for rows, *block in pack_blocks(features, counts):
            weights = assign_topics(*block).sum(axis=1) + DOCUMENT_PRIOR
            distributions[rows] = (weights / weights.sum(axis=0)).T
        offsets = np.arange(0, distributions.size + 1, num_topics, dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, distributions.ravel())

    vector = F.unwrap_udt("features")
    return documents.withColumn(
        "shares", infer_topics(vector["indices"], vector["values"])
    )


def _fit_kmeans(documents: DataFrame, blocks: DataFrame, k: int, seed: int) -> tuple:
    """Compute the same centers and cluster sizes as Spark's k-means, iterating over the blocks."""
    kmeans = KMeans(k=k, seed=seed, distanceMeasure="cosine")
    centers = np.array(kmeans.fit(documents, {kmeans.maxIter: 0}).clusterCenters())
    for _ in range(kmeans.getMaxIter()):
        sums, sizes = _cluster_sums(blocks, centers)
        previous = _l2_normalize(centers[sizes > 0])
        updated = _l2_normalize(sums[sizes > 0])
        centers[sizes > 0] = updated
        if (1 - (previous * updated).sum(axis=1) <= kmeans.getTol()).all():
            break
    return centers, _cluster_sums(blocks, centers)[1]


def _cluster_sums(
    blocks: DataFrame, centers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sum and count of the normalized document vectors nearest to each center."""
    num_clusters, dim = centers.shape
    unit_centers = np.ascontiguousarray(_l2_normalize(centers).T)

    def accumulate(
        totals: np.ndarray, features: np.ndarray, counts: np.ndarray
    ) -> None:
        counts = counts.astype(float)
        similarity = counts.T.copy()[:, None] @ unit_centers.take(features.T, axis=0)
        nearest = similarity[:, 0].argmax(axis=1)
        normalized = counts / np.linalg.norm(counts, axis=0)
        np.add.at(
            totals.ravel(),
            (nearest * (dim + 1) + features).T.ravel(),
            normalized.T.ravel(),
        )
        totals[:, dim] += np.bincount(nearest, minlength=num_clusters)

    totals = _sum_over_blocks(blocks, accumulate, (num_clusters, dim + 1))
    return totals[:, :dim], totals[:, dim]


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _init_topics(centers: np.ndarray, sizes: np.ndarray, num_topics: int) -> np.ndarray:
    """Initialize topics by greedily selecting large clusters far from those already selected."""
    selected = [sizes.argmax()]
    while len(selected) < num_topics:
        distances = 1 - (centers @ centers[selected].T).max(axis=1)
        selected.append((sizes * distances**2).argmax())
    return (centers[selected] + centers.mean(axis=0)).T


def _build_blocks(documents: DataFrame) -> DataFrame:
    """Pack documents into blocks with a padded `length` and serialized `features` and `counts`."""
    pack_blocks = _make_block_packer()

    def pack_partition(batches):
        for batch in batches:
            blocks = [
                {
                    "length": len(counts),
                    "features": features.tobytes(),
                    "counts": counts.tobytes(),
                }
                for _, features, counts in pack_blocks(*batch.columns)
            ]
            if blocks:
                yield pa.RecordBatch.from_pylist(blocks)

    vectors = documents.select(F.unwrap_udt("features").alias("v")).select(
        "v.indices", "v.values"
    )
    return vectors.mapInArrow(
        pack_partition, "length long, features binary, counts binary"
    )


def _expected_counts(blocks: DataFrame, topic_matrix: np.ndarray) -> np.ndarray:
    """Compute the expected count of each feature in each topic (the E-step)."""
    assign_topics = _make_topic_assigner(topic_matrix)

    def accumulate(
        totals: np.ndarray, features: np.ndarray, counts: np.ndarray
    ) -> None:
        # Sum in document order so that words that always co-occur get exactly equal totals.
        feature_indices = features.T.ravel().astype(np.intp)
        for total, topic_counts in zip(
            totals, assign_topics(features, counts), strict=True
        ):
            total += np.bincount(feature_indices, topic_counts.T.ravel(), len(total))

    return _sum_over_blocks(blocks, accumulate, topic_matrix.T.shape).T


def _sum_over_blocks(
    blocks: DataFrame, accumulate: Callable, shape: tuple[int, int]
) -> np.ndarray:
    """Aggregate every block's features and counts into a matrix of totals using `accumulate`."""

    def sum_partition(batches):
        totals = np.zeros(shape)
        for batch in batches:
            for length, *buffers in zip(*batch.columns, strict=True):
                arrays = (np.frombuffer(buffer.as_py(), np.int32) for buffer in buffers)
                accumulate(
                    totals, *(values.reshape(length.as_py(), -1) for values in arrays)
                )
        nonzero_indices = np.flatnonzero(totals)
        yield pa.record_batch(
            {"cell": nonzero_indices, "total": totals.flat[nonzero_indices]}
        )

    sums = (
        blocks.mapInArrow(sum_partition, "cell long, total double")
        .groupBy("cell")
        .sum("total")
    )
    return np.bincount(*sums.toArrow().columns, np.prod(shape)).reshape(shape)


def _make_block_packer():
    """Return a function that packs a vector batch into blocks of row indices, features and counts.

    Features and counts have one column per document, padded with zero counts.
    """

    # Nested so that it is pickled by value and executors do not need this package installed.
    def pack_blocks(features: pa.Array, counts: pa.Array):
        lengths = features.value_lengths().to_numpy()
        offsets = np.cumsum(lengths) - lengths
        non_empty = np.flatnonzero(lengths)
        features, counts = (
            a.flatten().to_numpy().astype(np.int32) for a in (features, counts)
        )
        buckets = np.floor(np.log(lengths[non_empty]) / np.log(_BLOCK_SPREAD))
        for bucket in np.unique(buckets):
            members = non_empty[buckets == bucket]
            positions = np.arange(lengths[members].max())[:, None]
            num_blocks = min(
                len(members), 1 + len(members) * len(positions) // _BLOCK_COUNTS
            )
            for rows in np.array_split(members, num_blocks):
                indices = offsets[rows] + np.minimum(positions, lengths[rows] - 1)
                yield rows, features[indices], counts[indices] * (
                    positions < lengths[rows]
                )

    return pack_blocks


def _make_topic_assigner(topic_matrix: np.ndarray):
    """Return a function that splits a block's feature counts into expected counts per topic."""
    probs_by_topic = np.ascontiguousarray(topic_matrix.T)

    def assign_topics(features: np.ndarray, counts: np.ndarray) -> np.ndarray:
        term_weights = probs_by_topic.take(features, axis=1)
        counts = counts.astype(float)
        doc_weights = np.ones((len(probs_by_topic), features.shape[1]))
        scale = counts / term_weights.sum(axis=0)
        for _ in range(_STEPS_PER_DOCUMENT - 1):
            doc_weights = (
                doc_weights * np.einsum("twd,wd->td", term_weights, scale)
                + DOCUMENT_PRIOR
            )
            scale = counts / np.einsum("twd,td->wd", term_weights, doc_weights)
        term_weights *= doc_weights[:, None]
        term_weights *= scale
        return term_weights

    return assign_topics
