"""Compare block-vectorized computations with per-document reference implementations."""

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import Vectors

from forecourt.learning import mixtures
from forecourt.sources.scratch import materialize

NUM_FEATURES = 200


@pytest.fixture(scope="module")
def documents(spark):
    rng = np.random.default_rng(0)
    term_indices = (
        np.unique(rng.integers(NUM_FEATURES, size=rng.integers(1, 90)))
        for _ in range(300)
    )
    rows = [
        (Vectors.sparse(NUM_FEATURES, indices, rng.integers(1, 9, len(indices))),)
        for indices in term_indices
    ]
    return materialize(spark.createDataFrame(rows, ["features"]).coalesce(2))


def test_clusters_match_spark_ml_kmeans(documents):
    centers, sizes = mixtures._fit_kmeans(
        documents, mixtures._build_blocks(documents), 4, seed=0
    )
    model = KMeans(k=4, seed=0, distanceMeasure="cosine").fit(documents)
    assert centers == pytest.approx(np.array(model.clusterCenters()))
    assert sizes.tolist() == model.summary.clusterSizes


def test_padding_does_not_affect_expected_counts(documents):
    term_topic_probs = np.random.default_rng(1).dirichlet(np.ones(NUM_FEATURES), 3).T
    expected = np.zeros(term_topic_probs.shape)
    for vector, topic_distribution in mixtures.with_topic_distribution(
        documents, term_topic_probs
    ).collect():
        topic_weights = np.ones(3)
        for _ in range(15):
            term_topic_counts = term_topic_probs[vector.indices] * topic_weights
            term_topic_counts *= (vector.values / term_topic_counts.sum(axis=1))[
                :, None
            ]
            topic_weights = term_topic_counts.sum(axis=0) + mixtures.DOCUMENT_PRIOR
        expected[vector.indices] += term_topic_counts
        assert topic_distribution == pytest.approx(topic_weights / topic_weights.sum())
    counts = mixtures._expected_counts(
        mixtures._build_blocks(documents), term_topic_probs
    )
    assert counts == pytest.approx(expected)
