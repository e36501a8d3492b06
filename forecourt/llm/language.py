"""Language identification using sparse multinomial logistic regression on character n-grams.

Weights are trained with follow-the-regularized-leader (FTRL) and an elastic-net penalty, which
zeroes most of them (McMahan et al., "Ad click prediction: a view from the trenches", 2013).
Each epoch trains on shards of the examples in parallel, then averages their accumulators.
Probabilities are calibrated by temperature scaling on held-out examples.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.llm.arrays import row_sums
from forecourt.llm.blocks import iter_block_slices, with_block_results
from forecourt.llm.frames import filter_by_operator, text_or_empty
from forecourt.llm.texts import as_strings, code_points
from forecourt.llm.tfidf import SparseRows, TfIdf
from forecourt.sources.scratch import stage

UNDETERMINED = "und"

MAX_NGRAM_LENGTH = 3
FEATURE_BITS = 16
MAX_LANGUAGES = 256

_SHARDS = 8
_CALIBRATE_EVERY = 5
_TEMPERATURES = np.geomspace(1 / 32, 32, 201)


@dataclass(frozen=True)
class Ftrl:
    """FTRL optimizer with learning rate `alpha`, smoothing term `beta` and L1/L2 penalties."""

    alpha: float = 2.0
    beta: float = 0.05
    l1: float = 0.01
    l2: float = 0.01
    epochs: int = 3

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute the weights that minimize the regularized loss accumulated in `z` and `n`."""
        thresholded = np.clip(z, -self.l1, self.l1) - z
        return thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(self, state: np.ndarray, vectors: SparseRows, labels: np.ndarray) -> None:
        """Update the `z` and `n` accumulators in `state` in place, one example at a time."""
        for label, (start, end) in zip(labels, pairwise(vectors.offsets), strict=True):
            features = vectors.features[start:end]
            values = vectors.values[start:end]
            z, n = state[:, features]
            weights = self.weights(z, n)
            errors = _softmax(values @ weights)
            errors[label] -= 1
            gradient = np.outer(values, errors)
            updated_n = n + gradient**2
            z += gradient - weights * (np.sqrt(updated_n) - np.sqrt(n)) / self.alpha
            state[:, features] = z, updated_n


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier with one row of `weights` per entry in `languages`."""

    languages: list[str]
    tfidf: TfIdf
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, texts: pa.Array) -> np.ndarray:
        """Return the uncalibrated score of each language for a batch of texts."""
        features, values, offsets = self.tfidf.vectors(texts)
        products = (weights[features] * values for weights in self.weights)
        return np.column_stack(
            [row_sums(product, offsets, np.float64) for product in products]
        )

    def likeliest(self, texts: pa.Array) -> dict:
        """Return `lang_pred` and its calibrated `score` for a batch of texts."""
        probabilities = _softmax(self.logits(texts) / self.temperature)
        predictions = pa.array(self.languages).take(probabilities.argmax(axis=1))
        return {"lang_pred": predictions, "score": probabilities.max(axis=1)}


def fit_language_model(
    docs: DataFrame, examples_per_language: int = 4_000, learner: Ftrl = Ftrl()
) -> LanguageModel:
    """Fit a classifier on documents with a non-null `lang` and at least one letter in `text`.

    Document frequencies use all such documents. The weights and temperature are fitted on at most
    `examples_per_language` distinct, untruncated texts per language, sampled by hash.
    """
    labelled = docs.filter(F.col("lang").isNotNull() & _has_letter())
    labelled = labelled.select(F.col("lang").cast("string"), "text")
    # Duplicates are sampled together, so counting them would undersample their language.
    distinct_counts = labelled.groupBy("lang").agg(F.count_distinct(F.xxhash64("text")))
    sizes = dict(distinct_counts.orderBy("lang").take(MAX_LANGUAGES + 1))
    if len(sizes) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    tfidf = TfIdf(labelled, character_grams, FEATURE_BITS)
    state = np.zeros((2, tfidf.size, len(sizes)), np.float32)
    if not sizes:
        return LanguageModel([], tfidf, state[0].T)

    examples = stage(_sample_examples(labelled, sizes, examples_per_language))
    is_holdout = F.col("turn") % _CALIBRATE_EVERY == 0
    for _ in range(learner.epochs):
        state = _train_epoch(examples.filter(~is_holdout), tfidf, learner, state)
    model = LanguageModel(list(sizes), tfidf, learner.weights(*state).T.copy())
    return replace(
        model, temperature=_fit_temperature(model, examples.filter(is_holdout))
    )


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language of `text` as `lang_pred` and its probability as `score`.

    Texts that are null or contain no letters get `und` with score 0, as do all texts if the model
    has no languages. Ties go to the language that sorts first. Identical texts get the same result.
    """
    if not model.languages:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    scored = with_block_results(
        docs, "text", model.likeliest, "lang_pred string, score double"
    )
    return scored.withColumns(
        {
            "lang_pred": F.when(_has_letter(), F.col("lang_pred")).otherwise(
                UNDETERMINED
            ),
            "score": F.when(_has_letter(), F.col("score")).otherwise(0.0),
        }
    )


def drop_undetermined(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep documents with a language score of at least `min_score`, leaving columns unchanged.

    A model with no languages cannot score texts, so it keeps every text that contains a letter.
    """
    docs_with_letters = docs.filter(_has_letter())
    if not model.languages:
        return docs_with_letters
    predict = partial(predict_languages, model=model)
    return filter_by_operator(docs_with_letters, predict, F.col("score") >= min_score)


def character_grams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices and n-gram hashes of the lowercased, space-padded texts for each n."""
    codes, offsets = code_points([f" {text.lower()} " for text in as_strings(texts)])
    rows = np.repeat(np.arange(len(texts), dtype=np.uint32), np.diff(offsets))
    hashes = np.ones(len(codes) + 1, np.uint32)
    for offset in range(MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] ^ hashes[:-1] >> 15 ^ codes[offset:]) * np.uint32(
            0x9E3779B1
        )
        within_text = rows[offset:] == rows[: len(hashes)]
        yield rows[offset:][within_text], hashes[within_text]


def _has_letter() -> Column:
    return text_or_empty().rlike(r"\p{L}")


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _sample_examples(
    labelled: DataFrame, sizes: dict[str, int], limit: int
) -> DataFrame:
    """Sample up to `limit` texts per language, with class index `label` and row number `turn`."""
    label = F.array_position(F.lit(list(sizes)), F.col("lang")).cast("int") - 1
    fractions = F.lit([limit / size for size in sizes.values()])
    sample_key = F.pmod(F.xxhash64("text"), F.lit(1 << 52)) / (1 << 52)
    encoded = labelled.select(label.alias("label"), "text")
    sampled = encoded.filter(sample_key < F.get(fractions, F.col("label"))).distinct()
    row_number = F.row_number().over(
        Window.partitionBy("label").orderBy(sample_key, "text")
    )
    return sampled.withColumn("turn", row_number).filter(F.col("turn") <= limit)


def _train_epoch(
    examples: DataFrame, tfidf: TfIdf, learner: Ftrl, state: np.ndarray
) -> np.ndarray:
    """Train each shard from `state` with languages interleaved, then average the updates."""

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("turn", "ascending"), ("label", "ascending")])
        texts = shard["text"].combine_chunks()
        labels = shard["label"].to_numpy()
        shard_state = state.copy()
        for block in iter_block_slices(texts):
            learner.learn(shard_state, tfidf.vectors(texts[block]), labels[block])
        delta = (shard_state - state).ravel()
        indices = np.flatnonzero(delta)
        return pa.table(
            {
                "shard": shard["shard"][:1],
                "cells": [indices],
                "change": [delta[indices]],
            }
        )

    shards = examples.withColumn("shard", F.col("turn") % _SHARDS).groupBy("shard")
    updates = shards.applyInArrow(
        train_shard, "shard int, cells array<long>, change array<float>"
    )
    updates = updates.toArrow().sort_by("shard")
    indices, delta = (
        updates[name].combine_chunks().flatten() for name in ("cells", "change")
    )
    mean_delta = np.bincount(indices, delta, state.size) / len(updates)
    return state + mean_delta.astype(np.float32).reshape(state.shape)


def _fit_temperature(model: LanguageModel, examples: DataFrame) -> float:
    """Find the temperature that minimizes log loss. Label smoothing prevents a collapse to zero."""

    def compute_logits(texts: pa.Array) -> dict:
        return {"logits": list(model.logits(texts))}

    scored = with_block_results(
        examples, "text", compute_logits, "logits array<double>"
    )
    scored = scored.select("label", "logits").toArrow()
    n_rows = len(scored)
    n_classes = len(model.languages)
    if not n_rows:
        return model.temperature
    logits = (
        scored["logits"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(n_rows, n_classes)
    )
    targets = (n_rows * np.eye(n_classes)[scored["label"].to_numpy()] + 1) / (
        n_rows + n_classes
    )
    losses = [
        -(targets * np.log(_softmax(logits / t) + 1e-300)).sum() for t in _TEMPERATURES
    ]
    return float(_TEMPERATURES[np.argmin(losses)])
