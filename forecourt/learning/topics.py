"""Topic modeling of listing descriptions, with topic weights per city and price band."""

import numpy as np
from pyspark.ml.feature import HashingTF, StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.listings import price_band
from forecourt.functions.text import WORD, null_to_empty
from forecourt.learning.mixtures import fit_topics, with_topic_distribution
from forecourt.operators.terms import explode_terms
from forecourt.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

TOP_TERMS = 10


def description_topics(
    listings: DataFrame,
    topics: int = 8,
    passes: int = 12,
    features: int = 1 << 15,
    seed: int = 0,
) -> DataFrame:
    """Fit a topic model on all descriptions and compute topic weights per city and price band.

    Each of the `passes` processes every description, regardless of input size. Words are hashed
    into `features` buckets, which bounds the model size without truncating the vocabulary.

    Returns one row per city, band and `topic`, labeled with its `top_terms`. `weight` is the mean
    topic proportion over the group's `num_auto` descriptions; a group's weights sum to 1.
    `num_unweighed` counts the group's other listings, which have no words left after filtering.
    """
    stop_words = StopWordsRemover.loadDefaultStopWords("english")
    words = F.filter(_words(), lambda word: ~word.isin(stop_words)).alias("words")
    tokens_df, num_docs = materialize_with_count(
        listings.select("city", price_band().alias("band"), words)
    )
    doc_terms_df = explode_terms(tokens_df, [], F.array_distinct("words"))
    doc_freq_df = materialize(doc_terms_df.groupBy("term").count())
    # Safe to collect: the number of such terms is less than twice the mean description length.
    common_terms = [
        row["term"]
        for row in doc_freq_df.filter(2 * F.col("count") > num_docs).collect()
    ]
    content_words = F.filter("words", lambda word: ~word.isin(common_terms)).alias(
        "words"
    )

    hasher = HashingTF(inputCol="words", outputCol="features", numFeatures=features)
    vectors_df = hasher.transform(tokens_df.select("city", "band", content_words))
    has_words = F.size(_active_feature_indices()) > 0
    docs_df, metrics = materialize_with_metrics(
        vectors_df.drop("words"), any=F.bool_or(has_words)
    )

    distribution = F.array_repeat(F.lit(0.0), topics)
    labels = [""] * topics
    if metrics["any"]:
        term_probs = fit_topics(docs_df.filter(has_words), topics, passes, seed)
        terms_df = doc_freq_df.filter(~F.col("term").isin(common_terms)).withColumn(
            "words", F.array("term")
        )
        docs_df = with_topic_distribution(docs_df, term_probs)
        distribution = F.col("shares")
        labels = _topic_labels(term_probs, hasher.transform(terms_df))

    doc_topics_df = docs_df.select(
        "city",
        "band",
        has_words.alias("weighed"),
        F.posexplode(distribution).alias("topic", "share"),
    )
    top_terms = F.get(F.lit(labels), F.col("topic")).alias("top_terms")
    weights_df = doc_topics_df.groupBy("city", "band", "topic").agg(
        F.count_if("weighed").alias("num_auto"),
        F.count_if(~F.col("weighed")).alias("num_unweighed"),
        F.avg(F.when(F.col("weighed"), F.col("share"))).alias("weight"),
    )
    return weights_df.select(
        "city", "band", "topic", top_terms, "num_auto", "num_unweighed", "weight"
    )


def _words() -> Column:
    """Tokenize the description into words of three or more letters, skipping numbers and codes."""
    # The second alternative consumes any other token whole, leaving the capture group empty.
    pattern = rf"(\p{{L}}{{3,}}+)(?![{WORD}])|[{WORD}]++"
    text = F.lower(null_to_empty(F.col("description")))
    return F.array_remove(F.regexp_extract_all(text, F.lit(pattern), 1), "")


def _active_feature_indices() -> Column:
    return F.unwrap_udt("features")["indices"]


def _topic_labels(term_probs: np.ndarray, terms_df: DataFrame) -> list[str]:
    """Label each topic by its top features, using the most common term that hashes to each."""
    top_features = np.argsort(-term_probs.T)[:, :TOP_TERMS].tolist()
    hashed_df = terms_df.withColumn("feature", _active_feature_indices()[0])
    top_terms_df = hashed_df.filter(
        F.col("feature").isin([n for topic in top_features for n in topic])
    )
    names = dict(
        top_terms_df.groupBy("feature")
        .agg(F.max(F.struct("count", "term"))["term"])
        .collect()
    )
    return [" ".join(names[n] for n in topic if n in names) for topic in top_features]
