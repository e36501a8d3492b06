"""Term frequencies, document frequencies and per-term price statistics for descriptions."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.listings import price_band
from forecourt.functions.text import words
from forecourt.market.prices import with_market_price
from forecourt.operators.terms import explode_terms, rank_terms, term_usage
from forecourt.sources.scratch import materialize


def description_vocabulary(listings: DataFrame) -> DataFrame:
    """Return every term with its occurrence count, listing count, city count and rank."""
    vocabulary = (
        term_usage(listings, ["city"])
        .groupBy("term")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            F.sum("num_rows").alias("num_rows"),
            F.count("city").alias("num_cities"),
        )
    )
    return rank_terms(materialize(vocabulary), keys=[])


def term_price_profile(listings: DataFrame, min_rows: int = 20) -> DataFrame:
    """Return the average listing price, price-to-market ratio and days on market per term."""
    with_ratio = with_market_price(listings).withColumn(
        "ratio", F.col("price") / F.col("market_price")
    )
    distinct_words = F.array_distinct(words(F.col("description")))
    return (
        explode_terms(with_ratio, ["price", "ratio", "daysonmarket"], distinct_words)
        .groupBy("term")
        .agg(
            F.count("*").alias("num_rows"),
            F.avg("price").alias("avg_price"),
            F.avg("ratio").alias("avg_price_ratio"),
            F.avg("daysonmarket").alias("avg_days"),
        )
        .filter(F.col("num_rows") >= min_rows)
    )


def approx_frequent_terms(listings: DataFrame, min_support: float = 0.002) -> DataFrame:
    """Estimate frequent terms per band with fixed-size sketches to avoid shuffling the vocabulary.

    The result includes every term with at least `min_support` of the band's occurrences, and none
    with less than half of that. A frequent-items sketch tracking m items has an error of at most
    3.5 / m of all occurrences, so m is chosen to keep the error below a quarter of `min_support`.
    """
    max_items_tracked = math.ceil(16 / min_support)
    num_candidates = math.ceil(2 / min_support)
    terms = explode_terms(
        listings, [price_band().alias("band")], words(F.col("description"))
    )
    sketches = terms.groupBy("band").agg(
        F.expr(f"approx_top_k(term, {num_candidates}, {max_items_tracked})").alias(
            "frequent"
        ),
        F.count("*").alias("band_occurrences"),
    )
    estimates = sketches.select(
        "band",
        F.inline("frequent").alias("term", "approx_occurrences"),
        "band_occurrences",
    )
    return estimates.filter(
        F.col("approx_occurrences") >= 0.75 * min_support * F.col("band_occurrences")
    )
