"""Compute term frequencies per group.

Counts are stored as (group, term) rows rather than one map per group, so they can spill to disk and
large groups are distributed by term. Two optimizations keep the aggregation cheap:

- Text is first split on spaces, which every tokenizer treats as a boundary. The tokenizer's
  expensive regex then runs once per distinct raw token instead of over the full text.
- With thousands of groups, a scan task sees each (group, term) only once or twice, so its partial
  aggregates are larger than its input. In that case, call `repartition_with_salt` first.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.text import Tokenizer, null_to_empty, words
from forecourt.operators.filters import with_columns_no_inline
from forecourt.operators.ordered import walk_groups
from forecourt.operators.ranking import collect_ranked, top_per_group
from forecourt.operators.skew import repartition_with_salt

# Marks the listing totals row in term stats. Real terms never contain a space, so none can collide.
LISTING_SENTINEL_TERM = " "
TERM_STATS_MEASURES = ("occurrences", "days_sum", "days_count")


def explode_terms(
    df: DataFrame, keys: Sequence[Column | str], tokens: Column
) -> DataFrame:
    """Explode `tokens` into rows of `keys` and `term`, dropping rows with no tokens."""
    return df.select(*keys, F.explode(tokens).alias("term"))


def filter_terms(terms_df: DataFrame, min_length: int) -> DataFrame:
    """Drop terms with fewer than `min_length` characters."""
    return terms_df.filter(F.length("term") >= min_length)


def raw_token_frequencies(listings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the `occurrences` of each space-delimited description token (`piece`) per group."""
    raw_tokens_df = listings.select(
        *keys, F.explode(F.split("description", " ")).alias("piece")
    )
    return raw_tokens_df.groupBy(*keys, "piece").agg(F.count("*").alias("occurrences"))


def term_frequencies(
    listings: DataFrame, keys: Sequence[str], tokenizer: Tokenizer = words
) -> DataFrame:
    """Count the `occurrences` of each description `term` per group."""
    raw_counts_df = raw_token_frequencies(listings, keys)
    terms_df = explode_terms(
        raw_counts_df, [*keys, "occurrences"], tokenizer(F.col("piece"))
    )
    return terms_df.groupBy(*keys, "term").agg(
        F.sum("occurrences").alias("occurrences")
    )


def term_usage(listings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute term frequency (`occurrences`) and document frequency (`num_rows`) per group."""
    repartitioned_df = repartition_with_salt(
        listings.select(*keys, "description"), keys
    )
    # In a sorted array a word's first occurrence is the one that differs from its predecessor.
    tokenized_df = with_columns_no_inline(
        repartitioned_df, {"_words": F.sort_array(words(F.col("description")))}
    )
    terms_df = tokenized_df.select(
        *keys, "_words", F.posexplode("_words").alias("_index", "term")
    )
    is_duplicate = F.col("term").eqNullSafe(F.get("_words", F.col("_index") - 1))
    return terms_df.groupBy(*keys, "term").agg(
        F.count("*").alias("occurrences"), F.count_if(~is_duplicate).alias("num_rows")
    )


def top_terms(frequencies_df: DataFrame, keys: Sequence[str], k: int = 3) -> DataFrame:
    """Return the `k` most frequent terms per group with `term_rank`, ties by ascending term."""
    return top_per_group(
        frequencies_df, keys, [F.desc("occurrences"), "term"], k, "term_rank"
    )


def rank_terms(frequencies_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rank all terms per group in the same order as `top_terms`, regardless of group size."""
    with_sort_key_df = frequencies_df.withColumn("_rarity", -F.col("occurrences"))
    ranked_df = walk_groups(
        with_sort_key_df, keys, ["_rarity", "term"], running={"term_rank": F.lit(1)}
    )
    return ranked_df.drop("_rarity")


def top_term_lists(
    frequencies_df: DataFrame, keys: Sequence[str], k: int = 3
) -> DataFrame:
    """Return one row per group with space-separated `top_terms`, most frequent first."""
    joined_terms = F.array_join(collect_ranked("term_rank", "term"), " ")
    return (
        top_terms(frequencies_df, keys, k)
        .groupBy(*keys)
        .agg(joined_terms.alias("top_terms"))
    )


def attach_top_terms(
    summary_df: DataFrame,
    listings: DataFrame,
    keys: Sequence[str],
    how: str,
    k: int = 3,
) -> DataFrame:
    """Join each group's `top_terms` from `listings` to `summary_df`, which has one row per group.

    A left join keeps groups with no terms and an inner join drops them. Null join keys never match.
    """
    frequencies_df = term_frequencies(
        repartition_with_salt(listings.select(*keys, "description"), keys), keys
    )
    return summary_df.join(top_term_lists(frequencies_df, keys, k), list(keys), how)


def compute_term_stats(
    listings: DataFrame,
    keys: Sequence[str],
    tokenizer: Tokenizer = words,
    weight: Column | None = None,
) -> DataFrame:
    """Aggregate listing counts, days on market and term frequencies in a single pass.

    Returns one row per group and term, plus a `LISTING_SENTINEL_TERM` row with each group's
    listing totals. The measures are additive, and a `weight` of -1 retracts a listing.
    """
    weighted_df = listings.withColumn("_weight", F.lit(1) if weight is None else weight)
    description = null_to_empty(F.col("description"))
    if listings.isStreaming:
        # A streaming query cannot chain two aggregations, so skip the raw token pre-aggregation.
        return _aggregate_term_stats(weighted_df, keys, tokenizer(description))

    raw_stats_df = _aggregate_term_stats(weighted_df, keys, F.split(description, " "))
    raw_token = F.col("term")
    tokens = F.when(raw_token == LISTING_SENTINEL_TERM, F.array(raw_token)).otherwise(
        tokenizer(raw_token)
    )
    terms_df = explode_terms(raw_stats_df, [*keys, *TERM_STATS_MEASURES], tokens)
    return terms_df.groupBy(*keys, "term").agg(
        *(F.sum(name).alias(name) for name in TERM_STATS_MEASURES)
    )


def _aggregate_term_stats(
    weighted_df: DataFrame, keys: Sequence[str], tokens: Column
) -> DataFrame:
    passthrough_cols = [*keys, "daysonmarket", "_weight"]
    terms_df = explode_terms(
        weighted_df, passthrough_cols, F.array_append(tokens, LISTING_SENTINEL_TERM)
    )
    weight = F.col("_weight")
    days = F.col("daysonmarket").cast("double")
    has_days = (F.col("term") == LISTING_SENTINEL_TERM) & days.isNotNull()
    return terms_df.groupBy(*keys, "term").agg(
        F.sum(weight).alias("occurrences"),
        F.sum(F.when(has_days, days * weight).otherwise(0.0)).alias("days_sum"),
        F.sum(F.when(has_days, weight).otherwise(0)).alias("days_count"),
    )


def top_term_stats(
    term_stats_df: DataFrame, keys: Sequence[str], k: int = 3
) -> DataFrame:
    """Return each group's listing totals row and top `k` terms, ranked by `position`."""
    order_by = [F.col("term") != LISTING_SENTINEL_TERM, F.desc("occurrences"), "term"]
    return top_per_group(term_stats_df, keys, order_by, k + 1, "position")


def summarize_term_stats(
    term_stats_df: DataFrame, keys: Sequence[str], k: int = 3
) -> DataFrame:
    """Return one row per group with `num_auto`, `avg_days` and a `top_terms` array."""
    is_sentinel = F.col("term") == LISTING_SENTINEL_TERM
    return (
        top_term_stats(term_stats_df, keys, k)
        .groupBy(*keys)
        .agg(
            F.sum(F.when(is_sentinel, F.col("occurrences"))).alias("num_auto"),
            F.try_divide(F.sum("days_sum"), F.sum("days_count")).alias("avg_days"),
            collect_ranked("position", "term", where=~is_sentinel).alias("top_terms"),
        )
    )
