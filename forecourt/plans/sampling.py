"""Stratified sampling that preserves the distribution of makes and price bands."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.listings import price_band
from forecourt.operators.joins import LookupTable, lookup
from forecourt.operators.quantiles import GROUP_ROWS, values_at_ranks
from forecourt.operators.ranking import first_per_group
from forecourt.operators.scaling import expand_copies
from forecourt.sources.scratch import materialize

STRATUM_KEYS = ("make_name", "band")


def stratified_subset(
    listings: DataFrame, one_in: int = 10, seed: int = 0
) -> DataFrame:
    """Sample exactly ceil(n / `one_in`) of the n rows per make and band, without replacement.

    The rows with the lowest sampling hashes in each stratum are selected. The hash covers a row's
    content and its index among identical rows, so duplicates are sampled independently and the
    result does not depend on row order, partitioning or task retries.

    Hash thresholds are computed from fingerprints only. Each wide row then computes the hash of
    its first copy locally, and only sample counts for additional copies need a lookup. Adds the
    `band` and `stratum_rows` columns.
    """
    rows = listings.withColumns(
        {"_content": _fingerprint(listings), "band": price_band()}
    )
    copy_counts = materialize(
        rows.groupBy(*STRATUM_KEYS, "_content").agg(F.count("*").alias("copies"))
    )
    hashes = expand_copies(copy_counts, "copies", "copy")
    hashes = hashes.withColumn("ticket", _sampling_hash(F.col("copy"), seed))

    sample_size = F.ceil(F.col(GROUP_ROWS) / one_in)
    thresholds = values_at_ranks(
        hashes, STRATUM_KEYS, "ticket", {"last_winner": sample_size}, _hash_bucket
    )
    thresholds = LookupTable(
        thresholds.withColumnRenamed(GROUP_ROWS, "stratum_rows"), STRATUM_KEYS
    )
    sampled_duplicate_counts = (
        thresholds.join_to(hashes.filter(F.col("copy") > 1))
        .filter(F.col("ticket") <= F.col("last_winner"))
        .groupBy("_content")
        .agg(F.count("*").alias("_draws"))
    )
    candidates = lookup(
        thresholds.join_to(rows), sampled_duplicate_counts, ["_content"], "left"
    )
    first_copy_sampled = (_sampling_hash(F.lit(1), seed) <= F.col("last_winner")).cast(
        "int"
    )
    candidates = candidates.withColumn(
        "_draws", F.coalesce("_draws", F.lit(0)) + first_copy_sampled
    )
    sampled = candidates.filter(F.col("_draws") > 0).drop("last_winner")
    deduplicated = first_per_group(sampled, ["_content"], ["_draws"])
    return expand_copies(materialize(deduplicated), "_draws", "_draw").drop(
        "_content", "_draws", "_draw"
    )


def _sampling_hash(copy_index: Column, seed: int) -> Column:
    return F.xxhash64("_content", copy_index.cast("bigint"), F.lit(seed))


def _fingerprint(df: DataFrame) -> Column:
    """Return a 128-bit row hash. Null flags are included because xxhash64 skips nulls."""
    hash_inputs = ", ".join(f"`{name}`, isnull(`{name}`)" for name in df.columns)
    return F.expr(
        f"struct(xxhash64(1, {hash_inputs}) AS high, xxhash64(2, {hash_inputs}) AS low)"
    )


def _hash_bucket(ticket: Column) -> Column:
    return F.shiftright(ticket, 52)
