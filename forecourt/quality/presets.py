"""Compare the four report presets on the same input."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.listings import price_band
from forecourt.functions.logic import holds
from forecourt.operators.casts import normalize_digits
from forecourt.operators.terms import (
    explode_terms,
    raw_token_frequencies,
    top_term_lists,
)
from forecourt.plans import city_report, model_report
from forecourt.sources.scratch import materialize


def reconcile_model_presets(listings: DataFrame) -> DataFrame:
    """Count the groups, accepted rows and discarded rows for each model report preset.

    `Infinity` prices are set to null first so that all presets treat them consistently.
    """
    price = F.when(
        ~F.col("price").cast("string").rlike(r"\A *[+-]?Infinity *\z"), F.col("price")
    )
    listings = normalize_digits(listings, "year").withColumn("price", price)
    fields = {
        name: preset.read(listings) for name, preset in model_report.PRESETS.items()
    }
    preset_exprs = {
        name: (parsed.accepted, parsed.make, parsed.model)
        for name, parsed in fields.items()
    }
    return _reconcile(listings, preset_exprs, "model_groups")


def reconcile_city_presets(listings: DataFrame) -> DataFrame:
    """Count the city-year groups, accepted rows and discarded rows for each city report preset."""
    fields = {
        name: preset.read(listings) for name, preset in city_report.PRESETS.items()
    }
    preset_exprs = {
        name: (parsed.accepted, parsed.city, parsed.year)
        for name, parsed in fields.items()
    }
    return _reconcile(listings, preset_exprs, "city_years")


def _reconcile(
    listings: DataFrame,
    preset_exprs: Mapping[str, Sequence[Column]],
    groups_column: str,
) -> DataFrame:
    """Compute counts for all presets in one scan, given `(is_accepted, *keys)` for each."""
    preset_structs = (
        F.struct(
            F.lit(name).alias("preset"),
            holds(is_accepted).alias("accepted"),
            *(key.cast("string").alias(f"key_{i}") for i, key in enumerate(keys)),
        )
        for name, (is_accepted, *keys) in preset_exprs.items()
    )
    exploded = listings.select(F.inline(F.array(*preset_structs)))
    groups = exploded.groupBy(*exploded.columns).count()

    # Use a global aggregate so that every preset gets a row even when the input is empty.
    totals = []
    for name in preset_exprs:
        is_valid = (F.col("preset") == name) & F.col("accepted")
        is_discarded = (F.col("preset") == name) & ~F.col("accepted")
        totals.append(
            F.struct(
                F.lit(name).alias("preset"),
                F.count_if(is_valid).alias(groups_column),
                F.sum(F.when(is_valid, F.col("count"))).alias("total_vehicles"),
                F.sum(F.when(is_discarded, F.col("count"))).alias("discarded_rows"),
            )
        )
    return (
        groups.agg(F.array(*totals).alias("totals"))
        .select(F.inline("totals"))
        .fillna(0)
    )


def compare_tokenizers(listings: DataFrame, k: int = 10) -> DataFrame:
    """Return total and distinct term counts and the top `k` terms per city preset and band."""
    keys = ["preset", "band"]
    tokenizations = (
        F.struct(
            F.lit(name).alias("preset"), preset.tokenizer(F.col("piece")).alias("words")
        )
        for name, preset in city_report.PRESETS.items()
    )
    raw_tokens = raw_token_frequencies(
        listings.withColumn("band", price_band()), ["band"]
    )
    tokenized = raw_tokens.select(
        "band", "occurrences", F.inline(F.array(*tokenizations))
    )
    terms = explode_terms(tokenized, [*keys, "occurrences"], F.col("words")).groupBy(
        *keys, "term"
    )
    frequencies = materialize(terms.agg(F.sum("occurrences").alias("occurrences")))
    totals = frequencies.groupBy(*keys).agg(
        F.sum("occurrences").alias("occurrences"), F.count("*").alias("distinct_terms")
    )
    return totals.join(top_term_lists(frequencies, keys, k), keys)
