"""Extract the keywords and phrases that characterize a group, beyond high-frequency stop words."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.listings import has_price, all_not_null, price_band
from forecourt.functions.text import word_pairs, words
from forecourt.operators.filters import with_columns_no_inline
from forecourt.operators.joins import lookup
from forecourt.operators.ranking import top_per_group
from forecourt.operators.skew import repartition_with_salt
from forecourt.operators.terms import explode_terms, term_usage, top_terms
from forecourt.plans.city_report import CITY_BAND_KEYS, CITY_YEAR_KEYS
from forecourt.sources.scratch import materialize


def _with_price_band(listings: DataFrame, *required_columns: str) -> DataFrame:
    return listings.filter(has_price() & all_not_null(*required_columns)).withColumn(
        "band", price_band()
    )


def city_top_terms_without_common(
    listings: DataFrame, k: int = 3, common_one_in: int = 10
) -> DataFrame:
    """Return the top `k` terms per city, year and band, excluding stop words and single characters.

    Stop words are derived from the data: any term used by more than one in `common_one_in`
    listings. Descriptions are scanned once for both the stop word list and the ranking.
    """
    banded = _with_price_band(listings, *CITY_YEAR_KEYS)
    usage = materialize(term_usage(banded, CITY_BAND_KEYS).filter(F.length("term") > 1))
    stop_words = (
        usage.groupBy("term")
        .agg(F.sum("num_rows").alias("num_rows"))
        .filter(F.col("num_rows") * common_one_in > banded.agg(F.count("*")).scalar())
    )
    keywords = lookup(usage, stop_words.select("term"), ["term"], "left_anti")
    return top_terms(keywords, CITY_BAND_KEYS, k).select(
        *CITY_BAND_KEYS, "term_rank", "term", "occurrences"
    )


def distinctive_band_terms(
    listings: DataFrame, k: int = 25, min_rows: int = 20, min_one_in: int = 200
) -> DataFrame:
    """Return the `k` terms with the highest share of their listings in each band, with their lift.

    A term must appear in at least `min_rows` listings and in at least one in `min_one_in` listings.
    """
    banded = _with_price_band(listings)
    band_sizes = banded.groupBy("band").agg(F.count("*").alias("band_size"))
    total_listings = band_sizes.agg(F.sum("band_size")).scalar()

    # Each term has one row per band here, so a window partition has at most three rows.
    candidates = (
        explode_terms(banded, ["band"], F.array_distinct(words(F.col("description"))))
        .groupBy("band", "term")
        .agg(F.count("*").alias("band_rows"))
        .withColumn("all_rows", F.sum("band_rows").over(Window.partitionBy("term")))
        .filter(
            (F.col("all_rows") >= min_rows)
            & (F.col("all_rows") * min_one_in >= total_listings)
        )
    )
    share = F.col("band_rows") / F.col("all_rows")
    order = [share.desc(), F.desc("band_rows"), "term"]
    lift = share / (F.col("band_size") / total_listings)
    return (
        top_per_group(candidates, ["band"], order, k, "term_rank")
        .join(band_sizes, "band")
        .select(
            "band", "term_rank", "term", "band_rows", "all_rows", lift.alias("lift")
        )
    )


def make_top_phrases(listings: DataFrame, k: int = 10) -> DataFrame:
    """Return the `k` most frequent bigrams per make and band."""
    keys = ["make_name", "band"]
    descriptions = repartition_with_salt(
        _with_price_band(listings, "make_name").select(*keys, "description"), keys
    )
    tokenized = with_columns_no_inline(
        descriptions, {"words": words(F.col("description"))}
    )
    counts = (
        tokenized.select(*keys, F.inline(word_pairs(F.col("words"))))
        .groupBy(*keys, F.concat_ws(" ", "first", "second").alias("phrase"))
        .agg(F.count("*").alias("occurrences"))
    )
    ranked = top_per_group(
        counts, keys, [F.desc("occurrences"), "phrase"], k, "phrase_rank"
    )
    return ranked.select(*keys, "phrase_rank", "phrase", "occurrences")
