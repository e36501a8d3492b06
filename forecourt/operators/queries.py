"""Standalone queries that run each report step on a data directory to inspect intermediate results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions import numbers, text
from forecourt.functions.listings import price_band
from forecourt.operators import bands, casts, filters, lines, scaling, skew, terms
from forecourt.plans import cleaning
from forecourt.plans.city_report import CITY_BAND_KEYS, CITY_YEAR_KEYS
from forecourt.plans.model_report import model_stats
from forecourt.schema import COHORT_KEYS, MODEL_KEYS, field_positions
from forecourt.sources.scratch import materialize
from forecourt.sources.tables import read_table

_OFFER_COLUMNS = ("listing_id", *COHORT_KEYS, "price")


def _read_banded_listings(
    spark: SparkSession, data_dir: str, spread: bool = False
) -> DataFrame:
    return read_table(spark, data_dir, "listings", spread=spread).withColumn(
        "band", price_band()
    )


def extract_csv_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the fields used by the reports from each CSV line, by position."""
    positions = field_positions(
        "city", "daysonmarket", "description", *COHORT_KEYS, "price"
    )
    raw_lines = read_table(spark, data_dir, "listing_lines", spread=True)
    return lines.extract_csv_fields(raw_lines, positions).select("line_id", *positions)


def drop_header_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop each file's header from the CSV lines."""
    return lines.drop_header_lines(read_table(spark, data_dir, "listing_lines"))


def drop_short_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop CSV lines with fewer than 66 fields."""
    return lines.drop_short_records(read_table(spark, data_dir, "listing_lines"))


def project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the model report's columns under short names. The rest are pruned from the scan."""
    listings = read_table(spark, data_dir, "listings").select(*_OFFER_COLUMNS)
    return listings.withColumnsRenamed({"make_name": "make", "model_name": "model"})


def cast_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the four raw numeric columns that cleaning needs. Unparsable values become null."""
    raw = read_table(spark, data_dir, "raw_listings").select(
        "listing_id", *cleaning.CLEAN_TYPES
    )
    return casts.cast_columns(raw, cleaning.CLEAN_TYPES)


def drop_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop listings whose ID, make, model, year or price is null or NaN."""
    return read_table(spark, data_dir, "listings").select(*_OFFER_COLUMNS).dropna()


def filter_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep listings with a positive price, horsepower and displacement."""
    numeric_cols = ["price", "horsepower", "engine_displacement"]
    listings = read_table(spark, data_dir, "listings").select(
        "listing_id", *numeric_cols
    )
    return filters.filter_positive(listings, numeric_cols)


def filter_numeric_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep raw listings whose price starts with a digit."""
    raw = read_table(spark, data_dir, "raw_listings").select(*_OFFER_COLUMNS)
    return raw.filter(numbers.starts_with_digit(F.col("price")))


def drop_unparsable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop raw rows whose price, year or days on market fails strict numeric parsing."""
    types = {"price": "double", "year": "int", "daysonmarket": "bigint"}
    raw = read_table(spark, data_dir, "raw_listings").select("listing_id", *types)
    return filters.drop_unparsable(raw, types)


def drop_blank_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop listings whose make or model is null, empty or only whitespace."""
    return filters.drop_blank_keys(
        read_table(spark, data_dir, "listings").select(*_OFFER_COLUMNS), MODEL_KEYS
    )


def row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows, and how many of them cleaning keeps and discards."""
    raw = read_table(spark, data_dir, "raw_listings")
    return filters.row_audit(raw, cleaning.is_clean(raw))


def reconcile_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the model report's counts."""
    return filters.reconcile_total(
        model_stats(read_table(spark, data_dir, "listings")), "count"
    )


def group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings per make and model."""
    return read_table(spark, data_dir, "listings").groupBy(*MODEL_KEYS).count()


def group_min_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum and maximum price per make and model."""
    by_model = drop_nulls(spark, data_dir).groupBy(*MODEL_KEYS)
    return by_model.agg(
        F.min("price").alias("min_price"), F.max("price").alias("max_price")
    )


def group_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean price per make and model."""
    return (
        drop_nulls(spark, data_dir)
        .groupBy(*MODEL_KEYS)
        .agg(F.avg("price").alias("avg_price"))
    )


def group_sum_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum and count days on market per city, year and band, as partial aggregates for a mean."""
    groups = _read_banded_listings(spark, data_dir).groupBy(*CITY_BAND_KEYS)
    days = F.col("daysonmarket")
    return groups.agg(F.sum(days).alias("days_sum"), F.count(days).alias("days_count"))


def group_distinct_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct model years per make and model."""
    by_model = read_table(spark, data_dir, "listings").groupBy(*MODEL_KEYS)
    return by_model.agg(text.join_sorted(F.collect_set("year"), ";").alias("years"))


def sort_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings per city and year, sorted in report order."""
    return (
        read_table(spark, data_dir, "listings")
        .groupBy(*CITY_YEAR_KEYS)
        .count()
        .orderBy(*CITY_YEAR_KEYS)
    )


def take_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic subset: the 10,000 listings with the lowest IDs."""
    listings = read_table(spark, data_dir, "listings").select(*_OFFER_COLUMNS)
    return listings.orderBy(*_OFFER_COLUMNS).limit(10_000)


def replicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return three copies of each listing."""
    return scaling.replicate(
        read_table(spark, data_dir, "listings").select(*_OFFER_COLUMNS), 3
    )


def explode_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each description into one row per term, with the listing's city, year and band."""
    listings = _read_banded_listings(spark, data_dir, spread=True)
    return terms.explode_terms(
        listings, CITY_BAND_KEYS, text.words(F.col("description"))
    )


def filter_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute term frequencies per band, keeping terms with at least two characters."""
    frequencies = terms.term_frequencies(
        _read_banded_listings(spark, data_dir, spread=True), ["band"]
    )
    return terms.filter_terms(frequencies, min_length=2)


def term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute term frequencies per city, year and band."""
    descriptions = _read_banded_listings(spark, data_dir).select(
        *CITY_BAND_KEYS, "description"
    )
    return terms.term_frequencies(
        skew.repartition_with_salt(descriptions, CITY_BAND_KEYS), CITY_BAND_KEYS
    )


def rank_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all terms in each band by descending frequency."""
    frequencies = terms.term_frequencies(
        _read_banded_listings(spark, data_dir, spread=True), ["band"]
    )
    return terms.rank_terms(materialize(frequencies), ["band"])


def top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most frequent terms per city, year and band, one row per term."""
    return terms.top_terms(term_frequencies(spark, data_dir), CITY_BAND_KEYS)


def collect_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the three most frequent terms per city, year and band into a list in rank order."""
    return terms.top_term_lists(term_frequencies(spark, data_dir), CITY_BAND_KEYS)


def _with_top_terms(spark: SparkSession, data_dir: str, how: str) -> DataFrame:
    listings = _read_banded_listings(spark, data_dir)
    return terms.attach_top_terms(
        listings.groupBy(*CITY_BAND_KEYS).count(), listings, CITY_BAND_KEYS, how
    )


def attach_terms_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join top terms to listing counts per city, year and band, keeping groups without terms."""
    return _with_top_terms(spark, data_dir, "left")


def attach_terms_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join top terms to listing counts per city, year and band, dropping groups without terms."""
    return _with_top_terms(spark, data_dir, "inner")


def pivot_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the three bands' listing counts and mean days on market to one row per city and year."""
    groups = _read_banded_listings(spark, data_dir).groupBy(*CITY_BAND_KEYS)
    band_stats = groups.agg(
        F.count("*").alias("num_auto"), F.avg("daysonmarket").alias("avg_days")
    )
    return bands.pivot_bands(band_stats, CITY_YEAR_KEYS, ["num_auto", "avg_days"])


def fill_missing_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the bands, filling those missing for a city and year with zeros."""
    return bands.fill_missing_bands(
        pivot_bands(spark, data_dir), {"num_auto": 0, "avg_days": 0.0}
    )
