"""Price summaries, price guides and outlier detection per model."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.listings import has_price, all_not_null, price_band
from forecourt.functions.text import join_sorted, null_to_empty
from forecourt.operators.filters import with_normalized_names
from forecourt.operators.joins import lookup
from forecourt.operators.quantiles import GROUP_ROWS, lower_medians, quantiles
from forecourt.operators.terms import attach_top_terms
from forecourt.schema import COHORT_KEYS


def comparable(listings: DataFrame) -> DataFrame:
    """Filter to listings with a valid price and a non-null make, model and year."""
    return listings.filter(has_price() & all_not_null(*COHORT_KEYS))


def price_summary_aggs(count_column: str = "num_auto") -> list[Column]:
    """Return aggregate expressions for the row count and the minimum, maximum and mean price."""
    return [
        F.count("*").alias(count_column),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.avg("price").alias("avg_price"),
    ]


def with_market_price(listings: DataFrame) -> DataFrame:
    """Return comparable listings with `market_price`, the mean price per make, model and year."""
    df = comparable(listings)
    return lookup(
        df,
        df.groupBy(*COHORT_KEYS).agg(F.avg("price").alias("market_price")),
        COHORT_KEYS,
    )


def build_price_guide(listings: DataFrame, min_rows: int = 5) -> DataFrame:
    """Return the lower median price per make, model and year with at least `min_rows` listings."""
    medians = lower_medians(comparable(listings), COHORT_KEYS, "price", "median_price")
    return medians.filter(F.col(GROUP_ROWS) >= min_rows)


def model_price_quantiles(listings: DataFrame) -> DataFrame:
    """Compute exact price quartiles per make, model and year, which are robust to outliers."""
    quartiles = {"p25_price": 0.25, "median_price": 0.5, "p75_price": 0.75}
    price_quantiles = quantiles(comparable(listings), COHORT_KEYS, "price", quartiles)
    return price_quantiles.withColumnRenamed(GROUP_ROWS, "num_auto")


def price_outliers(listings: DataFrame, factor: float = 3) -> DataFrame:
    """Return listings priced more than `factor` times above or below the price guide median."""
    price = F.col("price")
    median = F.col("median_price")
    side = F.when(price > median * factor, "high").when(price * factor < median, "low")
    df = comparable(listings).select("listing_id", *COHORT_KEYS, "price")
    return (
        lookup(df, build_price_guide(listings), COHORT_KEYS)
        .select(*df.columns, median, GROUP_ROWS, side.alias("side"))
        .filter(F.col("side").isNotNull())
    )


def model_stats_rollup(listings: DataFrame) -> DataFrame:
    """Summarize prices per model year, model and make, and for the whole market.

    Higher levels are rolled up from the model year aggregates, so listings are shuffled once.
    """
    cohorts = comparable(listings).groupBy(*COHORT_KEYS)
    cohorts = cohorts.agg(*price_summary_aggs(), F.sum("price").alias("price_sum"))
    level = (
        F.when(F.grouping("year") == 0, "year")
        .when(F.grouping("model_name") == 0, "model")
        .when(F.grouping("make_name") == 0, "make")
        .otherwise("all")
    )
    measures = {
        "num_auto": F.sum("num_auto"),
        "min_price": F.min("min_price"),
        "max_price": F.max("max_price"),
        "avg_price": F.sum("price_sum") / F.sum("num_auto"),
        "num_years": F.count_distinct("model_year"),
    }
    return (
        cohorts.withColumn("model_year", F.col("year"))
        .rollup(*COHORT_KEYS)
        .agg(
            level.alias("level_name"),
            *(value.alias(name) for name, value in measures.items()),
        )
        .select("level_name", *COHORT_KEYS, *measures)
    )


def model_band_report(listings: DataFrame) -> DataFrame:
    """Report prices, days on market, years and top terms per normalized model and price band."""
    keys = ["make", "model", "band"]
    df = with_normalized_names(listings.filter(has_price())).withColumn(
        "band", price_band()
    )
    yearly_totals = df.groupBy(*keys, "year").agg(
        F.count("*").alias("rows"),
        F.sum("price").alias("price_sum"),
        F.sum(F.col("daysonmarket").cast("double")).alias("days_sum"),
        F.count("daysonmarket").alias("days_count"),
    )
    summary = yearly_totals.groupBy(*keys).agg(
        F.sum("rows").alias("num_auto"),
        (F.sum("price_sum") / F.sum("rows")).alias("avg_price"),
        F.try_divide(F.sum("days_sum"), F.sum("days_count")).alias("avg_days"),
        join_sorted(F.collect_set("year"), "|").alias("years"),
    )
    report = attach_top_terms(summary, df, keys, "left")
    return report.withColumn("top3_terms", null_to_empty(F.col("top_terms"))).drop(
        "top_terms"
    )


def approx_band_limits(listings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate the price tertiles and median per model year and overall (null year).

    Each estimate is an observed price with a relative rank error of at most 1 / `accuracy`.
    """
    percentiles = {"low_limit": 1 / 3, "median_price": 1 / 2, "high_limit": 2 / 3}
    estimates = F.percentile_approx("price", list(percentiles.values()), accuracy)
    return (
        listings.filter(has_price() & all_not_null("year"))
        .rollup("year")
        .agg(F.count("*").alias("num_auto"), estimates.alias("cuts"))
        .select(
            "year",
            "num_auto",
            *(F.col("cuts")[i].alias(name) for i, name in enumerate(percentiles)),
        )
    )
