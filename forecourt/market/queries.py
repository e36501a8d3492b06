"""Entry points that run the market analyses on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.market import (
    alternatives,
    city_index,
    dealers,
    equipment,
    places,
    prices,
    stock,
    trends,
)
from forecourt.sources.tables import read_table


def model_band_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report prices, years, days on market and top terms per make, model and price band."""
    return prices.model_band_report(read_table(spark, data_dir, "listings"))


def model_stats_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize prices per model year, with model and make subtotals and a grand total."""
    return prices.model_stats_rollup(read_table(spark, data_dir, "listings"))


def model_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact price quartiles per model and year."""
    return prices.model_price_quantiles(read_table(spark, data_dir, "listings"))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings priced far from the median of their model and year."""
    return prices.price_outliers(read_table(spark, data_dir, "listings"))


def approx_band_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price thresholds that split the market into three equal-sized bands."""
    return prices.approx_band_limits(read_table(spark, data_dir, "listings"))


def model_year_price_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in each model's mean price from one model year to the next."""
    return trends.model_year_price_steps(read_table(spark, data_dir, "listings"))


def depreciation_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a depreciation curve for each model."""
    return trends.depreciation_fit(read_table(spark, data_dir, "listings"))


def monthly_make_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listing count, mean price and three-month moving average per make and month."""
    return trends.monthly_make_trend(read_table(spark, data_dir, "listings"))


def top_models_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most listed models in each city."""
    return stock.top_models_per_city(read_table(spark, data_dir, "listings"))


def stock_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings by age bucket for each city and price band."""
    return stock.stock_aging(read_table(spark, data_dir, "listings"))


def approx_distinct_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct vehicle counts per city, per make and overall."""
    return stock.approx_distinct_vehicles(read_table(spark, data_dir, "listings"))


def relisted_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare consecutive listings of each vehicle and flag mileage decreases."""
    return stock.relisted_vehicles(read_table(spark, data_dir, "listings"))


def option_price_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each option's frequency and price premium per body type."""
    return equipment.option_price_premium(read_table(spark, data_dir, "listings"))


def frequent_option_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find option sets with at least 5% support among listings with options."""
    return equipment.frequent_option_sets(read_table(spark, data_dir, "listings"))


def dealer_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dealer's stock, price index, mean days on market and accident share."""
    return dealers.dealer_scorecard(read_table(spark, data_dir, "listings"))


def dealer_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group dealers into networks linked by shared VINs."""
    return dealers.dealer_networks(read_table(spark, data_dir, "listings"))


def nearby_comparables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each listing with other offers of the same model and year within 50 km."""
    return places.nearby_comparables(read_table(spark, data_dir, "listings"))


def market_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster neighbouring postal codes into market areas."""
    return places.market_areas(read_table(spark, data_dir, "listings"))


def city_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a price index per city, controlling for model and year."""
    return city_index.city_price_index(read_table(spark, data_dir, "listings"))


def recommend_alternatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's five most similar offers from other makes with the same body type."""
    return alternatives.recommend_alternatives(read_table(spark, data_dir, "listings"))
