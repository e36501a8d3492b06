"""Price trends by model year and calendar month.

Listings are aggregated first, so window functions run over years or months, never over listings.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.dates import parse_iso_date
from forecourt.functions.listings import has_price, all_not_null
from forecourt.market.prices import comparable
from forecourt.schema import COHORT_KEYS, MODEL_KEYS


def model_year_price_steps(listings: DataFrame) -> DataFrame:
    """Compare each model year's mean price with that of the model's previous available year."""
    year_window = Window.partitionBy(*MODEL_KEYS).orderBy("year")
    previous_year = F.lag("year").over(year_window)
    return (
        comparable(listings)
        .groupBy(*COHORT_KEYS)
        .agg(F.count("*").alias("num_auto"), F.avg("price").alias("avg_price"))
        .withColumns(
            {
                "previous_year": previous_year,
                "missing_years": (
                    F.col("year").cast("bigint") - previous_year - 1
                ).try_cast("int"),
                "price_ratio": F.col("avg_price")
                / F.lag("avg_price").over(year_window),
            }
        )
    )


def depreciation_fit(
    listings: DataFrame, year_range: tuple[int, int] = (2000, 2030), min_rows: int = 10
) -> DataFrame:
    """Estimate each model's yearly value retention and the price of its newest model year.

    Both come from a least-squares regression of log price on model year.
    """
    fits = (
        comparable(listings)
        .filter(F.col("year").between(*year_range))
        .groupBy(*MODEL_KEYS)
        .agg(
            F.count("*").alias("num_auto"),
            F.min("year").alias("oldest_year"),
            F.max("year").alias("newest_year"),
            F.avg("year").alias("mean_year"),
            F.avg(F.log("price")).alias("mean_log_price"),
            F.regr_slope(F.log("price"), "year").alias("slope"),
        )
        .filter(
            (F.col("num_auto") >= min_rows)
            & (F.col("oldest_year") < F.col("newest_year"))
        )
    )
    log_price_delta = F.col("slope") * (F.col("newest_year") - F.col("mean_year"))
    return fits.select(
        *MODEL_KEYS,
        "num_auto",
        F.exp(-F.col("slope")).alias("yearly_retention"),
        "newest_year",
        F.exp(F.col("mean_log_price") + log_price_delta).alias("newest_price"),
    )


def monthly_make_trend(listings: DataFrame) -> DataFrame:
    """Return listing counts and mean prices per make and listing month, including empty months."""
    month = F.trunc(parse_iso_date(F.col("listed_date")), "month")
    monthly_totals = (
        listings.filter(has_price() & all_not_null("make_name") & month.isNotNull())
        .groupBy("make_name", month.alias("active_month"))
        .agg(F.count("*").alias("num_auto"), F.sum("price").alias("price_sum"))
    )

    # Fill gaps by generating the empty months between each make's consecutive active months.
    start = F.col("active_month")
    next_start = F.lead(start).over(Window.partitionBy("make_name").orderBy(start))
    spans = monthly_totals.withColumn(
        "until", F.coalesce(F.add_months(next_start, -1), start)
    )
    months = F.sequence(start, F.col("until"), F.expr("INTERVAL 1 MONTH"))
    is_active = F.col("listed_month") == start
    gap_filled = spans.withColumn("listed_month", F.explode(months)).withColumns(
        {
            name: F.when(is_active, F.col(name)).otherwise(0)
            for name in ("num_auto", "price_sum")
        }
    )

    running_window = Window.partitionBy("make_name").orderBy("listed_month")
    window_3m = running_window.rowsBetween(-2, Window.currentRow)
    moving_avg = F.try_divide(
        F.sum("price_sum").over(window_3m), F.sum("num_auto").over(window_3m)
    )
    return gap_filled.select(
        "make_name",
        "listed_month",
        "num_auto",
        F.try_divide("price_sum", "num_auto").alias("avg_price"),
        moving_avg.alias("avg_price_3m"),
        F.sum("num_auto").over(running_window).alias("running_auto"),
    )
