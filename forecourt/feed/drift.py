"""Per-column data drift between each week's new listings and the crawl baseline."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.feed.events import is_addition
from forecourt.functions.dates import utc_date
from forecourt.functions.numbers import is_finite
from forecourt.operators.joins import lookup
from forecourt.operators.ordered import walk_groups
from forecourt.sources.scratch import stage

NUMERIC_COLUMNS = ("price", "mileage", "horsepower", "engine_displacement", "year")
CATEGORICAL_COLUMNS = ("city", "make_name", "model_name")

_DISTRIBUTION_KEYS = ("week_start", "column_name")


def feed_drift(listings: DataFrame, events: DataFrame) -> DataFrame:
    """Return missing-value rates and a `distance` from 0 to 1 per week of additions and column.

    Numeric columns use the Kolmogorov-Smirnov distance and categorical columns use total variation
    distance. Both are exact and only need evaluating at the values observed in that week, so the
    baseline values are counted once and never cross-joined with the weeks.
    """
    week = F.trunc(utc_date(F.col("event_time")), "week").alias("week_start")
    additions = (
        events.filter(is_addition())
        .select("event_id", week, *NUMERIC_COLUMNS, *CATEGORICAL_COLUMNS)
        .distinct()
    )
    # From here on, a null `week_start` identifies the crawl baseline.
    combined = additions.unionByName(
        listings.select(*NUMERIC_COLUMNS, *CATEGORICAL_COLUMNS),
        allowMissingColumns=True,
    )
    counts = stage(_value_counts(combined))

    has_value = F.col("number").isNotNull() | F.col("text").isNotNull()
    non_null_count = F.sum(F.when(has_value, F.col("n")).otherwise(0))
    totals = counts.groupBy(*_DISTRIBUTION_KEYS).agg(
        F.sum("n").alias("rows"), non_null_count.alias("known")
    )
    baseline = _filter_baseline(totals).toDF("column_name", "crawl_rows", "crawl_known")
    totals = stage(_filter_weekly(totals).join(baseline, "column_name", "left"))

    def share_diff(column: str) -> Column:
        return F.try_divide(column, "known") - F.try_divide(
            f"crawl_{column}", "crawl_known"
        )

    ks_distance = F.max(
        F.greatest(F.abs(share_diff("up_to")), F.abs(share_diff("below")))
    )
    total_variation = F.sum((share_diff("n") + F.abs(share_diff("n"))) / 2)
    numeric_drift = (
        lookup(_cumulative_counts(counts), totals, _DISTRIBUTION_KEYS)
        .groupBy(*_DISTRIBUTION_KEYS)
        .agg(ks_distance)
    )
    categorical_drift = (
        lookup(_join_category_counts(counts), totals, _DISTRIBUTION_KEYS)
        .groupBy(*_DISTRIBUTION_KEYS)
        .agg(total_variation)
    )
    return totals.join(
        numeric_drift.union(categorical_drift).toDF(*_DISTRIBUTION_KEYS, "distance"),
        list(_DISTRIBUTION_KEYS),
        "left",
    ).select(
        *_DISTRIBUTION_KEYS,
        F.col("rows").alias("week_rows"),
        F.expr("(crawl_rows - crawl_known) / crawl_rows").alias("crawl_missing_share"),
        F.expr("(rows - known) / rows").alias("week_missing_share"),
        "distance",
    )


def _value_counts(df: DataFrame) -> DataFrame:
    """Count each `number` or `text` per column and week or baseline. Both are null if missing."""

    def to_value_struct(name: str) -> Column:
        value, null_value = F.col(name), F.lit(None)
        number = (
            F.when(is_finite(value), value) if name in NUMERIC_COLUMNS else null_value
        ).cast("double")
        text = (
            (value if name in CATEGORICAL_COLUMNS else null_value)
            .cast("string")
            .alias("text")
        )
        return F.struct(F.lit(name).alias("column_name"), number.alias("number"), text)

    unpivoted = df.select(
        "week_start",
        F.inline(
            F.array(*map(to_value_struct, (*NUMERIC_COLUMNS, *CATEGORICAL_COLUMNS)))
        ),
    )
    return unpivoted.groupBy(*unpivoted.columns).agg(F.count("*").alias("n"))


def _filter_baseline(df: DataFrame) -> DataFrame:
    return df.filter(F.col("week_start").isNull()).drop("week_start")


def _filter_weekly(df: DataFrame) -> DataFrame:
    return df.filter(F.col("week_start").isNotNull())


def _cumulative_counts(counts: DataFrame) -> DataFrame:
    """Return weekly and baseline cumulative counts at each numeric value observed in a week.

    `below` excludes the value itself and `up_to` includes it.
    """

    def with_running_counts(
        df: DataFrame, keys: Sequence[str], prefix: str
    ) -> DataFrame:
        cumulative = walk_groups(
            df, keys, ["number"], running={f"{prefix}up_to": F.col("n")}
        )
        return cumulative.withColumn(
            f"{prefix}below", F.col(f"{prefix}up_to") - F.col("n")
        ).drop("n")

    numeric_counts = counts.filter(F.col("number").isNotNull())
    baseline_count = F.sum(
        F.when(F.col("week_start").isNull(), F.col("n")).otherwise(0)
    ).alias("n")
    all_values = numeric_counts.groupBy("column_name", "number").agg(baseline_count)
    baseline = with_running_counts(all_values, ["column_name"], "crawl_")
    return with_running_counts(
        _filter_weekly(numeric_counts), _DISTRIBUTION_KEYS, ""
    ).join(baseline, ["column_name", "number"])


def _join_category_counts(counts: DataFrame) -> DataFrame:
    """Join each week's category counts to the corresponding baseline counts."""
    category_counts = counts.filter(F.col("text").isNotNull()).drop("number")
    baseline = _filter_baseline(category_counts).withColumnRenamed("n", "crawl_n")
    return (
        _filter_weekly(category_counts)
        .join(baseline, ["column_name", "text"], "left")
        .fillna(0)
    )
