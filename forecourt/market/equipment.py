"""Equipment option frequencies, price premiums and frequent itemsets."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.text import quoted_items
from forecourt.market.prices import comparable, with_market_price
from forecourt.operators.filters import with_columns_no_inline
from forecourt.operators.joins import LookupTable, lookup
from forecourt.sources.scratch import materialize, materialize_with_metrics


def option_price_premium(listings: DataFrame) -> DataFrame:
    """Return the share of listings and mean price-to-market ratio per body type and option."""
    options = F.explode(quoted_items(F.col("major_options"))).alias("option_name")
    option_stats = (
        with_market_price(listings)
        .select(
            "body_type",
            (F.col("price") / F.col("market_price")).alias("ratio"),
            options,
        )
        .groupBy("body_type", "option_name")
        .agg(F.count("*").alias("num_rows"), F.avg("ratio").alias("avg_price_ratio"))
    )
    body_types = (
        comparable(listings)
        .groupBy("body_type")
        .agg(F.count("*").alias("of_body_type"))
    )
    return lookup(option_stats, body_types, ["body_type"]).select(
        "body_type",
        "option_name",
        "num_rows",
        (F.col("num_rows") / F.col("of_body_type")).alias("option_share"),
        "avg_price_ratio",
    )


def frequent_option_sets(listings: DataFrame, support_divisor: int = 20) -> DataFrame:
    """Return all option sets with support >= 1 / `support_divisor` among listings with options.

    Listings with the same frequent options are merged into one weighted basket. Each pass extends
    only the stored frequent itemsets by one option, in sorted order. Only itemset counts are
    shuffled, so no single task receives all the listings of a popular option.
    """
    raw_counts = listings.groupBy("major_options").agg(F.count("*").alias("num_rows"))
    parsed = with_columns_no_inline(
        raw_counts, {"options": F.sort_array(quoted_items(F.col("major_options")))}
    )
    num_rows = F.sum("num_rows").alias("num_rows")
    equipped = parsed.filter(F.size("options") > 0).drop("major_options")
    equipped, metrics = materialize_with_metrics(equipped, listings=F.sum("num_rows"))
    total = F.lit(metrics["listings"]).cast("bigint")
    is_frequent = F.col("num_rows") * support_divisor >= total

    # Safe to collect: there are at most `support_divisor` * (mean basket size) frequent options.
    item_counts = (
        equipped.withColumn("option", F.explode("options"))
        .groupBy("option")
        .agg(num_rows)
    )
    frequent_items = [
        row["option"] for row in item_counts.filter(is_frequent).collect()
    ]
    basket_items = F.filter(
        "options", lambda option: option.isin(frequent_items)
    ).alias("options")
    baskets = equipped.select(basket_items, "num_rows").groupBy("options").agg(num_rows)
    # Baskets are small but each expands into many itemsets, so repartition across all cores.
    baskets = baskets.repartition(listings.sparkSession.sparkContext.defaultParallelism)

    itemsets = baskets.withColumns(
        {"chosen": F.array().cast("array<string>"), "last": F.lit(0)}
    )
    levels = []
    while not levels or not levels[-1].is_empty:
        candidates = _extend_itemsets(materialize(itemsets))
        counts = candidates.groupBy("chosen").agg(num_rows)
        levels.append(LookupTable(counts.filter(is_frequent), ["chosen"]))
        itemsets = levels[-1].join_to(candidates, "left_semi")

    return reduce(DataFrame.unionByName, (level.table for level in levels)).select(
        F.array_join("chosen", "|").alias("option_set"),
        F.size("chosen").alias("set_size"),
        "num_rows",
        (F.col("num_rows") / total).alias("support"),
    )


def _extend_itemsets(itemsets: DataFrame) -> DataFrame:
    """Extend each `chosen` itemset with each option in its basket after position `last`."""
    size, last = F.size("options"), F.col("last")
    extended = itemsets.filter(last < size).withColumn(
        "last", F.explode(F.sequence(last + 1, size))
    )
    return extended.withColumn(
        "chosen", F.array_append("chosen", F.element_at("options", last))
    )
