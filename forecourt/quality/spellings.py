"""Detect and cluster spelling variants of make and model names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.operators.components import with_components
from forecourt.operators.filters import with_normalized_names
from forecourt.operators.joins import lookup
from forecourt.schema import MODEL_KEYS
from forecourt.sources.scratch import materialize

# In shorter names, a single-character edit usually indicates a different model.
MIN_NAME_LENGTH = 5


def _count_spellings(listings: DataFrame, make: str, model: str) -> DataFrame:
    counts = listings.groupBy(*MODEL_KEYS).agg(F.count("*").alias("num_rows"))
    return with_normalized_names(counts, make, model)


def key_spelling_variants(listings: DataFrame) -> DataFrame:
    """Map spellings that differ only in case or padding to their most frequent variant."""
    keys = ["make_key", "model_key"]
    spellings = materialize(_count_spellings(listings, *keys))
    canonical = spellings.groupBy(*keys).agg(
        F.count("*").alias("spellings"),
        F.min(F.struct(-F.col("num_rows"), *MODEL_KEYS)).alias("usual"),
    )
    return lookup(spellings, canonical.filter(F.col("spellings") > 1), keys).select(
        *MODEL_KEYS,
        *keys,
        "num_rows",
        F.col("usual.make_name").alias("usual_make"),
        F.col("usual.model_name").alias("usual_model"),
    )


def model_spelling_groups(listings: DataFrame) -> DataFrame:
    """Cluster each make's model names into connected components linked by edit distance 1.

    Digits must match, because `1500` and `2500` are different vehicles. Each group is named after
    its most frequent spelling.
    """
    models = materialize(
        _count_spellings(listings, "make", "model")
        .groupBy("make", "model")
        .agg(F.sum("num_rows").alias("num_rows"))
        .withColumn("id", F.monotonically_increasing_id())
    )
    clustered = with_components(models, "id", _single_edit_links(models))
    cluster_stats = clustered.groupBy("component").agg(
        F.min_by("model", F.struct(-F.col("num_rows"), "model")).alias("group_model"),
        F.count("*").alias("group_spellings"),
        F.sum("num_rows").alias("group_rows"),
    )
    return lookup(clustered, cluster_stats, ["component"]).drop("id", "component")


def _single_edit_links(models: DataFrame) -> DataFrame:
    """Build edges that connect all models at edit distance 1, without pairwise comparisons.

    Each name is indexed by its single-character deletion variants. Names that share a variant and
    deletion position differ by one substitution, and each is linked to a single representative. A
    name that equals another name's variant is one deletion away.
    """

    def blocking_key(variant: Column) -> Column:
        """Hash the key to avoid shuffling a copy of a long name for each of its characters."""
        digits = F.regexp_replace("model", "[^0-9]+", "")
        return F.unhex(F.sha2(F.to_json(F.array("make", digits, variant)), 256)).alias(
            "key"
        )

    names = models.filter(F.length("model") >= MIN_NAME_LENGTH)
    position = F.col("gap")
    variants = names.withColumn(
        "gap", F.explode(F.sequence(F.lit(1), F.length("model")))
    )
    variants = variants.select(
        "id", position, blocking_key(F.overlay("model", F.lit(""), position, F.lit(1)))
    )

    blocks = variants.groupBy("key", position).agg(
        F.min("id").alias("other"), F.count("*").alias("names")
    )
    substitution_edges = lookup(
        variants, blocks.filter(F.col("names") > 1), ["key", "gap"]
    )
    full_name_keys = names.select(
        F.col("id").alias("other"), blocking_key(F.col("model"))
    )
    deletion_edges = variants.join(full_name_keys, "key")
    return substitution_edges.select("id", "other").union(
        deletion_edges.select("id", "other")
    )
