"""Connected components, by randomized contraction.

Each iteration merges every node into the node with the lowest hash among itself and its
neighbours. That shrinks any graph by a constant factor on average, long chains included, so the
number of iterations is logarithmic (Bögeholz, Brand and Todor, "In-database connected component
analysis", 2020). An iteration is one aggregation and two lookup joins, all of which tolerate skew
from high-degree nodes.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators.joins import LookupTable, lookup
from forecourt.sources.scratch import materialize_with_count, stage

# With a fixed hash seed, any star graph collapses in two steps. Chains need periodic reseeding.
_STEPS_PER_HASH = 3


def with_components(nodes: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add a `component` column that identifies each node's connected component.

    `edges` has two columns holding values of `node_col`. A component is labelled with the ID of
    one of its nodes, and an isolated node forms its own component.
    """
    labels = connected_components(edges).withColumnRenamed("node", node_col)
    labelled = lookup(nodes, labels, [node_col], "left")
    return labelled.withColumn("component", F.coalesce("component", node_col))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the `component` of each `node` in a two-column edge list, ignoring self-loops."""
    edges = edges.toDF("a", "b")
    endpoints = (F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    leader_tables = []
    for step in count():
        edges, edge_count = materialize_with_count(
            edges.filter("a <> b").select(*endpoints).distinct(), stage
        )
        if not edge_count:
            break
        leaders = LookupTable(_find_leaders(edges, step // _STEPS_PER_HASH), ["node"])
        edges = _contract_edges(edges, leaders)
        leader_tables.append(leaders.table)

    labels = (leader_tables.pop() if leader_tables else edges).toDF("node", "component")
    for leaders in reversed(leader_tables):
        labelled = lookup(
            leaders, labels.withColumnRenamed("node", "leader"), ["leader"], "left"
        )
        labels = labelled.select(
            "node", F.coalesce("component", "leader").alias("component")
        )
    return labels


def _find_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each `node` to its `leader`: the lowest-hash node among itself and its neighbours."""
    a_has_lower_hash = F.xxhash64("a", F.lit(seed)) < F.xxhash64("b", F.lit(seed))
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.when(a_has_lower_hash, F.col("a")).otherwise(F.col("b")).alias("leader"),
    )
    leader = F.min_by("leader", F.xxhash64("leader", F.lit(seed))).alias("leader")
    return candidates.groupBy("node").agg(leader)


def _contract_edges(edges: DataFrame, leaders: LookupTable) -> DataFrame:
    """Replace both endpoints of each edge with their leaders."""
    contracted = edges
    for endpoint in ("a", "b"):
        nodes = edges.select(F.col(endpoint).alias("node"))
        joined = leaders.join_to(
            contracted.withColumnRenamed(endpoint, "node"), keys_like=nodes
        )
        contracted = joined.drop("node").withColumnRenamed("leader", endpoint)
    return contracted
