"""Exact Jaccard similarity self-join on word shingles, using count-vector R-trees.

A tree over the whole corpus would not fit in one task, so documents are partitioned into cells:

1. Documents with identical shingle sets are represented by the one with the lowest id.
2. Prefix filtering: shingles are ordered globally, rarest first. The first shingle shared by two
   similar sets must occur early in both, so a document is assigned only to the cells of its prefix
   shingles. Most documents have only unique shingles in their prefix and are assigned to no cell.
3. Within each cell, a `CountTree` bounds the overlaps, and the remaining candidate pairs are
   verified against the texts. A cell that is too large for one task is split into tiles.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.llm import shingles
from forecourt.llm.blocks import with_block_results
from forecourt.llm.census import find_duplicate_fingerprints
from forecourt.llm.count_tree import CountTree, is_similar
from forecourt.llm.frames import join_lookup
from forecourt.operators.components import connected_components
from forecourt.operators.joins import LookupTable, lookup
from forecourt.sources.scratch import (
    materialize_with_count,
    materialize_with_metrics,
    stage,
)

# Target shingles per tile. Each document counts as at least MIN_WEIGHT, to bound the pair count.
TILE_SHINGLES = 250_000
MIN_WEIGHT = 1_000


class JaccardJoin:
    """Match documents whose sets of `words`-word shingles are at least `percent` similar.

    `docs` has an integer `doc_id` and a `text`; `groups` is the length of the count vectors. Rows
    with null text, no words or a null id never match. Rows that share an id are treated as one
    document, which can match through any of its texts. The `percent` threshold is inclusive.
    """

    def __init__(
        self, docs: DataFrame, words: int = 5, percent: int = 75, groups: int = 128
    ):
        if not 0 < percent <= 100:
            raise ValueError(f"percent must be above 0 and at most 100, not {percent}")
        self.words = words
        self.percent = percent
        self.groups = groups
        docs = docs.select(F.col("doc_id").cast("bigint"), "text")
        self._members = stage(self._represented(docs))
        self._cells, metrics = materialize_with_metrics(
            self._dealt_into_cells(docs), stage, most_tiles=F.max("tiles")
        )
        self._has_cut_cells = (metrics["most_tiles"] or 0) > 1
        candidate_ids = self._cells.select("doc_id").distinct()
        self._texts = stage(
            lookup(docs, candidate_ids, ["doc_id"], "left_semi").distinct()
        )

    def members(self) -> DataFrame:
        """Return `doc_id`, `n_shingles` and the shingle set's `representative` per input row."""
        return self._members

    def pairs(self) -> DataFrame:
        """Return all matching pairs of representatives, `doc_a` < `doc_b`, with their `similarity`.

        The output is quadratic in the size of a near-duplicate cluster. `components` avoids this.
        """
        cells = self._cells.withColumn("label", F.col("doc_id"))
        edges = self._compare(_build_tile_grid(cells, cells), spanning=False)
        return edges.groupBy("doc_a", "doc_b").agg(
            F.max("similarity").alias("similarity")
        )

    def components(self) -> DataFrame:
        """Return `doc_id`, `n_shingles` and the connected component's lowest id per input row.

        A pair is verified only if it is not already connected. In a split cell, each document is
        hashed to two tiles, which connects large near-duplicate clusters at linear cost. Only
        documents outside the cell's largest component are then compared with the rest, subject to
        the size filter.
        """
        tile = F.explode(
            F.array_distinct(F.array(_tile_id("tiles", 0), _tile_id("tiles", 1)))
        )
        tiled = self._cells.select("cell", tile.alias("tile"), "doc_id")
        tiled = tiled.withColumns({"label": F.col("doc_id"), "is_probe": F.lit(True)})
        label_maps = [self._merge(tiled)]
        if self._has_cut_cells:
            unresolved, n_unresolved = materialize_with_count(
                self._unsettled(label_maps[0]), stage
            )
            label_maps += [self._merge(unresolved)] if n_unresolved else []

        labelled = self._members.withColumnRenamed("representative", "label")
        for label_map in label_maps:
            labelled = _relabel(labelled, label_map)
        return labelled.select(
            "doc_id", "n_shingles", F.col("label").alias("component_id")
        )

    def _represented(self, docs: DataFrame) -> DataFrame:
        describe = partial(shingles.describe_sets, length=self.words)
        sets = with_block_results(
            docs, "text", describe, "n_shingles bigint, fingerprint binary"
        )
        sets = stage(sets.drop("text"))
        by_fingerprint = sets.filter(F.col("n_shingles") > 0).groupBy("fingerprint")
        set_counts = by_fingerprint.agg(
            F.min("doc_id").alias("first"), F.count("*").alias("copies")
        )
        joined = lookup(
            sets,
            set_counts.filter("copies > 1").drop("copies"),
            ["fingerprint"],
            "left",
        )
        representative = F.when(
            F.col("doc_id").isNotNull(), F.coalesce("first", "doc_id")
        )
        return joined.select(
            "doc_id", "n_shingles", representative.alias("representative")
        )

    def _dealt_into_cells(self, docs: DataFrame) -> DataFrame:
        """Assign documents to cells so that similar sets share at least one cell.

        Returns `cell`, its tile count `tiles`, `doc_id`, `size` and `limit`. Within a cell, a set
        can match only larger sets and sets whose size is at most its `limit`.
        """
        keyed_docs = docs.filter(F.col("doc_id").isNotNull()).withColumnRenamed(
            "doc_id", "owner"
        )
        shared = find_duplicate_fingerprints(
            keyed_docs, partial(shingles.shingle_marks, length=self.words)
        )
        shared = shared.withColumnsRenamed({"owner": "doc_id", "leader": "cell"})
        # An id with several distinct texts connects their groups, so it must be compared too.
        is_representative = F.bool_or(F.col("doc_id") == F.col("representative"))
        should_compare = is_representative | (
            F.min("representative") < F.max("representative")
        )
        min_size = F.when(should_compare, F.min("n_shingles")).alias("size")
        sizes = self._members.groupBy("doc_id").agg(min_size).dropna()

        # `reach` is an upper bound on the overlap of pairs whose first shared shingle is in this cell.
        suffix_window = Window.partitionBy("doc_id").orderBy(
            F.desc("commonness"), F.desc("cell")
        )
        max_overlap, size = F.col("reach"), F.col("size")
        max_match_size = (
            F.floor(max_overlap * (100 + self.percent) / self.percent) - size
        )
        prefixes = stage(
            shared.groupBy("doc_id", "commonness", "cell")
            .count()
            .join(sizes.hint("merge"), "doc_id")
            .withColumn("reach", F.sum("count").over(suffix_window))
            .filter(is_similar(max_overlap, size, max_overlap, self.percent))
            .groupBy("doc_id", "cell", "size")
            .agg(F.max(F.least(size, max_match_size)).alias("limit"))
        )
        cells = prefixes.groupBy("cell").agg(
            F.min(F.when(_may_be_smaller(), size)).alias("smallest"),
            F.least(_tile_count(F.lit(True)), F.floor(F.count("*") / 2)).alias("tiles"),
        )
        assignments = lookup(
            prefixes, cells.filter("smallest IS NOT NULL AND tiles > 0"), ["cell"]
        )
        return assignments.filter(F.col("limit") >= F.col("smallest")).drop("smallest")

    def _unsettled(self, label_map: LookupTable) -> DataFrame:
        """Build tiles for pairs in a split cell with a document outside its largest component."""
        split_cells = self._cells.filter(F.col("tiles") > 1).withColumn(
            "label", F.col("doc_id")
        )
        split_cells = stage(_relabel(split_cells, label_map))
        label_counts = split_cells.groupBy("cell", "label").count().groupBy("cell")
        split_cells = lookup(
            split_cells,
            label_counts.agg(F.max_by("label", "count").alias("largest")),
            ["cell"],
        )
        in_largest = split_cells.filter("label = largest")
        remaining = split_cells.filter("label <> largest")

        # A remaining document can be either side of a pair. Use a separate grid when it is smaller.
        def rehash_cell(df: DataFrame) -> DataFrame:
            return df.withColumn("cell", F.xxhash64("cell"))

        return _build_tile_grid(
            remaining.union(rehash_cell(in_largest)),
            split_cells.union(rehash_cell(remaining)),
        )

    def _merge(self, tiled: DataFrame) -> LookupTable:
        """Map each `label` to the `lowest` label in its connected component across these tiles."""
        labels = stage(
            connected_components(self._compare(tiled, spanning=True).drop("similarity"))
        )
        min_labels = labels.groupBy("component").agg(F.min("node").alias("lowest"))
        mapping = lookup(labels, min_labels, ["component"]).filter(
            F.col("node") != F.col("lowest")
        )
        return LookupTable(
            mapping.select(F.col("node").alias("label"), "lowest"), ["label"]
        )

    def _compare(self, tiled: DataFrame, spanning: bool) -> DataFrame:
        settings = (self.words, self.percent, self.groups, spanning)

        def link_tile(tile: pa.Table) -> pa.Table:
            return _link_tile(tile, *settings)

        tiles = tiled.join(self._texts, "doc_id").groupBy("cell", "tile")
        return tiles.applyInArrow(
            link_tile, "doc_a bigint, doc_b bigint, similarity double"
        )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep the lowest-id document of each `JaccardJoin` component, leaving columns unchanged.

    Rows with the same id and text are deduplicated. Documents with no match are always kept.
    """
    components = (
        JaccardJoin(docs, **options).components().filter(F.col("doc_id").isNotNull())
    )
    is_canonical = F.bool_or(F.col("doc_id") == F.col("component_id")).alias("stays")
    doc_status = components.groupBy("doc_id").agg(
        is_canonical, F.count("*").alias("copies")
    )
    duplicates, metrics = materialize_with_metrics(
        doc_status.filter("copies > 1 OR NOT stays"),
        stage,
        repeated=F.count_if("stays"),
    )
    doc_id = F.col("doc_id").cast("bigint")
    unique_docs = join_lookup(
        docs, duplicates.select("doc_id"), "left_anti", doc_id=doc_id
    )
    if not metrics["repeated"]:
        return unique_docs
    repeated_docs = join_lookup(
        docs, duplicates.filter("stays").select("doc_id"), "left_semi", doc_id=doc_id
    )
    return unique_docs.union(repeated_docs.dropDuplicates(["doc_id", "text"]))


def _may_be_smaller() -> Column:
    """Check if a set can match one of equal size, which the smaller set of a pair must allow."""
    return F.col("limit") == F.col("size")


def _tile_count(chosen: Column) -> Column:
    """Aggregate the number of tiles needed for rows matching `chosen`, or null if none match."""
    return F.ceil(
        F.sum(F.when(chosen, F.greatest("size", F.lit(MIN_WEIGHT)))) / TILE_SHINGLES
    )


def _tile_id(tile_count_col: str, seed: int) -> Column:
    return F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.col(tile_count_col))


def _relabel(rows: DataFrame, label_map: LookupTable) -> DataFrame:
    joined = label_map.join_to(rows, "left")
    return joined.withColumn("label", F.coalesce("lowest", "label")).drop("lowest")


def _build_tile_grid(larger: DataFrame, smaller: DataFrame) -> DataFrame:
    """Replicate each cell's rows across a tile grid so that every candidate pair shares a tile."""
    is_probe = F.col("is_probe")
    size = F.col("size")
    limit = F.col("limit")
    build_side = smaller.filter(_may_be_smaller()).withColumn("is_probe", F.lit(False))
    candidates = larger.withColumn("is_probe", F.lit(True)).union(build_side)
    size_bounds = candidates.groupBy("cell").agg(
        F.max(F.when(is_probe, limit)).alias("most"),
        F.min(F.when(~is_probe, size)).alias("least"),
    )
    can_match = F.when(is_probe, limit >= F.col("least")).otherwise(
        size <= F.col("most")
    )
    candidates = stage(lookup(candidates, size_bounds, ["cell"]).filter(can_match))

    shape = (
        _tile_count(is_probe).alias("height"),
        _tile_count(~is_probe).alias("width"),
    )
    grids = candidates.groupBy("cell").agg(*shape)
    width, step = F.col("width"), F.col("step")
    steps = F.explode(
        F.sequence(F.lit(0), F.when(is_probe, width).otherwise(F.col("height")) - 1)
    )
    replicated = lookup(candidates, grids, ["cell"]).withColumn("step", steps)
    probe_tile = _tile_id("height", 0) * width + step
    build_tile = step * width + _tile_id("width", 0)
    tile = F.when(is_probe, probe_tile).otherwise(build_tile)
    return replicated.select("cell", tile.alias("tile"), "doc_id", "label", "is_probe")


def _link_tile(
    tile: pa.Table, words: int, percent: int, groups: int, spanning: bool
) -> pa.Table:
    """Return edges between the labels of the tile's probe rows and those of their matches.

    With `spanning`, matching labels are merged immediately, and each label is instead paired with
    the lowest label in its component.
    """
    tokens, offsets = shingles.exact_shingle_sets(tile["text"].combine_chunks(), words)
    sets = np.split(tokens, offsets[1:-1])
    tree = CountTree(tokens, offsets, groups)
    input_labels = tile["label"].to_numpy()
    is_probe = tile["is_probe"].to_numpy()
    labels, edges = input_labels.copy(), []
    probe_by_token = np.full(tokens.max(initial=0) + 1, -1)

    for probe in np.flatnonzero(is_probe & (tree.sizes > 0)).tolist():
        probe_by_token[sets[probe]] = probe
        candidates = tree.candidates(probe, percent)
        candidates = candidates[
            (labels[candidates] != labels[probe])
            & ((candidates < probe) | ~is_probe[candidates])
        ]
        while len(candidates):
            candidate = candidates[0]
            candidates = candidates[1:]
            overlap = np.count_nonzero(probe_by_token[sets[candidate]] == probe)
            probe_size = len(sets[probe])
            candidate_size = len(sets[candidate])
            if not is_similar(overlap, probe_size, candidate_size, percent):
                continue
            low, high = sorted((labels[probe], labels[candidate]))
            if spanning:
                labels[labels == high] = low
                candidates = candidates[labels[candidates] != low]
            else:
                edges.append(
                    (low, high, overlap / (probe_size + candidate_size - overlap))
                )

    edges += [
        (low, high, None)
        for low, high in zip(labels, input_labels, strict=True)
        if low != high
    ]
    fields = {"doc_a": pa.int64(), "doc_b": pa.int64(), "similarity": pa.float64()}
    return pa.Table.from_struct_array(pa.array(edges, pa.struct(fields)))
