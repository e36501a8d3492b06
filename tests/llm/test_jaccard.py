"""Test the count-vector tree and Jaccard similarity join against an all-pairs comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm.arrays import lengths_to_offsets
from forecourt.llm.count_tree import CountTree
from forecourt.llm.jaccard import JaccardJoin, drop_near_duplicates
from forecourt.llm.shingles import exact_shingle_sets
from tests.comparison import assert_rows_equal
from tests.llm import brute_force
from tests.llm.corpus import create_documents_df, replace_words, generate_text

small_sets = st.sets(st.integers(0, 11), min_size=1)


@settings(deadline=None, database=None)
@given(st.lists(small_sets, min_size=1, max_size=60), st.integers(1, 9))
def test_tree_never_prunes_similar_sets(sets, groups):
    tokens = np.array([token for token_set in sets for token in token_set])
    tree = CountTree(
        tokens, lengths_to_offsets([len(token_set) for token_set in sets]), groups
    )
    for probe, probe_set in enumerate(sets):
        similar = {
            n
            for n, other in enumerate(sets)
            if 4 * len(probe_set & other) >= 3 * len(probe_set | other)
        }
        assert similar - {probe} <= set(tree.candidates(probe, 75))


def test_tree_prunes_texts_that_only_share_a_passage():
    texts = [
        f"{generate_text('shared', 40)} {generate_text(n // 2, 40)}" for n in range(600)
    ]
    tree = CountTree(*exact_shingle_sets(pa.array(texts), 5), groups=128)
    assert all(set(tree.candidates(n, 75)) == {n, n ^ 1} for n in range(600))


def make_skewed_corpus():
    """Build a large near-duplicate cluster with outliers, plus exact duplicates,
    a chain of overlapping texts, and texts that share a passage.
    """
    rng = random.Random(0)
    base = generate_text("base", 80)
    chain_words = generate_text("chain", 200).split()
    texts = [
        replace_words(base, *rng.sample(range(80), rng.choice([1, 1, 2, 3, 4])))
        for _ in range(90)
    ]
    texts += [generate_text("copied", 30)] * 40
    texts += [" ".join(chain_words[start : start + 60]) for start in range(0, 140, 7)]
    texts += [
        f"{generate_text(n, rng.randrange(4, 16))} {generate_text('passage', 50)}"
        for n in range(50)
    ]
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))


def test_splitting_cells_preserves_all_similar_pairs(spark, tiny_tasks):
    docs = make_skewed_corpus()
    join = JaccardJoin(create_documents_df(spark, docs))
    assert_rows_equal(join.components(), brute_force.near_duplicates(docs))

    representatives = {row.representative for row in join.members().collect()}
    distinct = sorted(doc for doc in docs if doc[0] in representatives)
    assert len(distinct) == len({text for _, text in docs})
    similar_pairs = brute_force.find_similar_pairs(distinct)[1].items()
    assert_rows_equal(
        join.pairs(),
        [(distinct[a][0], distinct[b][0], sim) for (a, b), sim in similar_pairs],
    )


def test_template_skew_keeps_tile_size_and_replication_bounded(
    spark, tiny_tasks, monkeypatch
):
    # Each generated document is similar to the template but not to any other document.
    template = generate_text("form", 84)
    docs = [(n, f"{template} {generate_text(n, 20)}") for n in range(400)] + [
        (400, template)
    ]
    original_compare = JaccardJoin._compare
    tile_sizes = []

    def compare_spy(join, tiled, spanning):
        tile_sizes.extend(
            row["count"] for row in tiled.groupBy("cell", "tile").count().collect()
        )
        return original_compare(join, tiled, spanning)

    monkeypatch.setattr(JaccardJoin, "_compare", compare_spy)
    components = JaccardJoin(create_documents_df(spark, docs)).components()
    assert_rows_equal(components.select("component_id"), [(0,)] * len(docs))
    assert max(tile_sizes) < 40 and sum(tile_sizes) < 5 * len(docs)


def test_threshold_is_inclusive_and_null_or_duplicate_ids_are_handled(spark):
    words = generate_text("edge", 104).split()
    docs = [(1, " ".join(words)), (2, " ".join(words[:79])), (3, " ".join(words[26:]))]
    docs += [(None, docs[0][1]), (5, "a b"), (5, "a b")]
    docs += [(5, "c d e f g h i j"), (4, "C d e f g h i")]
    expected = [(1, 100, 1), (2, 75, 1), (3, 74, 3), (None, 100, None)]
    expected += [(5, 1, 4), (5, 1, 4), (5, 4, 4), (4, 3, 4)]
    docs += [(6, "x"), (7, "y"), (8, "x"), (8, "y")]
    expected += [(n, 1, 6) for n in (6, 7, 8, 8)]
    assert_rows_equal(
        JaccardJoin(create_documents_df(spark, docs)).components(), expected
    )


def test_deduplication_keeps_one_document_per_component(spark):
    text = generate_text("kept", 100)
    expected = [
        (1, text, "x"),
        (4, None, "x"),
        (5, "", "x"),
        (6, "", "x"),
        (None, text, "x"),
    ]
    duplicates = [(1, text, "x"), (2, text, "y"), (3, replace_words(text, 50), "z")]
    docs = spark.createDataFrame(
        expected + duplicates, "doc_id int, text string, stays string"
    )
    assert_rows_equal(drop_near_duplicates(docs), expected)


def test_rejects_zero_similarity_threshold(spark):
    with pytest.raises(ValueError, match="percent"):
        JaccardJoin(create_documents_df(spark, []), percent=0)
