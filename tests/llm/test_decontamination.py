"""Test Wu-Manber search against brute force, plus benchmark sharding and document filtering."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm.decontamination import (
    BenchmarkIndex,
    drop_contaminated,
    find_contamination,
)
from forecourt.llm.texts import Words
from tests.comparison import assert_rows_equal
from tests.llm import brute_force
from tests.llm.corpus import (
    BENCHMARK_ITEMS,
    create_documents_df,
    make_edge_case_texts,
    generate_text,
)

two_letter_texts = st.lists(st.sampled_from(["a ", "B,", "a-", "é "]), max_size=30).map(
    "".join
)


def build_benchmark_index(items):
    ids = [str(n) for n, _ in items]
    texts = [text for _, text in items]
    schema = pa.schema({"item_id": "string", "text": "string"})
    return BenchmarkIndex(pa.table([ids, texts], schema=schema), window=10)


def assert_matches_brute_force(texts, items):
    actual = build_benchmark_index(items).search(pa.array(texts, pa.string()))
    expected = brute_force.benchmark_overlap(enumerate(texts), items)
    for n, word_count, hit_count, _, items_digest, _ in expected:
        assert actual["n_words"][n] == word_count
        assert (
            sum(span["end"] - span["start"] for span in actual["hit_spans"][n].as_py())
            == hit_count
        )
        assert (
            brute_force.digest(",".join(actual["item_ids"][n].as_py())) == items_digest
        )


@settings(deadline=None, database=None)
@given(
    st.lists(st.none() | two_letter_texts, min_size=1),
    st.lists(two_letter_texts, max_size=6),
)
def test_shifts_do_not_skip_matches(texts, items):
    assert_matches_brute_force(texts + items[:2], list(enumerate(items, 8)))


def test_hash_collisions_do_not_cause_false_matches(monkeypatch):
    monkeypatch.setattr(
        Words, "hashes", lambda words: np.zeros(len(words.values), np.uint64)
    )
    assert_matches_brute_force(
        [generate_text(1, 30), generate_text(2, 30)], [(1, generate_text(1, 12))]
    )


def test_windows_do_not_cross_document_boundaries():
    words = generate_text(1, 10).split()
    assert_matches_brute_force(
        [" ".join(words[:5]), " ".join(words[5:])], [(1, generate_text(1, 10))]
    )


def test_search_skips_most_positions_in_clean_text(monkeypatch):
    index = build_benchmark_index([(n, generate_text(n, 40)) for n in range(20)])
    original_slots = index.tables[0]._slots
    probe_counts = []

    def slots_spy(hashes, starts):
        probe_counts.append(len(starts))
        return original_slots(hashes, starts)

    monkeypatch.setattr(index.tables[0], "_slots", slots_spy)
    index.search(pa.array([generate_text("clean", 10_000)]))
    assert sum(probe_counts) < 10_000 / 6


def test_sharded_benchmark_matches_unsharded(spark):
    docs = create_documents_df(
        spark, [(None, text) for text in make_edge_case_texts()[:-1] * 2]
    )
    benchmark = spark.createDataFrame(BENCHMARK_ITEMS, "item_id bigint, text string")
    unsharded_df = find_contamination(docs, benchmark)
    sharded_df = find_contamination(docs, benchmark, max_shard_bytes=120)
    assert_rows_equal(sharded_df.select(*unsharded_df.columns), unsharded_df)


@pytest.mark.parametrize("items", [BENCHMARK_ITEMS, []], ids=["benchmark", "no items"])
def test_drop_contaminated_preserves_clean_documents(spark, items):
    rows = [
        (1, None, 7),
        (1, None, 7),
        (2, generate_text(0, 50), 7),
        (3, "the LonelyWord", 0),
    ]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_hit int")
    clean_df = drop_contaminated(
        docs, spark.createDataFrame(items, "item_id bigint, text string")
    )
    assert_rows_equal(clean_df, rows[:3] if items else rows)
