"""Test suffix sorting, anchor selection and repeated-passage removal against brute force."""

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from forecourt.llm import repeats
from forecourt.llm.repeats import anchor_marks, remove_repeats
from forecourt.llm.spans import total_length
from forecourt.llm.suffixes import bucket_pointers
from forecourt.llm.texts import flatten_bytes
from tests.comparison import assert_rows_equal
from tests.llm import brute_force
from tests.llm.corpus import create_documents_df, replace_words, generate_text

parts = st.sampled_from(
    [b"a", b"\0", b"\xff", b"ab" * 9, b"a" * 30, b"some longer passage"]
)
repetitive_texts = st.lists(
    st.lists(parts, max_size=12).map(b"".join), min_size=1, max_size=5
)


@settings(deadline=None, database=None)
@given(repetitive_texts, st.integers(1, 120))
def test_bucket_pointers_sort_suffixes_to_given_depth(texts, depth):
    positions, pointers = bucket_pointers(*flatten_bytes(pa.array(texts)), depth)
    substrings = [
        text[n : n + depth] for text in texts for n in range(len(text) - depth + 1)
    ]
    assert [b"".join(texts)[n : n + depth] for n in positions] == substrings
    buckets = sorted(set(zip(pointers, substrings, strict=True)))
    assert [substring for _, substring in buckets] == sorted(set(substrings))
    assert len(buckets) == len(set(pointers))


@settings(deadline=None, database=None)
@given(
    repetitive_texts,
    st.integers(1, 60),
    st.lists(st.booleans(), min_size=4, max_size=4),
)
def test_identical_windows_share_a_duplicate_anchor_fingerprint(
    texts, width, frequent_mask
):
    fingerprints = anchor_marks(pa.array(texts), width, np.array(frequent_mask))
    anchors_by_window = defaultdict(dict)
    for row, anchor, start, end in zip(*fingerprints.values(), strict=True):
        for n in range(start, end):
            anchors_by_window[texts[row][n : n + width]][row, n] = anchor
    assert sum(map(len, anchors_by_window.values())) == sum(
        max(0, len(t) - width + 1) for t in texts
    )
    for anchors in anchors_by_window.values():
        (anchor,) = set(anchors.values())
        assert len(anchors) == 1 or Counter(fingerprints["hash"])[anchor] > 1


def test_surrounding_text_is_not_anchored_in_frequent_passage(spark, monkeypatch):
    monkeypatch.setattr(repeats, "SAMPLE_FRACTION", 1.0)
    passage = generate_text("passage", 60)
    texts = [
        f"{generate_text(n, 50)}{n:03}{passage}{n:03}{generate_text(n + 99, 50)}".encode()
        for n in range(50)
    ]
    chunks = spark.createDataFrame(enumerate(texts), "owner bigint, text binary")

    def count_hot_anchor_windows(frequent_mask):
        fingerprints = anchor_marks(pa.array(texts), 200, frequent_mask)
        anchor_counts = Counter(fingerprints["hash"])
        return (fingerprints["end"] - fingerprints["start"])[
            [anchor_counts[anchor] > 20 for anchor in fingerprints["hash"]]
        ].sum()

    passage_window_count = len(texts) * (len(passage) - 199)
    assert (
        count_hot_anchor_windows(repeats._find_frequent_qgrams(chunks, 200))
        < 1.1 * passage_window_count
    )
    assert count_hot_anchor_windows(np.zeros(1, bool)) > 1.3 * passage_window_count


@pytest.mark.parametrize("width", [24, 200])
def test_finds_all_repeats_when_shards_are_split(spark, tiny_tasks, width):
    rng = random.Random(0)
    base = generate_text("base", 90, "de")
    texts = [replace_words(base, *rng.sample(range(90), 6)) for _ in range(60)]
    texts += [
        f"{generate_text(n, 40)} {generate_text('line', 20)} {generate_text(n % 40 + 99, 40)}"
        for n in range(50)
    ]
    docs = [*enumerate(texts), (None, generate_text(1, 70, "ru")), (7, "ab" * 500)]
    docs += [(8, generate_text("twice", 99))] * 2

    spans = F.col("removed_spans")
    result_df = remove_repeats(create_documents_df(spark, docs), width)
    assert_rows_equal(
        result_df.select(
            "doc_id", total_length(spans), F.size(spans), F.sha2("kept", 256)
        ),
        [
            (doc_id, *rest)
            for doc_id, _, *rest in brute_force.repeated_passages(docs, width)
        ],
    )


def test_span_can_end_inside_multibyte_character(spark):
    result_df = remove_repeats(
        create_documents_df(spark, [(1, "x same ä"), (2, "y same ö"), (3, None)]), 5
    )
    spans = [{"start": 1, "end": 8}]
    expected = [(1, spans, b"x\xa4"), (2, spans, b"y\xb6"), (3, [], b"")]
    assert_rows_equal(result_df.drop("text"), expected)
