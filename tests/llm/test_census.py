"""Test duplicate fingerprint detection against exact counts with one or more shuffles."""

import random
from collections import Counter

import numpy as np
import pytest

from forecourt.llm import census
from forecourt.llm.arrays import mix64, concat_ranges, row_numbers
from forecourt.llm.texts import split_words
from tests.comparison import assert_rows_equal


@pytest.mark.parametrize(("radix_bits", "shuffles"), [(14, 1), (4, 2), (3, 3)])
def test_finds_each_duplicate_fingerprint_once(
    spark, monkeypatch, radix_bits, shuffles
):
    def fingerprint_words(texts):
        words = split_words(texts)
        positions = concat_ranges(0, words.counts).astype(np.int32)
        return {
            "row": row_numbers(words.offsets),
            "hash": mix64(words.hashes()),
            "place": positions,
        }

    monkeypatch.setattr(census, "RADIX_BITS", radix_bits)
    monkeypatch.setattr(census, "MARKS_PER_BUCKET", 50)
    monkeypatch.setattr(census, "SAMPLE_FRACTION", 1.0)
    rng = random.Random(0)
    texts = {
        n: ["hot", *(f"w{rng.randrange(9_000)}" for _ in range(24))]
        for n in range(-5, 395)
    }
    rows = [
        *((n, " ".join(words)) for n, words in texts.items()),
        (900, None),
        (901, ""),
    ]
    texts_df = spark.createDataFrame(rows, "owner bigint, text string")
    duplicates_df = census.find_duplicate_fingerprints(
        texts_df, fingerprint_words, ["place"]
    )

    counts = Counter(word for words in texts.values() for word in words)
    min_owner_by_word = {
        word: n for n, words in reversed(texts.items()) for word in words
    }
    expected = [
        (n, position, min_owner_by_word[word], counts[word].bit_length() - 1)
        for n, words in texts.items()
        for position, word in enumerate(words)
        if counts[word] > 1
    ]
    assert (
        duplicates_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == shuffles
    )
    assert_rows_equal(duplicates_df, expected)


def test_pack_count_is_bounded_when_bucket_count_exceeds_batch_size():
    buckets = np.random.default_rng(0).integers(0, 1 << 25, 600_000, np.int32)
    packs = census._pack_fingerprints(
        {"key": buckets.view(np.uint32)}, buckets, 25 - census.RADIX_BITS
    )
    assert len(packs) <= 1 << census.RADIX_BITS
