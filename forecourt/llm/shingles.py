"""Convert texts to sets of shingles (word n-grams), lowercasing ASCII letters only.

A text shorter than the shingle length produces a single shingle containing all its words. A text
with no words produces none.
"""

from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa

from forecourt.llm import arrays
from forecourt.llm.texts import Words, split_words

ShingleSets = tuple[np.ndarray, np.ndarray]


def hashed_shingle_sets(texts: pa.Array, length: int) -> ShingleSets:
    """Return each text's sorted 64-bit shingle hashes (stable across tasks) and the row offsets."""
    words = split_words(texts, lower=True)
    hashes, starts, offsets = _pad_short_texts(words, words.hashes(), length)
    return _deduplicate_per_row(arrays.sequence_hashes(hashes, starts, length), offsets)


def exact_shingle_sets(texts: pa.Array, length: int) -> ShingleSets:
    """Return each text's shingles as collision-free IDs, comparable only within this batch."""
    words = split_words(texts, lower=True)
    ids, starts, offsets = _pad_short_texts(words, words.ids() + 1, length)
    return _deduplicate_per_row(arrays.sequence_ids(ids, length)[starts], offsets)


def describe_sets(texts: pa.Array, length: int) -> dict:
    """Return the size and 128-bit fingerprint of each text's shingle set."""
    hashes, offsets = hashed_shingle_sets(texts, length)
    digests = [
        blake2b(hashes[a:b], digest_size=16).digest()
        for a, b in pairwise(offsets.tolist())
    ]
    return {"n_shingles": np.diff(offsets), "fingerprint": digests}


def shingle_marks(texts: pa.Array, length: int) -> dict[str, np.ndarray]:
    """Return the row index and hash of each text's distinct shingles, for frequency counting."""
    hashes, offsets = hashed_shingle_sets(texts, length)
    return {"row": arrays.row_numbers(offsets), "hash": hashes}


def _pad_short_texts(words: Words, values: np.ndarray, length: int) -> tuple:
    """Zero-pad short texts and return the padded word values, shingle starts and row offsets."""
    padded_lengths = np.where(words.counts > 0, np.maximum(words.counts, length), 0)
    offsets = arrays.lengths_to_offsets(padded_lengths)
    padded = np.zeros(offsets[-1], values.dtype)
    padded[arrays.concat_ranges(offsets[:-1], words.counts)] = values
    n_shingles = np.maximum(padded_lengths - length + 1, 0)
    return (
        padded,
        arrays.concat_ranges(offsets[:-1], n_shingles),
        arrays.lengths_to_offsets(n_shingles),
    )


def _deduplicate_per_row(values: np.ndarray, offsets: np.ndarray) -> ShingleSets:
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    run_starts = arrays.run_offsets(values, arrays.row_numbers(offsets))[:-1]
    return values[run_starts], np.searchsorted(run_starts, offsets)
