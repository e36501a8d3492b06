"""Vectorized word splitting and hashing for blocks of texts, avoiding a Python object per word."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from forecourt.llm.arrays import (
    GOLDEN_GAMMA,
    uint64_windows,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
)

WHITESPACE = b" \t\n\v\f\r"


class Words(NamedTuple):
    """A flat array of the words in a batch of texts; `offsets` mark where each text starts."""

    values: pa.Array
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def ids(self) -> np.ndarray:
        """Dictionary-encode the words as zero-based IDs. Only equal words share an ID."""
        return self.values.dictionary_encode().indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, stable across tasks."""
        data, offsets = flatten_bytes(self.values)
        chunk_counts = (np.diff(offsets) + 7) >> 3
        chunk_indices = concat_ranges(0, chunk_counts)
        starts = np.repeat(offsets[:-1], chunk_counts) + 8 * chunk_indices
        remaining = np.repeat(offsets[1:], chunk_counts) - starts
        excess_bits = (8 * np.maximum(8 - remaining, 0)).view(np.uint64)
        chunks = uint64_windows(data)[starts] >> excess_bits
        salted = mix64(mix64(chunks) + remaining.view(np.uint64) * GOLDEN_GAMMA)
        return row_sums(salted, lengths_to_offsets(chunk_counts), np.uint64)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    _, offsets, data = (
        filled := texts.cast(pa.large_binary()).fill_null(b"")
    ).buffers()
    offsets = np.frombuffer(offsets, np.int64)[filled.offset :][: len(filled) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def unflatten_bytes(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build a binary array by splitting `data` at `offsets`; the inverse of `flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def bytes_isin(data: np.ndarray, values: bytes) -> np.ndarray:
    """Return a mask of the bytes that are in `values`."""
    table = np.zeros(256, bool)
    table[list(values)] = True
    return np.frombuffer(data.tobytes().translate(table.tobytes()), bool)


def is_code_point_start(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes that start a code point."""
    return (data & 0xC0) != 0x80


def as_strings(texts: pa.Array) -> list[str]:
    """Decode texts to Python strings. Nulls become empty, and invalid UTF-8 becomes U+FFFD."""
    return [
        (text or b"").decode(errors="replace")
        for text in texts.cast("binary").to_pylist()
    ]


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and their offsets."""
    points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    return points, lengths_to_offsets(
        np.fromiter(map(len, texts), np.int64, len(texts))
    )


def split_words(
    texts: pa.Array, separators: bytes = WHITESPACE, *, lower: bool = False
) -> Words:
    """Split texts into non-empty words on the ASCII `separators`. `lower` lowercases A-Z only."""
    data, offsets = flatten_bytes(texts)
    is_word_byte = ~bytes_isin(data, separators)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    lengths = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1 - starts
    word_bytes = data.tobytes().translate(
        bytes(range(256)).lower() if lower else None, separators
    )
    return Words(
        unflatten_bytes(word_bytes, lengths_to_offsets(lengths)),
        np.searchsorted(starts, offsets),
    )
