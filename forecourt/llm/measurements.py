"""Text statistics used by the quality rules. Words are split on ASCII whitespace."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from forecourt.llm.arrays import row_numbers, row_sums, sequence_ids
from forecourt.llm.blocks import with_block_results
from forecourt.llm.texts import (
    WHITESPACE,
    Words,
    bytes_isin,
    flatten_bytes,
    split_words,
    is_code_point_start,
)

MEASUREMENTS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters among SYMBOLS",
    "n_capitals": "letters from A to Z",
    "n_letter_words": "words with an ASCII letter or a character beyond ASCII",
    "n_repeat_words": "words in windows of REPEAT_WINDOW words that occur twice, the first too",
    "n_lines": "lines with a word",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_cut_lines": "lines that end in an ellipsis",
}

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3

_CAPITALS = string.ascii_uppercase.encode()
_LETTERS = string.ascii_letters.encode() + bytes(range(128, 256))


def with_measurements(docs: DataFrame) -> DataFrame:
    """Add the `MEASUREMENTS` columns, computed from `text`. All are zero for null or empty text."""
    schema = ", ".join(f"{name} bigint" for name in MEASUREMENTS)
    return with_block_results(docs, "text", _measure_texts, schema)


def _measure_texts(texts: pa.Array) -> dict:
    words = split_words(texts)
    data, word_bounds = flatten_bytes(words.values)
    text_bounds = word_bounds[words.offsets]
    return {
        "n_words": words.counts,
        "word_chars": row_sums(is_code_point_start(data), text_bounds),
        "n_symbols": row_sums(bytes_isin(data, SYMBOLS), text_bounds),
        "n_capitals": row_sums(bytes_isin(data, _CAPITALS), text_bounds),
        "n_letter_words": row_sums(
            row_sums(bytes_isin(data, _LETTERS), word_bounds) > 0, words.offsets
        ),
        "n_repeat_words": row_sums(_in_repeated_window(words), words.offsets),
        **_measure_lines(split_words(texts, b"\n")),
    }


def _in_repeated_window(words: Words) -> np.ndarray:
    rows = row_numbers(words.offsets)
    window_ids = sequence_ids(words.ids(), REPEAT_WINDOW)
    starts = np.flatnonzero(rows[: len(window_ids)] == rows[REPEAT_WINDOW - 1 :])
    keys = rows[starts] << 32 | window_ids[starts]
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    repeated_starts = starts[counts[inverse] > 1]
    is_covered = np.zeros(len(rows), bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[repeated_starts + offset] = True
    return is_covered


def _measure_lines(lines: Words) -> dict:
    data, line_bounds = flatten_bytes(lines.values)
    has_word = row_sums(~bytes_isin(data, WHITESPACE), line_bounds) > 0
    is_duplicate = has_word.copy()
    is_duplicate[
        np.unique(row_numbers(lines.offsets) << 32 | lines.ids(), return_index=True)[1]
    ] = False
    is_truncated = pc.or_(
        pc.ends_with(lines.values, "..."), pc.ends_with(lines.values, "\u2026")
    )
    return {
        "n_lines": row_sums(has_word, lines.offsets),
        "n_dup_lines": row_sums(is_duplicate, lines.offsets),
        "n_cut_lines": row_sums(
            is_truncated.to_numpy(zero_copy_only=False), lines.offsets
        ),
    }
