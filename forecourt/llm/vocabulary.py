"""Load a SentencePiece vocabulary and pre-tokenize texts at boundaries that no piece can span."""

import os
import struct
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from forecourt.llm.arrays import lengths_to_offsets
from forecourt.llm.blocks import iter_block_slices
from forecourt.llm.texts import (
    Words,
    as_strings,
    code_points,
    unflatten_bytes,
    is_code_point_start,
)

DEFAULT_MODEL = "piece_bpe_32k.model"

# SentencePiece's escape symbol for a space.
SPACE = "\u2581"

# Piece type and model type enums from the model file format.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2

# Protobuf field numbers for the fields read from each message.
_MODEL = {"piece": 1, "trainer": 2, "normalizer": 3}
_PIECE = {"text": 1, "score": 2, "type": 3}
_TRAINER = {
    "model_type": 3,
    "space_as_suffix": 24,
    "byte_fallback": 35,
    "unknown_surface": 44,
}
_NORMALIZER = {
    "character_map": 2,
    "leading_space": 3,
    "squeeze_spaces": 4,
    "escape_spaces": 5,
}

# The trie is traversed level by level, which is inefficient for a few very long pre-tokens.
MAX_TRIE_DEPTH = 64


class PreTokens(NamedTuple):
    """A batch's distinct pre-tokens, split into those suited to a trie (`usual`) and the rest.

    The rest (`odd`) are very long or are single characters, which may be out of vocabulary.
    `occurrences` holds each pre-token's index into `usual + odd`; `offsets` mark each text's start.
    """

    usual: list[str]
    odd: list[str]
    occurrences: np.ndarray
    offsets: np.ndarray


def default_model_path() -> str:
    """Return the default model's path, based on the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)


class Vocabulary:
    """The pieces of a model file. The file is read on construction, so executors do not need it.

    Only lossless models are supported: normalization must be off and byte fallback must be on.
    """

    def __init__(self, path: str):
        fields = list(_fields(Path(path).read_bytes()))
        pieces = [
            _parse_message(value, _PIECE)
            for key, value in fields
            if key == _MODEL["piece"]
        ]
        trainer = _parse_message(dict(fields).get(_MODEL["trainer"], b""), _TRAINER)
        normalizer = _parse_message(
            dict(fields).get(_MODEL["normalizer"], b""), _NORMALIZER
        )

        self.pieces = [piece["text"].decode() for piece in pieces]
        self.scores = [
            struct.unpack("<f", piece.get("score", bytes(4)))[0] for piece in pieces
        ]
        self.types = [piece.get("type", NORMAL) for piece in pieces]
        self.model_type = trainer.get("model_type", UNIGRAM)
        self.unknown_surface = trainer.get("unknown_surface", " \u2047 ".encode())
        self.prefix = SPACE if normalizer.get("leading_space", True) else ""
        self.ids = {
            piece: i for i, piece in enumerate(self.pieces) if self.types[i] == NORMAL
        }

        unsupported = {
            "Unicode normalization": normalizer.get("character_map"),
            "squeezed white space": normalizer.get("squeeze_spaces", True),
            "unescaped white space": not normalizer.get("escape_spaces", True),
            "white space as a suffix": trainer.get("space_as_suffix"),
            "no byte fallback": not trainer.get("byte_fallback"),
            "user-defined or unused pieces": {USER_DEFINED, UNUSED} & set(self.types),
            "characters that occur only within pieces": set("".join(self.ids))
            - set(self.ids),
        }
        if found := [feature for feature, present in unsupported.items() if present]:
            raise ValueError(f"{path} is not supported, as it has {', '.join(found)}")

        self.byte_ids = [self.pieces.index(f"<0x{byte:02X}>") for byte in range(256)]
        bigrams = np.array(
            [(ord(a), ord(b)) for piece in self.ids for a, b in pairwise(piece)]
        )
        alphabet = np.unique(bigrams)
        self._letter_of = np.zeros(alphabet[-1] + 2, np.int32)
        self._letter_of[alphabet] = 1 + np.arange(len(alphabet))
        self._separable = np.ones((len(alphabet) + 1,) * 2, bool)
        self._separable[tuple(self._letter_of[bigrams.T])] = False

    def pre_tokens(self, texts: pa.Array) -> PreTokens:
        """Escape spaces and split texts between characters that are never adjacent in any piece.

        No token can span such a boundary, so each pre-token can be encoded independently.
        """
        parts = [self._split(texts[block]) for block in iter_block_slices(texts)]
        encoded = pa.concat_arrays([part.values for part in parts]).dictionary_encode()
        lengths = pc.utf8_length(encoded.dictionary).to_numpy()
        skip_trie = (lengths == 1) | (lengths > MAX_TRIE_DEPTH)
        words = encoded.dictionary.to_numpy(zero_copy_only=False)
        trie_words = words[~skip_trie].tolist()
        fallback_words = words[skip_trie].tolist()
        ids = (
            np.where(
                skip_trie, len(trie_words) + np.cumsum(skip_trie), np.cumsum(~skip_trie)
            )
            - 1
        )
        offsets = lengths_to_offsets(np.concatenate([part.counts for part in parts]))
        return PreTokens(
            trie_words, fallback_words, ids[encoded.indices.to_numpy()], offsets
        )

    def _split(self, texts: pa.Array) -> Words:
        escaped = [
            text and self.prefix + text.replace(" ", SPACE)
            for text in as_strings(texts)
        ]
        points, offsets = code_points(escaped)
        char_ids = self._letter_of.take(points, mode="clip")
        boundaries = np.ones(len(points) + 1, bool)
        boundaries[1:-1] = self._separable.take(
            char_ids[:-1] * len(self._separable) + char_ids[1:]
        )
        boundaries[offsets] = True
        boundaries = np.flatnonzero(boundaries)
        data = np.frombuffer("".join([*escaped, "\0"]).encode(), np.uint8)
        values = unflatten_bytes(
            data, np.flatnonzero(is_code_point_start(data))[boundaries]
        )
        return Words(
            values.view(pa.large_string()), np.searchsorted(boundaries, offsets)
        )


def _parse_message(data: bytes, field_numbers: dict[str, int]) -> dict:
    values = dict(_fields(data))
    return {
        name: values[number]
        for name, number in field_numbers.items()
        if number in values
    }


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) for each field of a protobuf message."""
    position = 0

    def read_varint() -> int:
        nonlocal position
        value = shift = 0
        while True:
            byte, position = data[position], position + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while position < len(data):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            position += size
            yield field_number, data[position - size : position]
