"""SentencePiece-compatible byte-pair encoding (BPE) and decoding.

Encoding uses dynamic programming (DP) instead of applying merges to the text. A token sequence is a
valid encoding if and only if each adjacent pair is the encoding of its concatenated text, and every
prefix of a valid encoding is also valid. Each text prefix therefore has a unique last token: the
piece ending there that is compatible with the preceding token. A forward pass fills a table of last
tokens, and backtracking recovers the encoding.
(Berglund and van der Merwe, "Formalizing BPE tokenization", 2023.)
"""

import math
import re
import sys
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from forecourt.llm.arrays import lengths_to_offsets, row_sums
from forecourt.llm.blocks import with_block_results
from forecourt.llm.prefixes import (
    NO_PIECE,
    TRIE_TEXT_BYTES,
    PairMemo,
    PieceAutomaton,
    PrefixTrie,
)
from forecourt.llm.texts import unflatten_bytes, flatten_bytes
from forecourt.llm.vocabulary import BPE, BYTE, CONTROL, SPACE, UNKNOWN, Vocabulary

_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add `ids`, the token ids of `text` without BOS or EOS. Null or empty text has no tokens.

    Ties between merge scores are broken leftmost first. Each row is encoded independently.
    """
    encoder = Encoder(vocabulary)
    return with_block_results(docs, "text", encoder, "ids array<int>", TRIE_TEXT_BYTES)


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add `decoded`, the text of `ids`. A null array is treated as empty; out-of-range ids raise.

    Control tokens are skipped, and each invalid UTF-8 byte is replaced with U+FFFD.
    """
    return with_block_results(df, "ids", Decoder(vocabulary), "decoded string")


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Apply `encode` and then `decode`, using one Python worker per task instead of two."""
    encoder = Encoder(vocabulary)
    decoder = Decoder(vocabulary)

    def encode_decode(texts: pa.Array) -> dict:
        encoded = encoder(texts)
        return encoded | decoder(encoded["ids"])

    return with_block_results(
        docs, "text", encode_decode, "ids array<int>, decoded string", TRIE_TEXT_BYTES
    )


class Encoder:
    """Encodes batches of texts, sharing one DP table across all pre-token prefixes in a batch."""

    def __init__(self, vocabulary: Vocabulary):
        if vocabulary.model_type != BPE:
            raise ValueError("encoding needs a merge model")
        self._vocabulary = vocabulary
        self._scores = {
            piece: vocabulary.scores[n] for piece, n in vocabulary.ids.items()
        }
        self._histories = {
            n: _merge_history(p, self._scores) for p, n in vocabulary.ids.items()
        }
        # A piece cannot appear in any encoding unless its own characters merge into it.
        reachable = {
            p: n for p, n in vocabulary.ids.items() if self._histories[n][-1][0] == p
        }
        self._automaton = PieceAutomaton(reachable)
        self._all_compatible = PairMemo(self._compatible)

    def __call__(self, texts: pa.Array) -> dict:
        trie_words, fallback_words, occurrences, offsets = self._vocabulary.pre_tokens(
            texts
        )
        trie = PrefixTrie(trie_words)
        ids, id_offsets = self._read_backwards(trie, *self._last_tokens(trie))
        fallback_ids = [
            np.array(self._alone(word), np.int32).tobytes() for word in fallback_words
        ]
        packed = pa.concat_arrays(
            [
                unflatten_bytes(ids, 4 * id_offsets),
                pa.array(fallback_ids, pa.large_binary()),
            ]
        )
        data, byte_offsets = flatten_bytes(packed.take(occurrences))
        row_offsets = (byte_offsets[offsets] // 4).astype(np.int32)
        return {"ids": pa.ListArray.from_arrays(row_offsets, data.view(np.int32))}

    def _last_tokens(self, trie: PrefixTrie) -> tuple[np.ndarray, np.ndarray]:
        """Return the last token and the token count of each prefix."""
        last = np.full(trie.size, NO_PIECE)
        counts = np.zeros(trie.size, np.int32)
        for nodes, tokens in trie.levels(self._automaton):
            while len(nodes):
                prev = trie.ancestors(nodes, self._automaton.lengths[tokens])
                shorter = self._automaton.shorter[tokens]
                last[nodes], counts[nodes] = tokens, counts[prev] + 1
                # Exactly one candidate is compatible, so skip the check for a piece that covers
                # the whole prefix or is the last remaining candidate.
                pending = np.flatnonzero((prev > 0) & (shorter != NO_PIECE))
                rejected = pending[
                    self._all_compatible(last[prev[pending]], tokens[pending]) == 0
                ]
                nodes, tokens = nodes[rejected], shorter[rejected]
        return last, counts

    def _read_backwards(
        self, trie: PrefixTrie, last: np.ndarray, counts: np.ndarray
    ) -> tuple:
        """Backtrack to recover the token ids of all words in the trie, with per-word offsets."""
        offsets = lengths_to_offsets(counts[trie.terminals])
        ids = np.empty(offsets[-1], np.int32)
        nodes = trie.terminals
        positions = offsets[1:] - 1
        while len(nodes):
            ids[positions] = last[nodes]
            nodes = trie.ancestors(nodes, self._automaton.lengths[last[nodes]])
            nodes, positions = nodes[nodes > 0], positions[nodes > 0] - 1
        return ids, offsets

    def _alone(self, word: str) -> list[int]:
        """Encode one pre-token without the trie. Out-of-vocabulary characters use byte fallback."""
        if word[0] not in self._vocabulary.ids:
            return [self._vocabulary.byte_ids[byte] for byte in word.encode()]
        last = [NO_PIECE]
        is_compatible = cache(self._compatible)
        for end, matches in enumerate(self._automaton.matches(word), 1):
            last.append(
                next(
                    token
                    for token, n in matches
                    if n == end or is_compatible(last[-n], token)
                )
            )
        ids = []
        while end:
            ids.append(last[end])
            end -= len(self._vocabulary.pieces[last[end]])
        return ids[::-1]

    def _compatible(self, left: int, right: int) -> bool:
        """Return whether BPE produces the two adjacent tokens without a cross-boundary merge."""
        left_steps = iter(self._histories[left])
        right_steps = iter(self._histories[right])
        (_, tail, left_score), (head, _, right_score) = next(left_steps), next(
            right_steps
        )
        while True:
            cross_score = self._scores.get(tail + head)
            if (
                cross_score is not None
                and cross_score > left_score
                and cross_score >= right_score
            ):
                return False
            if left_score == right_score == -math.inf:
                return True
            if left_score >= right_score:
                _, tail, left_score = next(left_steps)
            else:
                head, _, right_score = next(right_steps)


def _merge_history(
    piece: str, scores: dict[str, float]
) -> list[tuple[str, str, float]]:
    """Return (first symbol, last symbol, merge score) before each BPE merge within `piece`.

    A final entry, with a score of -inf, records the state after the last merge.
    """
    symbols, history = list(piece), []
    while True:
        pair_scores = [scores.get(a + b, -math.inf) for a, b in pairwise(symbols)]
        best_score = max(pair_scores, default=-math.inf)
        history.append((symbols[0], symbols[-1], best_score))
        if best_score == -math.inf:
            return history
        pos = pair_scores.index(best_score)
        symbols[pos : pos + 2] = [sys.intern(symbols[pos] + symbols[pos + 1])]


class Decoder:
    """Decodes blocks of token id lists by looking up each token's bytes."""

    def __init__(self, vocabulary: Vocabulary):
        def piece_to_bytes(piece: str, piece_type: int) -> bytes:
            if piece_type == BYTE:
                return bytes([int(piece[1:-1], 16)])
            text = piece.replace(SPACE, " ").encode()
            return vocabulary.unknown_surface if piece_type == UNKNOWN else text

        # The second half of the table is for a text's first token: it omits the dummy prefix space.
        unprefixed = [
            piece.removeprefix(vocabulary.prefix) for piece in vocabulary.pieces
        ]
        surfaces = map(
            piece_to_bytes, vocabulary.pieces + unprefixed, vocabulary.types * 2
        )
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._is_text = np.array(vocabulary.types) != CONTROL

    def __call__(self, id_lists: pa.Array) -> dict:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        vocab_size = len(self._is_text)
        if len(ids) and not 0 <= ids.min() <= ids.max() < vocab_size:
            raise ValueError(f"token ids must lie between 0 and {vocab_size - 1}")
        is_text = self._is_text[ids]
        counts = row_sums(
            is_text,
            lengths_to_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy()),
        )
        ids = ids[is_text]
        offsets = lengths_to_offsets(counts)
        ids[offsets[:-1][counts > 0]] += vocab_size
        data, byte_offsets = flatten_bytes(self._surfaces.take(ids))
        return {
            "decoded": [
                _decode_utf8(raw)
                for raw in unflatten_bytes(data, byte_offsets[offsets]).to_pylist()
            ]
        }


def _decode_utf8(raw: bytes) -> str:
    try:
        return raw.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE.sub("\ufffd", raw.decode(errors="surrogateescape"))
