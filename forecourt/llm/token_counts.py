"""Count tokens under a unigram model, using Viterbi dynamic programming over a shared trie.

The best segmentation of a pre-token's prefix does not depend on what follows it. The distinct
pre-tokens of a batch are therefore inserted into a trie, and each node's forward score is computed
once. A pre-token's terminal node holds its token count.
"""

import math
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from forecourt.llm.arrays import row_sums
from forecourt.llm.blocks import with_block_results
from forecourt.llm.prefixes import NO_PIECE, TRIE_TEXT_BYTES, PieceAutomaton, PrefixTrie
from forecourt.llm.vocabulary import UNIGRAM, Vocabulary

# SentencePiece's log-probability penalty for an unknown character, relative to the rarest piece.
UNKNOWN_PENALTY = 10.0


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add `n_pre_tokens`, and the `n_tokens` and `log_probability` of the most likely segmentation.

    An out-of-vocabulary character counts as one token per byte. Ties between segmentations are
    broken in favor of the longer last piece. Null or empty text has no tokens and a log probability
    of zero. Rows are counted independently, including duplicates.
    """
    schema = "n_pre_tokens bigint, n_tokens bigint, log_probability double"
    return with_block_results(
        docs, "text", TokenCounter(vocabulary), schema, TRIE_TEXT_BYTES
    )


def log_probabilities(vocabulary: Vocabulary) -> dict[str, float]:
    """Return each piece's log probability: its unigram score, or a Zipf estimate from its BPE rank.

    For BPE, the resulting token counts are those of a unigram model over the same pieces. They only
    approximate the BPE counts; use `pieces.encode` for exact results.
    """
    scores = {
        piece: vocabulary.scores[piece_id] for piece, piece_id in vocabulary.ids.items()
    }
    if vocabulary.model_type == UNIGRAM:
        return scores
    ranked = sorted(scores, key=scores.get, reverse=True)
    harmonic = math.fsum(1 / rank for rank in range(1, len(ranked) + 1))
    return {piece: -math.log(rank * harmonic) for rank, piece in enumerate(ranked, 1)}


class TokenCounter:
    """Counts tokens in batches of texts."""

    def __init__(self, vocabulary: Vocabulary):
        scores = log_probabilities(vocabulary)
        self._automaton = PieceAutomaton(vocabulary.ids)
        self._unknown = min(scores.values()) - UNKNOWN_PENALTY
        self._gains = np.array(
            [scores.get(piece, self._unknown) for piece in vocabulary.pieces]
        )
        self._vocabulary = vocabulary

    def __call__(self, texts: pa.Array) -> dict:
        trie_words, fallback_words, occurrences, offsets = self._vocabulary.pre_tokens(
            texts
        )
        counts, scores = np.column_stack(
            [self._forward(PrefixTrie(trie_words)), *map(self._alone, fallback_words)]
        )
        return {
            "n_pre_tokens": np.diff(offsets),
            "n_tokens": row_sums(counts.astype(np.int64)[occurrences], offsets),
            "log_probability": row_sums(scores[occurrences], offsets, np.float64),
        }

    def _forward(self, trie: PrefixTrie) -> np.ndarray:
        """Run the Viterbi forward pass and return the terminal nodes' token counts and scores."""
        counts = np.zeros(trie.size)
        scores = np.full(trie.size, -np.inf)
        scores[0] = 0
        for nodes, tokens in trie.levels(self._automaton):
            while len(nodes):
                ancestors = trie.ancestors(nodes, self._automaton.lengths[tokens])
                candidate_scores = scores[ancestors] + self._gains[tokens]
                improved = np.flatnonzero(candidate_scores > scores[nodes])
                scores[nodes[improved]] = candidate_scores[improved]
                counts[nodes[improved]] = counts[ancestors[improved]] + 1
                tokens = self._automaton.shorter[tokens]
                active = np.flatnonzero(tokens != NO_PIECE)
                nodes, tokens = nodes[active], tokens[active]
        return np.stack([counts[trie.terminals], scores[trie.terminals]])

    def _alone(self, word: str) -> tuple[int, float]:
        """Run the Viterbi forward pass on a single pre-token, without a prefix trie."""
        counts = array("q", [0])
        scores = array("d", [0])
        log_probs = memoryview(self._gains)
        for character, matches in zip(word, self._automaton.matches(word), strict=True):
            if matches:
                score, length = max(
                    (scores[-n] + log_probs[token], n) for token, n in matches
                )
                counts.append(counts[-length] + 1)
            else:
                score = scores[-1] + self._unknown
                counts.append(counts[-1] + len(character.encode()))
            scores.append(score)
        return counts[-1], scores[-1]
