"""Test the BPE and unigram tokenizers against the SentencePiece library."""

import random
import struct
from itertools import product

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm import vocabulary as formats
from forecourt.llm.pieces import Decoder, Encoder, decode, encode, round_trip
from forecourt.llm.prefixes import PrefixTrie
from forecourt.llm.token_counts import TokenCounter, log_probabilities
from tests.comparison import assert_rows_equal
from tests.llm.corpus import create_documents_df, make_edge_case_texts

fragments = st.sampled_from([*" ▁\n\ré1", " " * 17, "the", "ing", "a" * 40, "=="])
edge_case_texts = st.lists(
    st.lists(fragments | st.text(max_size=4)).map("".join), min_size=1
)


def encode_protobuf_field(field_number, value):
    """Encode one Protocol Buffers field. Only small numbers and short values are supported."""
    tag = field_number << 3 | {int: 0, bytes: 2, float: 5}[type(value)]
    tag_bytes = bytes([tag] if tag < 128 else [tag & 127 | 128, tag >> 7])
    if isinstance(value, float):
        return tag_bytes + struct.pack("<f", value)
    return tag_bytes + (
        bytes([value]) if isinstance(value, int) else bytes([len(value)]) + value
    )


def write_model(path, scores, model_type, byte_fallback=1):
    """Write a model with the given pieces and load it as a Vocabulary and a SentencePieceProcessor."""
    pieces = [("<unk>", 0, formats.UNKNOWN)]
    pieces += [(f"<0x{n:02X}>", 0, formats.BYTE) for n in range(256)]
    pieces += [(piece, score, formats.NORMAL) for piece, score in scores.items()]
    encoded_pieces = (
        encode_protobuf_field(1, p.encode())
        + encode_protobuf_field(2, float(s))
        + encode_protobuf_field(3, kind)
        for p, s, kind in pieces
    )
    encoded_specs = encode_protobuf_field(
        2,
        encode_protobuf_field(3, model_type) + encode_protobuf_field(35, byte_fallback),
    ) + encode_protobuf_field(3, encode_protobuf_field(4, 0))
    path.write_bytes(
        b"".join(encode_protobuf_field(1, piece) for piece in encoded_pieces)
        + encoded_specs
    )
    return formats.Vocabulary(path), sentencepiece.SentencePieceProcessor(
        model_file=str(path)
    )


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return Encoder(vocabulary)


@pytest.fixture(scope="module")
def decoder(vocabulary):
    return Decoder(vocabulary)


@settings(deadline=None, database=None)
@given(texts=edge_case_texts)
def test_encoding_matches_sentencepiece(encoder, processor, texts):
    assert encoder(pa.array(texts))["ids"].to_pylist() == processor.encode(texts)


@pytest.mark.parametrize("seed", range(10))
def test_bpe_handles_tied_scores_and_arbitrary_merge_order(tmp_path, seed):
    rng = random.Random(seed)
    pieces = [
        "".join(p) for length in range(2, 6) for p in product("ab▁", repeat=length)
    ]
    sampled_pieces = [
        *"ab▁",
        *(piece for piece in pieces if rng.random() < 1.5 / len(piece)),
    ]
    scores = {piece: -rng.randrange(8) for piece in sampled_pieces}
    vocabulary, processor = write_model(tmp_path / "model", scores, formats.BPE)
    texts = [
        "".join(rng.choices("ab c", [30, 20, 10, 1], k=length)) for length in range(150)
    ]
    assert Encoder(vocabulary)(pa.array(texts))["ids"].to_pylist() == processor.encode(
        texts
    )


@settings(deadline=None, database=None)
@given(ids=st.lists(st.integers(3, 300) | st.sampled_from([0, 28705, 31999])))
def test_decoding_matches_sentencepiece(decoder, processor, ids):
    sequences = [ids, [1, *ids, 2], []]
    decoded = decoder(pa.array([*sequences, None], pa.list_(pa.int32())))["decoded"]
    assert decoded == [*map(processor.decode, sequences), ""]


def test_encode_then_decode_matches_round_trip(spark, vocabulary):
    docs = create_documents_df(
        spark, [(1, None), (None, " a\n😀"), (None, " a\n😀")]
    ).coalesce(1)
    assert_rows_equal(
        decode(encode(docs, vocabulary), vocabulary), round_trip(docs, vocabulary)
    )


@pytest.mark.parametrize("token", [-1, 32_000, None])
def test_rejects_out_of_vocabulary_ids(decoder, token):
    with pytest.raises(ValueError, match="between 0 and 31999"):
        decoder(pa.array([[5, token]], pa.list_(pa.int32())))


def test_token_counts_match_sentencepiece_unigram_model(tmp_path, vocabulary):
    # Integer scores sum without rounding error, so both implementations see the same ties.
    scores = {
        piece: round(score) for piece, score in log_probabilities(vocabulary).items()
    }
    unigram, processor = write_model(tmp_path / "model", scores, formats.UNIGRAM)
    texts = [text or "" for text in make_edge_case_texts()]
    actual = TokenCounter(unigram)(pa.array(texts))
    for n, pieces in enumerate(processor.encode(texts, out_type=str)):
        assert actual["n_tokens"][n] == len(pieces)
        if set(pieces) <= set(scores):
            assert actual["log_probability"][n] == sum(map(scores.get, pieces))


def test_trie_stores_shared_prefix_once():
    trie = PrefixTrie(["abc", "abd", "ab", "b"])
    assert trie.size == 1 + 5
    assert trie.ancestors(trie.terminals[:2], 1).tolist() == [trie.terminals[2]] * 2


def test_rejects_unsupported_models(tmp_path):
    with pytest.raises(
        ValueError, match="no byte fallback, characters that occur only"
    ):
        write_model(tmp_path / "model", {"a": 0, "ab": 0}, formats.BPE, byte_fallback=0)
    with pytest.raises(ValueError, match="merge model"):
        Encoder(write_model(tmp_path / "model", {"a": 0, "aa": 0}, formats.UNIGRAM)[0])
