"""Test piece encoding against sentencepiece and a brute-force reference, and test encode/decode round trips."""

from __future__ import annotations

import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from duedesk.llm.piece_model import PieceType, PieceModel
from duedesk.llm.pieces import UNKNOWN_TEXT, PieceCodec, decode_pieces, encode_pieces
from duedesk.llm.viterbi import Segmenter
from tests.llm.corpus import (
    TextGenerator,
    make_documents,
    make_edge_case_rows,
    tokenizer_file,
    with_conflicting_columns,
)
from tests.support import make_dataframe, sort_rows, rows_of

VOCABULARIES = st.dictionaries(
    st.text("ab▁", min_size=2, max_size=4), st.integers(-9, -1)
).map(lambda multichar_scores: {"a": -3, "b": -4, "▁": -2, **multichar_scores})


def build_model_proto(scores, model_type, piece_type=PieceType.NORMAL):
    """Build a small synthetic SentencePiece model as a serialised protocol buffer."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text, score, piece_type):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )

    pieces = [
        encode_piece("<unk>", 0, PieceType.UNKNOWN),
        *(encode_piece(text, score, piece_type) for text, score in scores.items()),
    ]
    return b"".join(pieces) + encode_field(2, bytes([0x18, model_type]))


def segmentations(word, pieces):
    if not word:
        yield []
    for piece in filter(word.startswith, pieces):
        yield from (
            [piece, *rest] for rest in segmentations(word[len(piece) :], pieces)
        )


@pytest.fixture(scope="module")
def model():
    return PieceModel.load(tokenizer_file("piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def encoders(model):
    return PieceCodec(model), SentencePieceProcessor(model_proto=model.serialised)


@settings(deadline=None)
@given(VOCABULARIES, st.text("ab▁", max_size=9))
def test_viterbi_finds_highest_scoring_segmentation(scores, word):
    pieces = Segmenter(scores)(word)
    assert "".join(pieces) == word
    assert sum(map(scores.get, pieces)) == max(
        sum(map(scores.get, candidate)) for candidate in segmentations(word, scores)
    )


@pytest.mark.parametrize("model_type", [1, 2], ids=["unigram", "BPE"])
@settings(deadline=None, max_examples=200)
@given(VOCABULARIES, st.text("aab c", max_size=30))
def test_small_model_encoding_matches_sentencepiece(model_type, scores, text):
    serialised = build_model_proto(scores, model_type)
    ids, _ = PieceCodec(PieceModel.parse(serialised)).encode(pa.array([text.encode()]))
    assert ids.to_pylist() == [
        SentencePieceProcessor(model_proto=serialised).encode(text)
    ]


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.text() | st.text("  \n\r\tthea.;-é字😀▁<s>\u00a0"), min_size=1, max_size=4
    )
)
def test_arbitrary_text_encoding_matches_sentencepiece(encoders, texts):
    codec, reference = encoders
    ids, lossless = codec.encode(pa.array([text.encode() for text in texts]))
    assert ids.to_pylist() == [reference.encode(text) for text in texts]
    assert lossless == ["▁" not in text for text in texts]


def test_encode_decode_round_trip(spark, model, encoders):
    rows = [
        *((doc_id, TextGenerator(doc_id).prose(100)) for doc_id in range(20)),
        *make_edge_case_rows(),
    ]
    encoded_df = encode_pieces(
        with_conflicting_columns(make_documents(spark, rows)), model
    )
    expected = [
        (doc_id, text or "", encoders[1].encode(text or ""), True)
        for doc_id, text in rows
    ]
    assert rows_of(
        decode_pieces(encoded_df, model), "doc_id", "text", "ids", "lossless"
    ) == sort_rows(expected)
    assert not encode_pieces(make_documents(spark, []), model).collect()


def test_decode_handles_null_control_and_invalid_ids(spark, model, encoders):
    hello_ids = encoders[1].encode("Hello")
    lead_byte_id = encoders[1].piece_to_id("<0xC3>")
    id_lists = [
        None,
        [],
        [1, *hello_ids, 2],
        [*hello_ids, None],
        [*hello_ids, 10**9],
        [lead_byte_id],
    ]
    decoded_df = decode_pieces(
        make_dataframe(spark, "line int, ids array<bigint>", enumerate(id_lists)), model
    )
    expected = ["", "", "Hello", *2 * ["Hello" + UNKNOWN_TEXT], "\ufffd"]
    assert rows_of(decoded_df, "line", "text") == list(enumerate(expected))


def test_rejects_unsupported_models():
    for serialised in (
        build_model_proto({"a": -1}, model_type=3),
        build_model_proto({"a": -1}, 1, PieceType.USER_DEFINED),
    ):
        with pytest.raises(ValueError, match="supported"):
            PieceModel.parse(serialised)
