"""Test that token ids match the SentencePiece library and that decoding round-trips the text."""

import random
import string
import struct

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from sendscope.llm.encoding import Decoder, Encoder, decode, encode
from sendscope.llm.piece_model import load_piece_model
from sendscope.llm.queries import (
    encoded_documents,
    read_table,
    load_default_piece_model,
)
from sendscope.llm.viterbi import Segmenter
from tests.llm.corpus import (
    LONG_TEXT_WORDS,
    make_docs_df,
    random_text,
    with_extra_columns,
)
from tests.support import collect_rows

EDGE_CASE_TEXTS = [
    "",
    " ",
    "  a  b ",
    "a\nb\tc\r\n",
    "<s> <0x41>",
    "é ﬁ ① 😀\0",
    "梦想成真" * 50,
    "=" * 333,
]


@pytest.fixture(scope="module")
def model():
    return load_default_piece_model()


@pytest.fixture(scope="module")
def library(model):
    return SentencePieceProcessor(model_proto=model.serialized)


def encode_texts(model, texts):
    return Encoder(model).encode(pa.array(texts))["token_ids"].to_pylist()


def test_sample_documents_match_sentencepiece_and_round_trip(
    spark, sample_dir, library
):
    docs = read_table(spark, sample_dir, "documents")
    for row in encoded_documents(spark, sample_dir).join(docs, "doc_id").collect():
        assert row.token_ids == library.encode(row.text) and row.round_trip


def test_concatenated_pieces_and_repeated_spaces_match_sentencepiece(model, library):
    rng = random.Random(0)
    texts = ["".join(rng.choices(model.pieces, k=12)) for _ in range(3000)]
    texts += [text.replace("▁", "") for text in texts] + [
        f"a{' ' * n}b" for n in range(70)
    ]
    assert encode_texts(model, texts + EDGE_CASE_TEXTS) == library.encode(
        texts + EDGE_CASE_TEXTS
    )


@settings(deadline=None, database=None, max_examples=15)
@given(st.lists(st.text(), min_size=20))
def test_arbitrary_text_matches_sentencepiece(model, library, texts):
    assert encode_texts(model, texts) == library.encode(texts)


@pytest.mark.parametrize(
    "text", ["a" * 2000, random_text(0, 300).replace(" ", "")], ids=len
)
def test_text_without_spaces_streams_with_bounded_backlog(model, library, text):
    segmenter = Segmenter(model.lattice)
    code_points = np.array([ord(c) for c in f"▁{text}"])
    piece_ids = segmenter.segment(code_points, np.array([0, len(code_points)]))
    assert piece_ids[piece_ids >= 0].tolist() == library.encode(text)
    assert segmenter.widest_backlog <= 4 * model.lattice.lengths.max()


@pytest.mark.parametrize(
    "letters", [string.ascii_lowercase, "梦想成真的一是不了龘"], ids=len
)
def test_segmentation_of_long_text_without_spaces_is_vectorized(
    model, library, letters
):
    text = "".join(random.Random(0).choices(letters, k=300_000))
    segmenter = Segmenter(model.lattice)
    code_points = np.array([ord(c) for c in f"▁{text}"])
    segmenter.segment(code_points, np.array([0, len(code_points)]))
    assert segmenter.steps < len(text) / 100 and encode_texts(model, [text]) == [
        library.encode(text)
    ]


def test_unigram_model_finds_highest_scoring_segmentation(tmp_path):
    def encode_field(number, payload):
        return bytes([number << 3 | 2, len(payload)]) + payload

    # Synthetic vocabulary: piece 0 is the unknown token, and there are no byte-fallback pieces.
    rng = random.Random(1)
    pieces = [
        "<unk>",
        "▁",
        "a",
        "b",
        "c",
        "ab",
        "bc",
        "ca",
        "▁a",
        "abc",
        "▁cab",
        "bcab",
    ]
    scores = [-rng.randrange(8, 80) / 8 for _ in pieces]
    entries = (
        encode_field(1, piece.encode())
        + b"\x15"
        + struct.pack("<f", score)
        + bytes([0x18, 1 + (i == 0)])
        for i, (piece, score) in enumerate(zip(pieces, scores))
    )
    (tmp_path / "tiny.model").write_bytes(
        b"".join(encode_field(1, entry) for entry in entries)
    )
    tiny_model = load_piece_model(tmp_path / "tiny.model")
    library = SentencePieceProcessor(model_proto=tiny_model.serialized)
    texts = ["".join(rng.choices("aaabbbccc ?", k=n)) for n in range(200)]
    for actual, expected in zip(encode_texts(tiny_model, texts), library.encode(texts)):
        assert library.decode(actual) == library.decode(expected)
        assert sum(scores[piece] for piece in actual) == sum(
            scores[piece] for piece in expected
        )


def test_edge_case_rows_round_trip(spark, model, library):
    texts = [None, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, random_text(0, LONG_TEXT_WORDS)]
    docs = with_extra_columns(
        make_docs_df(spark, [(None, text) for text in texts]), "token_ids"
    )
    encoded = encode(docs, model, verify=True).withColumn(
        "back", decode("token_ids", model)
    )
    assert collect_rows(encoded, "token_ids", "back", "round_trip") == [
        (library.encode(text or ""), text or "", True) for text in texts
    ]
    assert encode(make_docs_df(spark, []), model).collect() == []


def test_literal_whitespace_marker_fails_round_trip_check(model):
    encoded = Encoder(model, verify=True).encode(pa.array(["a▁b"]))
    assert encoded["round_trip"].to_pylist() == [False]


def test_decode_handles_special_null_and_out_of_range_ids(model, library):
    edge_cases = [[1, 272, 2], [0, 272], [3 + 0xFF, 272], []]
    token_ids = pa.array([*edge_cases, None, [None, 272]], pa.list_(pa.int32()))
    assert Decoder(model).decode(token_ids).to_pylist() == [
        *map(library.decode, edge_cases),
        None,
        "the",
    ]
    with pytest.raises(ValueError, match="outside the vocabulary"):
        Decoder(model).decode(pa.array([[32_000]]))
