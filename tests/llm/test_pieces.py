import random
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from assayhouse.llm import queries
from assayhouse.llm.common.tokenizer_files import read_tokenizer
from assayhouse.llm.pieces import decode_pieces, encode_pieces
from assayhouse.llm.pieces.coding import DEFAULT_MODEL, PieceCoder
from tests.llm.support import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import make_df, read_input_rows, get_physical_plan, collect_rows


def piece(text, score, kind=1):
    fields = (
        b"\n"
        + bytes([len(text.encode())])
        + text.encode()
        + b"\x15"
        + struct.pack("<f", score)
    )
    return b"\n" + bytes([len(fields) + 2]) + fields + bytes([0x18, kind])


@pytest.fixture(scope="module")
def bpe():
    model_proto = read_tokenizer(None, DEFAULT_MODEL)
    return PieceCoder(model_proto), SentencePieceProcessor(model_proto=model_proto)


@pytest.fixture(scope="module")
def bpe_with_symbols():
    """Extend the default model with synthetic user-defined pieces, some of which overlap or contain a space."""
    symbols = ["<tool>", "<tool>梦", "▁<sep>", "a▁=", "梦😀"]
    model_proto = read_tokenizer(None, DEFAULT_MODEL) + b"".join(
        piece(symbol, 0, kind=4) for symbol in symbols
    )
    return PieceCoder(model_proto), SentencePieceProcessor(model_proto=model_proto)


@pytest.fixture(scope="module")
def unigram():
    """Build a unigram model with synthetic pieces and scores, no byte fallback, and default whitespace collapsing."""
    rng = random.Random(6)
    vocabulary = [
        "▁",
        "a",
        "b",
        "c",
        "▁a",
        "ab",
        "bc",
        "abc",
        "▁ab",
        "ca",
        "cab",
        "▁cab",
        "xa",
    ]
    model_proto = piece("<unk>", 0, kind=2) + b"".join(
        piece(text, -rng.uniform(1, 8)) for text in vocabulary
    )
    return PieceCoder(model_proto), SentencePieceProcessor(model_proto=model_proto)


fragments = st.sampled_from(
    [
        " ",
        "  ",
        " " * 17,
        "\n",
        "\t",
        "a",
        "aa",
        "the",
        "ing",
        "é",
        "😀",
        "梦",
        "=",
        "<s>",
        "0",
    ]
)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(fragments, max_size=14).map("".join) | st.text(max_size=20),
        min_size=1,
        max_size=8,
    )
)
def test_bpe_ids_match_sentencepiece_and_round_trip(bpe, texts):
    coder, reference_tokenizer = bpe
    texts = [text.replace("▁", "_") for text in texts]
    ids = coder.encode(pa.array(texts))
    assert ids.to_pylist() == reference_tokenizer.encode(texts, num_threads=1)
    assert coder.decode(ids).to_pylist() == texts


symbol_fragments = fragments | st.sampled_from(
    ["<tool>", "<to", "ol>", " <sep>", "<sep>", "a =", "梦"]
)


@settings(deadline=None, database=None, max_examples=300, derandomize=True)
@given(
    st.lists(
        st.lists(symbol_fragments, max_size=14).map("".join), min_size=1, max_size=8
    )
)
def test_user_defined_pieces_match_sentencepiece_and_round_trip(
    bpe_with_symbols, texts
):
    coder, reference_tokenizer = bpe_with_symbols
    ids = coder.encode(pa.array(texts))
    assert ids.to_pylist() == reference_tokenizer.encode(texts, num_threads=1)
    assert coder.decode(ids).to_pylist() == texts


@settings(deadline=None, database=None, max_examples=200, derandomize=True)
@given(st.lists(st.text("abc xy", max_size=12), min_size=1, max_size=8))
def test_unigram_ids_match_sentencepiece(unigram, texts):
    coder, reference_tokenizer = unigram
    assert coder.encode(pa.array(texts)).to_pylist() == reference_tokenizer.encode(
        texts, num_threads=1
    )


def test_edge_case_texts_round_trip_without_shuffle(spark):
    texts = [*EDGE_CASE_TEXTS, "a ▁word mark▁", "one"]
    encoded_df = encode_pieces(with_conflicting_columns(documents(spark, texts)))
    decoded_df = decode_pieces(encoded_df, "pieces.ids", name="decoded")
    assert collect_rows(decoded_df, "decoded", "pieces.lossless", "key") == [
        (text or "", True, "mine") for text in texts
    ]
    assert "Exchange" not in get_physical_plan(decoded_df)


def test_decodes_null_control_and_invalid_ids(spark):
    ids_df = make_df(
        spark,
        "ids array<bigint>",
        [(None,), ([1, 272, 2],), ([None, -1, 99_999],), ([3 + 0xE9],)],
    )
    assert collect_rows(decode_pieces(ids_df, "ids"), "text") == [
        ("",),
        ("the",),
        ("⁇  ⁇  ⁇ ",),
        ("\ufffd",),
    ]


def test_sample_document_token_ids_match_sentencepiece(spark, sample_inputs, bpe):
    expected = {
        row["doc_id"]: bpe[1].encode(row["text"])
        for row in read_input_rows(sample_inputs, "documents")
    }
    assert sorted(collect_rows(queries.piece_ids(spark, sample_inputs))) == [
        (doc_id, ids, len(ids), True) for doc_id, ids in sorted(expected.items())
    ]
