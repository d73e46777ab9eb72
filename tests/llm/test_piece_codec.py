"""Tests for lattice encoding and decoding, using the sentencepiece library as the reference."""

import random

import pytest
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from martwright.llm import vocabulary
from martwright.llm.piece_codec import decoded, encode_documents
from martwright.llm.piece_model import read_piece_model
from martwright.llm.queries import PIECE_MODEL, get_tokenizer_path
from tests.llm.corpus import documents, edge_case_rows, generate_tokenizer_edge_cases
from tests.support import assert_same_rows, make_df


def write_unigram_model(path, *extra_pieces) -> str:
    """Write a small unigram model with random scores and return its path.

    The model has no byte pieces and collapses repeated whitespace.
    """
    rng = random.Random(0)
    pieces = {"".join(rng.choices("abc", k=rng.randint(1, 4))) for _ in range(60)} | {
        *"abc▁",
        "▁a",
        "▁bc",
    }
    proto = ModelProto(
        trainer_spec={"model_type": "UNIGRAM"}, normalizer_spec={"name": "identity"}
    )
    proto.pieces.add(piece="<unk>", type="UNKNOWN")
    for piece in sorted(pieces):
        proto.pieces.add(piece=piece, score=-rng.randint(8, 72) / 8)
    for piece in extra_pieces:
        proto.pieces.add(piece=piece, type="USER_DEFINED")
    path.write_bytes(proto.SerializeToString())
    return str(path)


def assert_matches_sentencepiece(spark, rows, path):
    reference = SentencePieceProcessor(model_file=path)
    result = encode_documents(documents(spark, rows), path).select(
        "doc_id", "ids", decoded(col("ids"), path)
    )
    expected = [(doc_id, reference.encode(text or "")) for doc_id, text in rows]
    actual = result.collect()
    assert_same_rows(
        actual, [(doc_id, ids, reference.decode(ids)) for doc_id, ids in expected]
    )
    return actual


def test_bpe_encoding_matches_sentencepiece_and_round_trips(spark, monkeypatch):
    monkeypatch.setattr(vocabulary, "COMMON_WORDS", 200)
    path = get_tokenizer_path(PIECE_MODEL)
    pieces = read_piece_model(path)[1]["piece"].to_pylist()
    rng = random.Random(0)
    concatenated = [
        "".join(rng.choices(pieces, k=30)).replace(" ", "", 9) for _ in range(300)
    ]
    repeated = [
        pattern * length
        for pattern in (" ", "=", "a", "ha", "-")
        for length in (*range(1, 40), 256, 257, 20_000)
    ]
    rows = [
        *edge_case_rows(),
        *enumerate([*generate_tokenizer_edge_cases(500), *concatenated, *repeated]),
    ]

    actual = assert_matches_sentencepiece(spark, rows, path)

    assert sorted(row[2] for row in actual) == sorted(text or "" for _, text in rows)


def test_unigram_encoding_matches_sentencepiece(spark, tmp_path):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("aaabbbccc  xy▁", k=rng.randrange(40))) for _ in range(300)
    ]
    rows = [*enumerate(texts), (-1, "abc" * 200)]

    assert_matches_sentencepiece(
        spark, rows, write_unigram_model(tmp_path / "small.model")
    )


def test_decoding_skips_control_and_invalid_ids(spark):
    path = get_tokenizer_path(PIECE_MODEL)
    hello_ids = SentencePieceProcessor(model_file=path).encode("hello you")
    df = make_df(
        spark,
        "ids array<int>",
        [
            ([1, *hello_ids, 2],),
            ([None, -5, *hello_ids, 10**6],),
            ([258],),
            ([],),
            (None,),
        ],
    )

    texts = [row[0] for row in df.select(decoded(col("ids"), path)).collect()]

    assert texts == ["hello you", "hello you", "\ufffd", "", None]


def test_rejects_model_with_user_defined_pieces(tmp_path):
    with pytest.raises(ValueError, match="user-defined"):
        read_piece_model(write_unigram_model(tmp_path / "small.model", "<sep>"))
