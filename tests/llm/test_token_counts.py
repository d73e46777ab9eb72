"""Tests for token counting, using the tokenizers library as the reference."""

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from martwright.llm import vocabulary
from martwright.llm.pretokens import ByteLevelTokenizer
from martwright.llm.queries import BYTE_LEVEL_TOKENIZER, get_tokenizer_path
from martwright.llm.token_counts import count_tokens
from tests.llm.corpus import documents, edge_case_rows, generate_tokenizer_edge_cases
from tests.support import assert_same_rows


def test_pretoken_encoding_matches_full_text_encoding():
    path = get_tokenizer_path(BYTE_LEVEL_TOKENIZER)
    texts = [*generate_tokenizer_edge_cases(5000), " <|endof", "text|>", "it'", "s"]
    reference = Tokenizer.from_file(path)
    tokenizer = ByteLevelTokenizer.from_file(path)
    counter = tokenizer.piece_counter()

    for text, words in zip(texts, tokenizer.split(pa.array(texts)).to_pylist()):
        assert [
            token_id for word in words for token_id in counter.encode(word).ids
        ] == reference.encode(text).ids, text


def test_counts_match_reference_for_common_and_rare_words(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(vocabulary, "COMMON_WORDS", 100)
    path = get_tokenizer_path(BYTE_LEVEL_TOKENIZER)
    reference = Tokenizer.from_file(path)
    rows = [
        *edge_case_rows(),
        *enumerate(generate_tokenizer_edge_cases(500)),
        (500, "x" * 30_000),
    ]

    expected = [
        (doc_id, len((text or "").encode()), len(reference.encode(text or "")))
        for doc_id, text in rows
    ]

    assert_same_rows(count_tokens(documents(spark, rows), path).collect(), expected)


def test_rejects_tokenizer_with_unsupported_pretokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteLevelTokenizer.from_file(get_tokenizer_path("word_bpe_49k.json"))
