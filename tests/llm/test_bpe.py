"""Tests for byte-level BPE: parity with tiktoken on unchunked text, and encode/decode round trips."""

import random
from dataclasses import replace

import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spendlens.llm.bpe import SPLIT_PATTERN, BytePairTokenizer, split_into_chunks
from tests.llm.support import (
    assert_per_row,
    make_corpus,
    sort_distinct_documents,
    make_edge_case_rows,
)
from tests.support import table


@pytest.fixture(scope="module")
def tokenizer(spark):
    return BytePairTokenizer.load(spark)


@pytest.fixture(scope="module")
def whole(tokenizer):
    return tiktoken.Encoding(
        "whole",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=tokenizer.ranks.value,
        special_tokens={},
    )


@settings(max_examples=1000, database=None, deadline=None)
@given(st.text("as't l1 \n\t\r \x1c.,é数", max_size=40), st.integers(1, 5))
def test_chunking_preserves_pretokenization(text, chunk_chars):
    pieces = [
        piece
        for chunk in split_into_chunks(text, chunk_chars)
        for piece in regex.findall(SPLIT_PATTERN, chunk)
    ]
    assert pieces == regex.findall(SPLIT_PATTERN, text)


@pytest.mark.parametrize("chunk_chars", [7, 2**16])
def test_chunked_encoding_matches_tiktoken_and_round_trips(
    spark, tokenizer, whole, chunk_chars
):
    texts = [
        "it's <|endoftext|> they'll  \n\n  end  ",
        "no-spaces-数据" * 50,
        "a" * 3000 + " " * 3000 + "b\x00",
    ]
    rows = [*enumerate(texts), *make_edge_case_rows(random.Random(1))]
    chunked_tokenizer = replace(tokenizer, chunk_chars=chunk_chars)
    documents = make_corpus(spark, rows).withColumn("n_tokens", F.lit("old"))
    expected_ids = {
        row: whole.encode_ordinary(row[1]) for row in sort_distinct_documents(rows)
    }
    expected = {
        row: (tokens, len(tokens), row[1].encode())
        for row, tokens in expected_ids.items()
    }
    decoded_df = chunked_tokenizer.encode(documents).withColumn(
        "decoded", tokenizer.decode("token_ids")
    )
    for result in (decoded_df, chunked_tokenizer.round_trip(documents)):
        assert_per_row(result, rows, expected, "token_ids", "n_tokens", "decoded")


def test_very_long_text_without_chunk_boundaries_round_trips(spark, tokenizer):
    encoded_df = tokenizer.encode(
        make_corpus(spark, [(1, " " * 1_500_000 + "x"), (2, "ab" * 750_000)])
    )
    assert (
        encoded_df.filter(
            tokenizer.decode("token_ids") == F.col("text").cast("binary")
        ).count()
        == 2
    )


def test_decode_returns_raw_bytes_for_partial_characters(spark, tokenizer, whole):
    ids_df = table(
        spark, "ids array<int>", [(whole.encode_ordinary("😀")[:1],), (None,), ([],)]
    )
    assert [raw for raw, in ids_df.select(tokenizer.decode("ids")).collect()] == [
        b"\xf0\x9f\x98",
        None,
        b"",
    ]


def test_handles_empty_input(spark, tokenizer):
    assert tokenizer.encode(make_corpus(spark, [])).collect() == []
