"""Byte-level BPE with tiktoken and a local rank file."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm import arrays
from spendlens.llm.corpus import sanitised_text, with_result_columns

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
RANK_FILE = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern. BPE merges apply only within each matched pre-token.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CHUNK_CHARS = 2**16

# No pre-token crosses from non-whitespace into whitespace, or from a letter or digit into punctuation, and the
# pre-token before such a boundary does not depend on what follows it. Splitting there leaves the tokens unchanged.
_SAFE_BOUNDARY = re.compile(r"(?<=\S)[ \t\r\n]|(?<=[A-Za-z0-9])[!-/:-@]")


def default_rank_file() -> str:
    """Return the path of the 50,000-token rank file in the folder set by the ``TOKENIZER_DIR`` environment variable."""
    if TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise RuntimeError(
            f"Pass a rank file, or set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {RANK_FILE}"
        )
    return os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], RANK_FILE)


def split_into_chunks(text: str, chunk_chars: int = CHUNK_CHARS) -> Iterator[str]:
    """Split a text at the first safe boundary after every ``chunk_chars`` characters."""
    start = 0
    while boundary := _SAFE_BOUNDARY.search(text, start + chunk_chars):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


@dataclass(frozen=True)
class BytePairTokenizer:
    """A BPE tokenizer without special tokens. Its ranks are broadcast once, so executors do not need the rank file."""

    ranks: Broadcast
    chunk_chars: int = CHUNK_CHARS

    @classmethod
    def load(
        cls, spark: SparkSession, rank_file: str | None = None
    ) -> BytePairTokenizer:
        """Load a tokenizer from a local file with one base64 token and its rank on each line."""
        with open(rank_file or default_rank_file(), "rb") as lines:
            ranks = {
                base64.b64decode(token): int(rank)
                for token, rank in filter(None, map(bytes.split, lines))
            }
        return cls(spark.sparkContext.broadcast(ranks))

    def encode(self, documents: DataFrame) -> DataFrame:
        """Add ``token_ids`` and ``n_tokens``, replacing columns with those names. No rows are shuffled or dropped.

        A null or empty text has no tokens. Long texts are encoded in chunks, which gives the same ids as encoding them
        whole. The result depends only on ``text``, so duplicate rows get the same tokens.
        """
        ranks, chunk_chars = self.ranks, self.chunk_chars

        @F.arrow_udf("array<int>")
        def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return _Codec(ranks.value, chunk_chars).encode(batches)

        # Mark the UDF as nondeterministic so the optimizer does not re-evaluate it for every derived column.
        return with_result_columns(
            documents,
            encode_texts.asNondeterministic()(sanitised_text()),
            _token_columns,
        )

    def round_trip(self, documents: DataFrame) -> DataFrame:
        """Like ``encode``, but also add ``decoded``, the ids decoded to bytes. One Python worker per task does both."""
        ranks, chunk_chars = self.ranks, self.chunk_chars

        @F.arrow_udf("ids array<int>, raw binary")
        def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            codec = _Codec(ranks.value, chunk_chars)
            for ids in codec.encode(batches):
                yield pa.StructArray.from_arrays(
                    [ids, codec.decode(ids)], ["ids", "raw"]
                )

        result = encode_and_decode.asNondeterministic()(sanitised_text())
        return with_result_columns(
            documents,
            result,
            lambda col: {**_token_columns(col.ids), "decoded": col.raw},
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids to raw bytes, which may end mid-character. Null input returns null."""
        ranks = self.ranks

        @F.arrow_udf("binary")
        def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(_Codec(ranks.value).decode, batches)

        return decode_ids(ids)


class _Codec:
    """Encodes and decodes texts of any length within one task."""

    def __init__(self, ranks: dict[bytes, int], chunk_chars: int = CHUNK_CHARS) -> None:
        self.ranks = ranks
        self.chunk_chars = chunk_chars
        self.splitting = _build_encoding(ranks, SPLIT_PATTERN)
        self.unsplit: tiktoken.Encoding | None = None

    def encode(self, batches: Iterator[pa.Array]) -> Iterator[pa.ListArray]:
        for texts in batches:
            for row_slice in arrays.iter_sub_batches(texts):
                ids = [self._encode_text(text) for text in texts[row_slice].to_pylist()]
                yield arrays.to_list_array(
                    arrays.counts_to_offsets([len(row) for row in ids]),
                    np.concatenate(ids),
                )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        decoded = (
            (
                self.splitting.decode_bytes(row.values.to_numpy().tolist())
                if row.is_valid
                else None
            )
            for row in ids
        )
        return pa.array(decoded, pa.binary())

    def _encode_text(self, text: str) -> np.ndarray:
        return np.concatenate(
            [
                self._encode_chunk(chunk)
                for chunk in split_into_chunks(text, self.chunk_chars)
            ]
        )

    def _encode_chunk(self, chunk: str) -> np.ndarray:
        if len(chunk) <= 2 * self.chunk_chars:
            return self.splitting.encode_to_numpy(chunk, disallowed_special=()).view(
                np.int32
            )
        # A huge chunk with no safe boundary would overflow tiktoken's regex engine, so encode one pre-token at a time.
        self.unsplit = self.unsplit or _build_encoding(self.ranks, r"(?s).+")
        token_lists = (
            self.unsplit.encode_ordinary(match[0])
            for match in regex.finditer(SPLIT_PATTERN, chunk)
        )
        return np.fromiter(
            (token for tokens in token_lists for token in tokens), np.int32
        )


def _token_columns(ids: Column) -> dict[str, Column]:
    return {"token_ids": ids, "n_tokens": F.size(ids).cast("long")}


def _build_encoding(ranks: dict[bytes, int], pattern: str) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "local", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
