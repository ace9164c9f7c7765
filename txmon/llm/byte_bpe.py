"""Byte-level BPE encoding and decoding of whole texts by tree reduction.

A text is encoded as a balanced tree: halves are encoded on their own down to
small leaves, and neighbours are joined by encoding a window around their
boundary anew. The window grows on both sides until it ends where every
encoding of the text must have a token boundary: at white space after another
character, which no match of the split pattern crosses. The tokens outside the
window are then those of the whole text, wherever it was cut. Decoding
concatenates token bytes up the same tree.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txmon.llm.common import read_bytes, text_or_empty, tokenizer_file
from txmon.sources.tables import read_table

RANKS_FILE = "byte_bpe_50k.tiktoken"
#: How the vocabulary expects a text to be split before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_CHARS = 4_096
FIRST_WINDOW = 64


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes to rank, from lines of base64 token and rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


class TreeCodec:
    """Encodes and decodes texts with one rank table."""

    def __init__(self, ranks: dict[bytes, int], leaf_chars: int = LEAF_CHARS):
        import regex

        self.ranks = ranks
        self.leaf_chars = max(1, leaf_chars)
        self.tokens = np.empty(max(ranks.values()) + 1, object)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.sizes = np.array([len(t or b"") for t in self.tokens])
        self.break_after = regex.compile(r"\S(?=\s)")
        self.break_before = regex.compile(r"(?r)(?<=\S)\s")

    @cached_property
    def encode_leaf(self) -> Callable[[str], list[int]]:
        """Made when first used: decoding does without its tables."""
        import tiktoken

        return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=self.ranks, special_tokens={}).encode_ordinary

    def encode(self, text: str) -> np.ndarray:
        return self._encode(text, 0, len(text))

    def _encode(self, text: str, start: int, end: int) -> np.ndarray:
        if end - start <= self.leaf_chars:
            return np.array(self.encode_leaf(text[start:end]), np.uint32)
        middle = (start + end) // 2
        left, right = self._encode(text, start, middle), self._encode(text, middle, end)
        low, high = self._window(text, start, middle, end)
        before = self._count(left[::-1], len(text[low:middle].encode()))
        after = self._count(right, len(text[middle:high].encode()))
        joined = np.array(self.encode_leaf(text[low:high]), np.uint32)
        return np.concatenate([left[: len(left) - before], joined, right[after:]])

    def _window(self, text: str, start: int, middle: int, end: int) -> tuple[int, int]:
        """The nearest sure token boundaries on both sides of ``middle``."""
        size = FIRST_WINDOW
        while True:
            low, high = max(start, middle - size), min(end, middle + size)
            left = self.break_before.search(text, low, middle)
            right = self.break_after.search(text, middle, high)
            if (left or low == start) and (right or high == end):
                return left.start() if left else start, right.end() if right else end
            size *= 2

    def _count(self, ids: np.ndarray, size: int) -> int:
        """How many of the first tokens make up ``size`` bytes."""
        some = self.sizes[ids[:size]]
        return int(np.searchsorted(np.cumsum(some), size)) + 1 if size else 0

    def decode(self, ids: np.ndarray) -> bytes:
        if len(ids) <= self.leaf_chars:
            return b"".join(self.tokens[ids])
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


def encode_text(spark: SparkSession, text: str | Column, ranks_path: str) -> Column:
    """Token ids of a text column as packed little-endian unsigned 32-bit
    numbers; null gives the empty value, as an empty text does."""
    ranks = spark.sparkContext.broadcast(read_bytes(ranks_path))

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = TreeCodec(parse_ranks(ranks.value))
        for texts in batches:
            yield pd.Series([codec.encode(t).astype("<u4").tobytes() for t in texts], dtype=object)

    return encode(text_or_empty(text))


def decode_ids(spark: SparkSession, ids: str | Column, ranks_path: str) -> Column:
    """Bytes that packed token ids stand for; null gives the empty value."""
    ranks = spark.sparkContext.broadcast(read_bytes(ranks_path))

    @F.pandas_udf("binary")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = TreeCodec(parse_ranks(ranks.value))
        for packed in batches:
            yield pd.Series([codec.decode(np.frombuffer(p or b"", "<u4")) for p in packed], dtype=object)

    return decode(F.col(ids) if isinstance(ids, str) else ids)


def encode_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", ranks_path: str | None = None,
) -> DataFrame:
    """``(doc_id, token_ids, n_tokens)``, one row per input row; ``token_ids``
    is packed as in :func:`encode_text`. Null and empty texts have no token;
    repeated rows repeat, other columns are ignored."""
    path = ranks_path or tokenizer_file(RANKS_FILE)
    encoded = docs.select(F.col(id_col).alias("doc_id"), encode_text(docs.sparkSession, text_col, path).alias("token_ids"))
    return encoded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


def document_token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document, decode the ids again, and return the token count
    with digests of the ids and of the decoded bytes."""
    encoded = encode_documents(read_table(spark, tables_dir, "documents"))
    decoded = decode_ids(spark, "token_ids", tokenizer_file(RANKS_FILE))
    return encoded.select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(decoded, 256).alias("decoded_sha256"))
