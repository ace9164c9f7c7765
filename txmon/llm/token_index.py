"""Token-id archive: one wavelet matrix file per shard of documents.

A shard holds the token ids of neighbouring documents, in id order, as a
wavelet matrix: one bit-plane per bit of an id, each plane ordered by the bits
above it. One pass over the planes answers three questions without unpacking
the file: the token at a position, how often a token occurs in a range, and
where its k-th occurrence is.

File layout: ``MAGIC``, the header's length as an unsigned 32-bit number, a
JSON header (token count, zeros per plane, documents, first id, stored sizes),
then zstd frames of the document ids and sizes (signed 64-bit) and of each
plane (packed bits), all little-endian.
"""

from __future__ import annotations

import json
import os
import re
import struct
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txmon.functions.joins import broadcast_if_small
from txmon.llm.common import read_bytes, text_or_empty, tokenizer_file
from txmon.llm.packs import gather, spread
from txmon.llm.token_counts import WHITE_SPACE, byte_letters
from txmon.sources.tables import new_run_dir, read_table

MODEL_FILE = "word_bpe_49k.json"
END_ID = 2
#: Text bytes that make up one shard, about; bounds a task's memory.
SHARD_BYTES = 8_000_000
#: Stands for a missing id in a file: no id is smaller.
NO_ID = -1 << 63
#: Distinct words whose ids a Python worker notes before it forgets the older ones.
MAX_WORDS = 400_000
#: The header of a file is shorter.
HEADER_BYTES = 4_096
#: Characters up to U+012F by Unicode category, as in a pattern's brackets.
LAST_LATIN = "\u012f"
LATIN_LETTERS = f"A-Za-zªµºÀ-ÖØ-öø-{LAST_LATIN}"
LATIN_NUMBERS = "0-9²³¹¼½¾"
#: Marks that may follow a word and are one piece together.
MARKS = ".,;:!?\")"
MAGIC = b"WAVELET1"
BLOCK = 512


class WaveletMatrix:
    """Rank and select over a sequence of unsigned integers."""

    def __init__(self, length: int, planes: list[np.ndarray], zeros: list[int]):
        self.length, self.planes, self.zeros = length, planes, zeros
        self.ones_before = []
        for plane in planes:
            padded = np.zeros(-(-max(length, 1) // BLOCK) * BLOCK // 8, np.uint8)
            padded[: len(plane)] = plane
            counts = np.bitwise_count(padded.view(np.uint64)).reshape(-1, BLOCK // 64).sum(axis=1)
            self.ones_before.append(np.concatenate([[0], np.cumsum(counts, dtype=np.int64)]))

    @classmethod
    def build(cls, ids: np.ndarray, bits: int) -> WaveletMatrix:
        planes, zeros = [], []
        ids = ids.astype(np.uint16 if bits <= 16 else np.uint32)
        for bit in reversed(range(bits)):
            ones = (ids >> bit & 1).astype(bool)
            planes.append(np.packbits(ones, bitorder="little"))
            low = ids[~ones]
            zeros.append(len(low))
            ids = np.concatenate([low, ids[ones]])
        return cls(len(ids), planes, zeros)

    def rank_ones(self, level: int, end: int) -> int:
        """Ones among the first ``end`` bits of a plane."""
        block = end // BLOCK
        rest = np.unpackbits(self.planes[level][block * BLOCK // 8 : -(-end // 8)], bitorder="little")
        return int(self.ones_before[level][block]) + int(rest[: end - block * BLOCK].sum())

    def access(self, at: int) -> int:
        """The token at a position."""
        token = 0
        for level, zeros in enumerate(self.zeros):
            bit = int(self.planes[level][at // 8]) >> at % 8 & 1
            ones = self.rank_ones(level, at)
            at = zeros + ones if bit else at - ones
            token = token << 1 | bit
        return token

    def _range(self, token: int, start: int, end: int) -> tuple[int, int]:
        """Where the last plane's order puts a token's occurrences in a range."""
        for level, zeros in enumerate(self.zeros):
            a, b = self.rank_ones(level, start), self.rank_ones(level, end)
            one = token >> (len(self.zeros) - 1 - level) & 1
            start, end = (zeros + a, zeros + b) if one else (start - a, end - b)
        return start, end

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """How often a token occurs in positions ``start`` to ``end``."""
        if token >> len(self.zeros):
            return 0
        low, high = self._range(token, start, self.length if end is None else end)
        return high - low

    def select(self, token: int, k: int) -> int:
        """Position of a token's occurrence number ``k``, from 0."""
        if not 0 <= k < self.count(token):
            raise IndexError(f"token {token} has no occurrence {k}")
        at = self._range(token, 0, self.length)[0] + k
        for level in reversed(range(len(self.zeros))):
            one = token >> (len(self.zeros) - 1 - level) & 1
            at = self._select_bit(level, at - self.zeros[level] if one else at, one)
        return at

    def _select_bit(self, level: int, k: int, one: int) -> int:
        ones = self.ones_before[level]
        before = ones if one else np.arange(len(ones)) * BLOCK - ones
        block = int(np.searchsorted(before, k, side="right")) - 1
        bits = np.unpackbits(self.planes[level][block * BLOCK // 8 : (block + 1) * BLOCK // 8], bitorder="little")
        return block * BLOCK + int(np.nonzero(bits == one)[0][k - before[block]])

    def tokens(self) -> np.ndarray:
        """All tokens in order: undoes the planes' orders from the last plane up."""
        kind = np.uint16 if len(self.planes) <= 16 else np.uint32
        ids = np.zeros(self.length, kind)
        for bit, (plane, zeros) in enumerate(zip(reversed(self.planes), reversed(self.zeros), strict=True)):
            ones = np.unpackbits(plane, count=self.length, bitorder="little").astype(bool)
            before = np.empty_like(ids)
            before[~ones] = ids[:zeros]
            before[ones] = ids[zeros:] | kind(1 << bit)
            ids = before
        return ids


def pack_shard(doc_ids: np.ndarray, sizes: np.ndarray, ids: np.ndarray) -> bytes:
    """File content for documents with these token counts and joined ids."""
    import zstandard

    bits = max(1, int(ids.max(initial=0)).bit_length())
    matrix = WaveletMatrix.build(ids, bits)
    press = zstandard.ZstdCompressor(level=1).compress
    parts = [press(x.tobytes()) for x in (doc_ids.astype("<i8"), sizes.astype("<i8"), *matrix.planes)]
    header = {"tokens": len(ids), "first_id": int(doc_ids[0]), "documents": len(doc_ids), "zeros": matrix.zeros, "sizes": [len(p) for p in parts]}
    header = json.dumps(header).encode()
    return b"".join([MAGIC, struct.pack("<I", len(header)), header, *parts])


def read_header(content: bytes) -> tuple[dict, int]:
    """The header of a file, and where it ends."""
    if content[: len(MAGIC)] != MAGIC:
        raise ValueError("not a token shard")
    at = len(MAGIC) + 4
    end = at + struct.unpack_from("<I", content, len(MAGIC))[0]
    return json.loads(content[at:end]), end


def open_shard(content: bytes) -> tuple[np.ndarray, np.ndarray, WaveletMatrix]:
    """Document ids, their token counts, and the token matrix of a file."""
    import zstandard

    header, at = read_header(content)
    parts = []
    for size in header["sizes"]:
        parts.append(zstandard.ZstdDecompressor().decompress(content[at : at + size]))
        at += size
    planes = [np.frombuffer(p, np.uint8) for p in parts[2:]]
    return np.frombuffer(parts[0], "<i8"), np.frombuffer(parts[1], "<i8"), WaveletMatrix(header["tokens"], planes, header["zeros"])


class WordIds(dict):
    """Packed token ids by word, for a tokenizer that drops white space and
    lower-cases. No token crosses white space, and most words of a text have
    been seen before. Latin words are split by the tokenizer's own pattern;
    words of other scripts go to it whole."""

    def __init__(self, model: bytes):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_buffer(model)
        self.tokenize = self.tokenizer.model.tokenize
        self.kind = np.min_scalar_type(self.tokenizer.get_vocab_size() - 1)
        self.before: dict[str, bytes] = {}
        #: Ids by piece, as words share them.
        self.known: dict[str, bytes] = {}
        settings = json.loads(model)
        # Latin letters lower-case one by one and have no combining marks.
        self.other = re.compile("|".join([f"[^\\x00-{LAST_LATIN}]", *[re.escape(t["content"]) for t in settings["added_tokens"]]]))
        pattern = settings["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        for name, characters in ((r"\p{L}", LATIN_LETTERS), (r"\p{N}", LATIN_NUMBERS), (r"\s", WHITE_SPACE)):
            pattern = pattern.replace(name, characters)
        self.pieces = re.compile(pattern)
        self.letters = str.maketrans({chr(b): c for c, b in byte_letters().items()})
        self.words = re.compile(f"[^{WHITE_SPACE}]+")
        # White space for Arrow, but not for the tokenizer.
        self.separators = re.compile("[\\x1c-\\x1f]")

    def __missing__(self, word: str) -> bytes:
        ids = self.before.get(word)
        if ids is None:
            letters = word.rstrip(MARKS)
            if letters.isalpha() and (letters.isascii() or not self.other.search(letters)):
                # A plain word and the marks after it are two pieces.
                ids = self.piece(letters.lower())
                if len(letters) < len(word):
                    ids += self.piece(word[len(letters) :])
            elif self.other.search(word):
                ids = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, self.kind).tobytes()
            else:
                ids = b"".join(map(self.piece, self.pieces.findall(word.lower())))
        self[word] = ids
        return ids

    def piece(self, piece: str) -> bytes:
        ids = self.known.get(piece)
        if ids is None:
            letters = piece if piece.isascii() and piece.isprintable() else piece.encode().decode("latin-1").translate(self.letters)
            ids = self.known[piece] = array(self.kind.char, [t.id for t in self.tokenize(letters)]).tobytes()
        return ids

    def encode(self, texts: list[str], end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Joined ids of the texts, each followed by ``end_id``, and how many
        each has. A word that occurs again is only numbered, not looked up."""
        import pyarrow as pa
        import pyarrow.compute as pc

        if len(self) > MAX_WORDS:
            # What was used since the last time stays at hand.
            self.before = dict(self)
            self.clear()
            self.known.clear()
        if any(map(self.separators.search, texts)):
            words = pa.array([self.words.findall(t) for t in texts], pa.list_(pa.string()))
        else:
            words = pc.utf8_split_whitespace(pa.array(texts, pa.string()))
        numbered = words.values.dictionary_encode()
        known = [self[w] for w in numbered.dictionary.to_numpy(zero_copy_only=False)]
        at = numbered.indices.to_numpy()
        size = np.array([len(k) for k in known], np.int64) // self.kind.itemsize
        begin = np.cumsum(size) - size
        ids = np.frombuffer(b"".join(known), self.kind)[spread(begin[at], size[at])]
        ends = np.r_[0, np.cumsum(size[at])][words.offsets.to_numpy()]
        return np.insert(ids, ends[1:], end_id), np.diff(ends) + 1


def write_token_index(
    docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text",
    model_path: str | None = None, end_id: int = END_ID, shard_bytes: int = SHARD_BYTES,
) -> None:
    """Write the token ids of all documents to shard files under ``path``.

    Spark deals the documents out by ranges of ids. A task takes its range in id
    order and closes a shard whenever it has enough text, so one shard is all
    that it holds. Every document ends with ``end_id``, so null and empty texts
    have one token. Rows that repeat an id are all kept, next to each other;
    those without an id come first. Spark's writer commits the files, so a task
    that runs again leaves no half files."""
    shared = docs.sparkSession.sparkContext.broadcast({"model": read_bytes(model_path or tokenizer_file(MODEL_FILE))})
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), text_or_empty(text_col).alias("text"))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # A Python worker keeps this value for its next tasks, and so the known words.
        kept = shared.value
        if "words" not in kept:
            kept["words"] = WordIds(kept["model"])
        for doc_ids, parts in gather(batches, shard_bytes):
            ids, sizes = kept["words"].encode(parts, end_id)
            yield pd.DataFrame({"file": [pack_shard(np.array(doc_ids, np.int64), sizes, ids)]})

    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = ordered.withColumn("doc_id", F.coalesce("doc_id", F.lit(NO_ID))).mapInPandas(pack, "file binary")
    files.select(F.col("file").cast("string").alias("value")).write.option("maxRecordsPerFile", 1).text(path)


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, token_ids)`` from the files under ``path``:
    the tokens of all documents before it, its own token count, and its ids as
    packed little-endian unsigned 32-bit numbers."""

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, content in zip(batch["path"], batch["content"], strict=True):
                doc_ids, sizes, matrix = open_shard(content)
                ids, ends = matrix.tokens().astype("<u4"), np.cumsum(sizes)
                starts = ends - sizes
                for at in range(0, len(doc_ids), 1_000):
                    part = slice(at, at + 1_000)
                    yield pd.DataFrame({
                        "path": name, "doc_id": doc_ids[part], "start": starts[part], "n_tokens": sizes[part],
                        "token_ids": [ids[a:b].tobytes() for a, b in zip(starts[part], ends[part], strict=True)],
                    })

    files = spark.read.format("binaryFile").load(path).where("length > 0").select("path", "content")
    head = F.decode(F.substring("content", 1, HEADER_BYTES), "ISO-8859-1")
    stated = lambda name: F.regexp_extract(head, f'"{name}": (-?[0-9]+)', 1).cast("long")
    shards = files.select("path", stated("first_id").alias("first_id"), stated("tokens").alias("size"))
    before = Window.orderBy("first_id", "path").rowsBetween(Window.unboundedPreceding, -1)
    offsets = shards.select("path", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"))
    columns = "path string, doc_id long, start long, n_tokens long, token_ids binary"
    rows = files.mapInPandas(unpack, columns).join(broadcast_if_small(offsets), "path")
    doc_id = F.when(F.col("doc_id") != F.lit(NO_ID), F.col("doc_id"))
    return rows.select(doc_id.alias("doc_id"), (F.col("start") + F.col("offset")).alias("start"), "n_tokens", "token_ids")


def document_token_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token ids of every document to wavelet files, read them back,
    and return each document's place with a checksum of its ids."""
    path = os.path.join(new_run_dir(spark, "token_index"), "shards")
    write_token_index(read_table(spark, tables_dir, "documents"), path)
    return read_token_index(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))
