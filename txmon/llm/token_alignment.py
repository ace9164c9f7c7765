"""Aligns the tokens of two tokenizers, and counts which ids go together.

Both tokenizers cut the same bytes. Where both have a token end, the text falls
into *groups* of tokens that cover the same bytes. The ends are found by merging
two sorted lists, divided by merge-path partitioning: binary searches along
diagonals of the merge cut it into pieces of equal work, each piece finds the
ends that both lists have in it, and neighbouring pieces are stitched where the
two equal ends fell on different sides of a cut.

Two tokens of one group are linked. How many documents link a pair of ids tells
which ids of the second vocabulary stand for an id of the first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txmon.functions.workers import spread_for_python
from txmon.llm.byte_bpe import RANKS_FILE, SPLIT_PATTERN, parse_ranks
from txmon.llm.common import read_bytes, text_or_empty, tokenizer_file
from txmon.llm.packs import by_part, gather, group_starts, narrow, pack_arrays, packed_id, real_id, spread, unpack_arrays
from txmon.sources.tables import read_table, stored

PIECES_FILE = "piece_bpe_32k.model"
#: Text bytes whose tokens are handled together, about.
PACK_BYTES = 2_000_000
#: Token ends that one piece of a merge holds.
PIECE_ENDS = 1 << 16
#: Links expanded at a time, about; bounds a task's memory.
SLICE = 1 << 22
#: A pack has megabytes. Parquet would gather a hundred rows before it looks at
#: their size, and readers take in as many at a time.
PACK_FILES = {"parquet.block.size": 8 << 20, "parquet.page.size.row.check.min": 1, "parquet.page.size.row.check.max": 1}
#: Bits of an id. A pair of ids is one number, the first id above the second,
#: and the number of a document in its pack fits above both.
ID_BITS = np.uint64(20)
PAIR = np.uint64((1 << 40) - 1)

class BytePairs:
    """Ids and token bytes of a byte-level BPE with a rank table."""

    def __init__(self, content: bytes):
        import tiktoken

        ranks = parse_ranks(content)
        self.tokens = np.full(max(ranks.values()) + 1, b"", object)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        coder = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.encode = lambda text: coder.encode_ordinary(" " + text)


class Pieces:
    """Ids and token bytes of a sentence-piece model, which adds a space."""

    def __init__(self, content: bytes):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_proto=content)
        self.encode = model.encode
        self.tokens = np.full(len(model), b"", object)
        for i in range(len(model)):
            piece = model.id_to_piece(i)
            self.tokens[i] = bytes([int(piece[3:-1], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()


def merge_path(a: np.ndarray, b: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """How many values of each sorted array come before every cut of their
    merge into pieces of ``size`` values. Of equal values, that of ``a`` is
    first."""
    cuts = np.append(np.arange(0, len(a) + len(b), size), len(a) + len(b))
    low, high = np.maximum(cuts - len(b), 0), np.minimum(cuts, len(a))
    while len(todo := np.flatnonzero(low < high)):
        middle = (low[todo] + high[todo]) // 2
        earlier = a[middle] <= b[cuts[todo] - middle - 1]
        low[todo] = np.where(earlier, middle + 1, low[todo])
        high[todo] = np.where(earlier, high[todo], middle)
    return low, cuts - low


def shared_ends(a: np.ndarray, b: np.ndarray, size: int = PIECE_ENDS) -> np.ndarray:
    """The values that two strictly increasing arrays share."""
    found = []
    in_a, in_b = merge_path(a, b, size)
    for i in range(len(in_a) - 1):
        merged = np.concatenate([a[in_a[i] : in_a[i + 1]], b[in_b[i] : in_b[i + 1]]])
        merged.sort(kind="stable")
        found.append(merged[:-1][merged[:-1] == merged[1:]])
        last, following = in_a[i + 1] - 1, in_b[i + 1]
        if last >= in_a[i] and following < len(b) and a[last] == b[following]:
            found.append(a[last : last + 1])
    return np.concatenate([a[:0], *found])


class Alignment:
    """The groups of a pack of documents: tokens and groups of each document,
    both tokenizers' ids, and the tokens of either side in each group."""

    def __init__(self, content: bytes):
        arrays = unpack_arrays(content)
        self.n_a, self.n_b, self.n_groups, self.in_a, self.in_b = (a.astype(np.int64) for a in arrays[:5])
        self.a, self.b = arrays[5:]
        self.a_until, self.b_until = np.cumsum(self.in_a), np.cumsum(self.in_b)

    def texts(self, names: np.ndarray, width: int) -> Iterator[str]:
        """Each document's groups. ``names`` holds every id's decimal text with
        a comma, then with a bar, then with a semicolon, ``width`` of each."""
        a, b = self.a.astype(np.int64), self.b.astype(np.int64)
        a[self.a_until - 1] += width
        b[self.b_until - 1] += 2 * width
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + np.repeat(self.b_until - self.in_b, self.in_a)] = a
        order[np.arange(len(b)) + np.repeat(self.a_until, self.in_b)] = b
        begin = 0
        for end in np.cumsum(self.n_a + self.n_b):
            yield "".join(names[order[begin:end]])[:-1]
            begin = end

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Document number and id pair as one number, sorted, and how many links
        the document has between the two ids."""
        partners = np.repeat(self.in_b, self.in_a)
        first = np.repeat(self.b_until - self.in_b, self.in_a)
        keys = np.repeat(np.arange(len(self.n_a), dtype=np.uint64), self.n_a) << ID_BITS | self.a
        slices = np.cumsum(partners) // SLICE
        found = [(keys[:0], first[:0])]
        for rows in np.split(np.arange(len(keys)), np.flatnonzero(np.diff(slices)) + 1):
            n = partners[rows]
            found.append(np.unique(np.repeat(keys[rows] << ID_BITS, n) | self.b[spread(first[rows], n)], return_counts=True))
        keys, counts = map(np.concatenate, zip(*found, strict=True))
        if len(found) > 2:
            order = np.argsort(keys)
            new = group_starts(keys[order])
            keys, counts = keys[order][new], np.add.reduceat(counts[order], new)
        return keys, counts


def align(texts: list[str], first: BytePairs, second: Pieces, sizes: list[np.ndarray]) -> bytes:
    """The arrays of :class:`Alignment` for these texts. There are no tokens
    where a side's joined tokens differ from the text after a space."""
    ids, ends = ([], []), []
    for text in texts:
        whole = b" " + text.encode()
        found = [np.array(side.encode(text) if text else [], np.uint32) for side in (first, second)]
        if any(b"".join(side.tokens[f]) != whole for side, f in zip((first, second), found, strict=True)):
            found = [f[:0] for f in found]
        for side, f in zip(ids, found, strict=True):
            side.append(f)
        ends.append(len(whole) if len(found[0]) else 0)
    a, b = map(np.concatenate, ids)
    a_ends, b_ends = (np.cumsum(size[side], dtype=np.int64) for size, side in zip(sizes, (a, b), strict=True))
    shared = shared_ends(a_ends, b_ends)
    in_a, in_b = (np.diff(np.searchsorted(e, shared, side="right"), prepend=0) for e in (a_ends, b_ends))
    n_groups = np.diff(np.searchsorted(shared, np.cumsum(ends), side="right"), prepend=0)
    n_a, n_b = (np.array([len(f) for f in side]) for side in ids)
    return pack_arrays(*map(narrow, (n_a, n_b, n_groups, in_a, in_b, a, b)))


def align_tokens(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", ranks_path: str | None = None, pieces_path: str | None = None,
) -> DataFrame:
    """Encode every text with both tokenizers and find the groups; the result is
    stored, for :func:`token_groups` and :func:`link_counts`. Vocabularies may
    have up to 2**20 ids.

    The texts are encoded after a space, which the second tokenizer adds itself;
    strings of special tokens are ordinary text. Null and empty texts have no
    tokens, and neither do texts that a tokenizer doesn't give back."""
    files = docs.sparkSession.sparkContext.broadcast((
        read_bytes(ranks_path or tokenizer_file(RANKS_FILE)), read_bytes(pieces_path or tokenizer_file(PIECES_FILE))))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first, second = BytePairs(files.value[0]), Pieces(files.value[1])
        sizes = [np.array([len(t) for t in side.tokens]) for side in (first, second)]
        for ids, texts in gather(batches, PACK_BYTES):
            content = align(texts, first, second, sizes)
            keys, counts = Alignment(content).links()
            yield pd.DataFrame({
                "n_chars": [sum(map(len, texts))], "ids": [np.array(ids, np.int64)], "tokens": [content],
                "links": [pack_arrays(keys >> 2 * ID_BITS, keys & PAIR, narrow(counts))]})

    texts = spread_for_python(docs.select(packed_id(id_col).alias("doc_id"), text_or_empty(text_col).alias("text")))
    packs = texts.mapInPandas(encode, "n_chars long, ids array<long>, tokens binary, links binary")
    return stored(packs.select(F.monotonically_increasing_id().alias("pack"), "*"), "aligned_tokens", **PACK_FILES)


def token_groups(aligned: DataFrame) -> DataFrame:
    """``(pack, number, doc_id, n_a, n_b, n_groups, groups)``, one row per
    aligned row, which ``pack`` and ``number`` identify. ``groups`` has the ids
    as ``a1,a2|b1;a3|b2,b3``: both sides of a group, and groups in order."""

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names, width = None, 0
        for batch in batches:
            for pack, ids, content in zip(batch["pack"], batch["ids"], batch["tokens"], strict=True):
                tokens = Alignment(content)
                most = max(int(tokens.a.max(initial=0)), int(tokens.b.max(initial=0))) + 1
                if most > width:
                    width = 2 * most
                    names = np.array([f"{i}{end}" for end in ",|;" for i in range(width)], object)
                yield pd.DataFrame({
                    "pack": pack, "number": np.arange(len(ids)), "doc_id": ids, "n_a": tokens.n_a, "n_b": tokens.n_b,
                    "n_groups": tokens.n_groups, "groups": list(tokens.texts(names, width))})

    columns = "pack long, number long, doc_id long, n_a long, n_b long, n_groups long, groups string"
    return aligned.select("pack", "ids", "tokens").mapInPandas(write, columns).withColumn("doc_id", real_id("doc_id"))


def link_counts(aligned: DataFrame) -> DataFrame:
    """``(pack, number, n_links, n_best, count_sum)`` for the aligned rows with
    tokens. A link's count is the number of rows that link its two ids;
    ``n_best`` counts the links whose count is the highest of their first id,
    and ``count_sum`` adds up the counts of all links.

    Packs add up their own documents first, so a pair that every document has
    is sent once a pack."""
    parts = (aligned.agg(F.sum("n_chars").alias("n")).first().n or 0) // (32 * PACK_BYTES) + 1

    def pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for pack, content in zip(batch["pack"], batch["links"], strict=True):
                found, docs = np.unique(unpack_arrays(content)[1], return_counts=True)
                rows = [(part, pack, pack_arrays(found[i], narrow(docs[i]))) for part, i in by_part(found >> ID_BITS, parts)]
                yield pd.DataFrame(rows, columns=["part", "pack", "pairs"])

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        sent = [unpack_arrays(p) for p in rows["pairs"]]
        found, place = np.unique(np.concatenate([s[0] for s in sent]), return_inverse=True)
        totals = np.zeros(len(found), np.int64)
        np.add.at(totals, place, np.concatenate([s[1] for s in sent]).astype(np.int64))
        new = group_starts(found >> ID_BITS)
        best = totals == np.repeat(np.maximum.reduceat(totals, new), np.diff(np.r_[new, len(found)]))
        places = np.split(place, np.cumsum([len(s[0]) for s in sent])[:-1])
        replies = [pack_arrays(s[0], narrow(totals[p]), best[p]) for s, p in zip(sent, places, strict=True)]
        return pd.DataFrame({"pack": rows["pack"], "counts": replies})

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for pack, content, counts in zip(batch["pack"], batch["links"], batch["counts"], strict=True):
                docs, found, links = unpack_arrays(content)
                if not len(docs):
                    continue
                known, totals, best = map(np.concatenate, zip(*map(unpack_arrays, counts), strict=True))
                order = np.argsort(known)
                at = order[np.searchsorted(known, found, sorter=order)]
                links, new = links.astype(np.int64), group_starts(docs)
                yield pd.DataFrame({
                    "pack": pack, "number": docs[new].astype(np.int64), "n_links": np.add.reduceat(links, new),
                    "n_best": np.add.reduceat(links * best[at], new), "count_sum": np.add.reduceat(links * totals[at].astype(np.int64), new)})

    links = aligned.select("pack", "links")
    sent = links.mapInPandas(pairs, "part long, pack long, pairs binary")
    counts = sent.groupBy("part").applyInPandas(count, "pack long, counts binary")
    counts = counts.groupBy("pack").agg(F.collect_list("counts").alias("counts"))
    return links.join(counts, "pack").mapInPandas(add_up, "pack long, number long, n_links long, n_best long, count_sum long")


def document_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token groups of every document under both tokenizers, as counts and a
    digest, and how usual its links are in the corpus."""
    aligned = align_tokens(read_table(spark, tables_dir, "documents"))
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    groups = token_groups(aligned).withColumn("groups_sha256", digest).drop("groups")
    sums = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_links", "n_best", "count_sum")]
    return groups.join(link_counts(aligned), ["pack", "number"], "left").select(
        "doc_id", "n_a", "n_b", "n_groups", *sums, "groups_sha256")
