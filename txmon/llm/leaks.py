"""Benchmark items that leaked into training documents.

Every benchmark item is compared with windows of its own length in the
documents' words. A window gets a SimHash fingerprint of its words. A table over
eight blocks of the fingerprint finds every item whose fingerprint is within
``RADIUS`` bits: at least one block then differs in at most two bits. The
candidates are settled by the exact weighted similarity of five-word shingles.

A window can only reach the similarity if nearly all of its shingles occur in
the benchmark, so windows that fall short of that number are passed over before
they get a fingerprint; none of them could be a match. A document shorter than an
item is compared as one window, as long as it can still reach the similarity.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txmon.llm.common import text_or_empty
from txmon.sources.tables import read_table

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
RADIUS = 20
BLOCKS, BLOCK_BITS = 8, 8
#: Items that one pass over the documents compares; more items take more passes.
ITEMS_PER_PASS = 10_000
WORD = re.compile(r"[^\W_]+")
MIX = np.uint64(0x9E3779B97F4A7C15)
FILTER_BITS = 22


class WordHashes(dict):
    """XXH64 of words, remembered up to a number of words."""

    def __init__(self):
        from xxhash import xxh64_intdigest

        super().__init__()
        self.digest = xxh64_intdigest

    def __missing__(self, word: str) -> int:
        if len(self) > 500_000:
            self.clear()
        value = self[word] = self.digest(word)
        return value

    def of(self, text: str) -> np.ndarray:
        words = WORD.findall(text.lower())
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words."""
    n = max(0, len(words) - size + 1)
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out = (out ^ words[i : i + n]) * MIX
        out ^= out >> np.uint64(32)
    return out


def weighted_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Shared weight over total weight of two shingle lists; a shingle weighs as
    often as it occurs."""
    left, right = Counter(a.tolist()), Counter(b.tolist())
    shared = (left & right).total()
    return shared / (len(a) + len(b) - shared) if len(a) + len(b) else 0.0


def window_fingerprints(words: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """SimHash blocks (rows of eight bytes) of the windows at ``starts``."""
    bits = np.unpackbits(words.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.int32)
    sums = np.concatenate([np.zeros((1, 64), np.int32), np.cumsum(bits, axis=0, dtype=np.int32)])
    return np.packbits(2 * (sums[starts + size] - sums[starts]) > size, axis=1, bitorder="little")


class LeakFinder:
    """Finds items, given as ``(item_id, text)``, in texts."""

    def __init__(self, items: list[tuple[object, str]], min_similarity: float = MIN_SIMILARITY):
        self.hashes, self.min_similarity = WordHashes(), min_similarity
        by_length: dict[int, list[tuple[object, np.ndarray]]] = defaultdict(list)
        for item, text in items:
            words = self.hashes.of(text or "")
            if len(words):
                by_length[len(words)].append((item, words))
        near = np.array([[int(a ^ b).bit_count() <= RADIUS // BLOCKS for b in range(256)] for a in range(256)])
        self.lengths, known = {}, defaultdict(list)
        for length, group in sorted(by_length.items()):
            size = min(SHINGLE_WORDS, length)
            prints = np.concatenate([window_fingerprints(w, np.array([0]), length) for _, w in group])
            own = [shingles(w, size) for _, w in group]
            known[size] += own
            self.lengths[length] = size, [i for i, _ in group], own, prints, near[prints].transpose(1, 2, 0)
        self.known = {}
        for size, lists in known.items():
            values = np.unique(np.concatenate(lists))
            seen = np.zeros(1 << FILTER_BITS, bool)
            seen[values >> np.uint64(64 - FILTER_BITS)] = True
            self.known[size] = values, seen

    def known_shingles(self, words: np.ndarray, size: int) -> np.ndarray:
        """Places in the words where a shingle of some item starts."""
        values, seen = self.known[size]
        own = shingles(words, size)
        maybe = np.nonzero(seen[own >> np.uint64(64 - FILTER_BITS)])[0]
        at = np.minimum(np.searchsorted(values, own[maybe]), len(values) - 1)
        return maybe[values[at] == own[maybe]]

    def find_all(self, texts: list[str]) -> list[list[tuple[object, float, int, int]]]:
        """For each text its leaks ``(item_id, similarity, first word, words)``,
        the most similar window of each item."""
        words = [self.hashes.of(t) for t in texts]
        ends = np.cumsum([len(w) for w in words])
        joined = np.concatenate([*words, np.zeros(0, np.uint64)])
        out: list[list] = [[] for _ in texts]
        hits = {size: self.known_shingles(joined, size) for size in self.known}
        touched = {int(d) for places in hits.values() for d in np.unique(np.searchsorted(ends, places, side="right"))}
        for d in sorted(touched):
            start = int(ends[d]) - len(words[d])
            inside = {}
            for size, places in hits.items():
                low, high = np.searchsorted(places, [start, int(ends[d]) - size + 1])
                inside[size] = places[low:high] - start
            out[d] = self._find(words[d], inside)
        return out

    def _find(self, words: np.ndarray, hits: dict[int, np.ndarray]) -> list[tuple[object, float, int, int]]:
        best: dict[object, tuple[float, int, int]] = {}
        counts: dict[int, np.ndarray] = {}
        share = 2 * self.min_similarity / (1 + self.min_similarity)
        for length, (size, ids, own, prints, near) in self.lengths.items():
            places = hits[size]
            count = length - size + 1
            if length > len(words):
                own_count = len(words) - size + 1
                least = math.ceil(share * (count + own_count) / 2 - 1e-9)
                if own_count >= least and len(places) >= least:
                    fingerprint = window_fingerprints(words, np.array([0]), len(words))
                    for i in np.nonzero(np.bitwise_count(fingerprint ^ prints).sum(axis=1) <= RADIUS)[0]:
                        similarity = weighted_similarity(shingles(words, size), own[i])
                        if similarity >= self.min_similarity and similarity > best.get(ids[i], (0.0,))[0]:
                            best[ids[i]] = similarity, 0, len(words)
                continue
            need = math.ceil(share * count - 1e-9)
            if len(places) < need:
                continue
            if size not in counts:
                seen = np.zeros(len(words) + 1, np.int32)
                seen[places + 1] = 1
                counts[size] = np.cumsum(seen)
            seen = counts[size]
            last = len(words) - length + 1
            starts = np.nonzero(seen[count : count + last] - seen[:last] >= need)[0]
            for part in np.array_split(starts, -(-len(starts) // 4_096)) if len(starts) else ():
                low = part[0]
                fingerprints = window_fingerprints(words[low : part[-1] + length], part - low, length)
                candidates = np.zeros((len(part), len(ids)), bool)
                for block in range(BLOCKS):
                    candidates |= near[block][fingerprints[:, block]]
                windows, found = np.nonzero(candidates)
                close = np.bitwise_count(fingerprints[windows] ^ prints[found]).sum(axis=1) <= RADIUS
                for w, i in zip(windows[close], found[close], strict=True):
                    at = int(part[w])
                    similarity = weighted_similarity(shingles(words[at : at + length], size), own[i])
                    if similarity >= self.min_similarity and similarity > best.get(ids[i], (0.0,))[0]:
                        best[ids[i]] = similarity, at, length
        return [(item, *found) for item, found in best.items()]


def item_passes(benchmark: DataFrame, items_per_pass: int = ITEMS_PER_PASS) -> Iterator[list[tuple[object, str]]]:
    """The benchmark's distinct items in parts small enough to send to every task."""
    items = benchmark.select("item_id", "text").where("text IS NOT NULL").distinct()
    parts = max(1, math.ceil(items.count() / items_per_pass))
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        yield sorted(((r.item_id, r.text) for r in rows), key=lambda r: (str(r[0]), r[1]))


def leaks(spark: SparkSession, text: str | Column, items: list[tuple[object, str]], id_type: str, min_similarity: float = MIN_SIMILARITY) -> Column:
    """Array of ``item_id, similarity, first_word, n_words`` for a text column."""
    shared = spark.sparkContext.broadcast(items)
    names = ("item_id", "similarity", "first_word", "n_words")

    @F.pandas_udf(f"array<struct<item_id {id_type}, similarity double, first_word int, n_words int>>")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        finder = LeakFinder(shared.value, min_similarity)
        for texts in batches:
            found = []
            for at in range(0, len(texts), 500):
                found += finder.find_all(texts.iloc[at : at + 500].tolist())
            yield pd.Series([[dict(zip(names, leak, strict=True)) for leak in f] for f in found], dtype=object)

    return find(text_or_empty(text))


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, item_id, similarity, first_word, n_words)``: one row for each
    benchmark item that a document holds nearly word for word.

    Words are runs of letters and digits in any case; items of fewer than five
    words are one shingle. Null and empty texts and items match nothing;
    repeated document rows repeat, other columns are ignored."""
    id_type, out = benchmark.schema["item_id"].dataType.simpleString(), None
    for items in item_passes(benchmark):
        found = docs.select(F.col(id_col).alias("doc_id"), leaks(docs.sparkSession, text_col, items, id_type).alias("leaks"))
        rows = found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")
        out = rows if out is None else out.union(rows)
    return out


def drop_leaked(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    id_type = benchmark.schema["item_id"].dataType.simpleString()
    for items in item_passes(benchmark):
        docs = docs.where(F.size(leaks(docs.sparkSession, text_col, items, id_type)) == 0)
    return docs


def document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in the stored documents."""
    return benchmark_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
