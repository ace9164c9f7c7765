"""Removes text that an earlier document already holds, to the byte.

A byte goes if it lies in a string of ``min_bytes`` bytes that also starts in a
document with a smaller id. Such strings are found by sorting suffixes. Prefix
polynomial hashes give the hash of any stretch of text, a binary search over
them gives the common extension of two suffixes, and so a mergesort compares
suffixes in logarithmic time. Neighbours that agree in ``min_bytes`` bytes are
the same string; their bytes are compared, and a hash collision starts the sort
anew with other hashes.

No task can sort all suffixes of a corpus, so they are dealt out first. Every
string of ``min_bytes`` bytes has one *anchor*, the stretch of ``ANCHOR_BYTES``
in it with the lowest hash, and equal strings have equal anchors. Neighbouring
strings with one anchor form a *piece*. Only pieces whose anchor occurs in two
documents are sent to the task that sorts them. Of equal pieces in one pack of
documents a single copy is sent, whatever their number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txmon.functions.workers import spread_for_python
from txmon.llm.common import text_or_empty
from txmon.llm.packs import by_part, gather, group_starts, pack_arrays, packed_id, real_id, spread, unpack_arrays
from txmon.sources.tables import read_table, stored

MIN_BYTES = 50
ANCHOR_BYTES = 24
#: Strings with one anchor fit the bits of a mask.
MOST_STARTS = 41
#: Text bytes in one pack of documents, about, and for each sorting group.
PACK_BYTES = 8_000_000
#: Starts hashed at a time; bounds a task's memory.
SLICE = 1 << 20
#: Deals anchors out by all bits of their hash; the low half then tells those
#: of one group apart well enough to find out which may be shared.
DEAL = np.uint64(0x9E3779B97F4A7C15)


class PrefixHashes:
    """Hashes of all stretches of a text, from one pass over it."""

    def __init__(self, text: np.ndarray, seed: int = 0):
        random = np.random.default_rng(seed)
        codes = random.integers(1, 1 << 63, 256, dtype=np.uint64)
        base = int(random.integers(1 << 59, 1 << 60)) * 8 + 5
        self.text = text
        self.sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(codes[text] * self._powers(base, len(text)), out=self.sums[1:])
        self.shift = self._powers(pow(base, -1, 1 << 64), len(text) + 1)

    @staticmethod
    def _powers(base: int, n: int) -> np.ndarray:
        powers = np.full(n, np.uint64(base))
        powers[:1] = 1
        return np.cumprod(powers, dtype=np.uint64)

    def of(self, start: np.ndarray, size: np.ndarray | int) -> np.ndarray:
        """Hash of ``size`` bytes from each start."""
        return (self.sums[start + size] - self.sums[start]) * self.shift[start]

    def all_of(self, size: int) -> np.ndarray:
        """Well-mixed hashes of ``size`` bytes from every possible start."""
        found = (self.sums[size:] - self.sums[:-size]) * self.shift[: len(self.sums) - size]
        found ^= found >> np.uint64(32)
        found *= np.uint64(0xD6E8FEB86659FD93)
        return found ^ found >> np.uint64(32)

    def extension(self, a: np.ndarray, b: np.ndarray, limit: int) -> np.ndarray:
        """How many bytes two suffixes share, ``limit`` at most."""
        low, high = np.zeros(len(a), np.int64), np.full(len(a), limit)
        for _ in range(limit.bit_length()):
            middle = (low + high + 1) // 2
            same = self.of(a, middle) == self.of(b, middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low

    def before(self, a: np.ndarray, b: np.ndarray, limit: int, ties: np.ndarray) -> np.ndarray:
        """Whether suffix ``a`` sorts before ``b``; ``ties`` where they are equal."""
        shared = self.extension(a, b, limit)
        last = np.minimum(shared, limit - 1)
        return np.where(shared == limit, ties, self.text[a + last] < self.text[b + last])


def sort_suffixes(hashes: PrefixHashes, starts: np.ndarray, groups: np.ndarray, limit: int) -> np.ndarray:
    """Order of ``starts`` by their first ``limit`` bytes within each group;
    groups are contiguous. A mergesort of all groups at once: each suffix finds
    its place in the neighbouring run by binary search."""
    n = len(starts)
    first = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]])
    sizes = np.diff(np.r_[first, n])
    begin, end = np.repeat(first, sizes), np.repeat(first + sizes, sizes)
    order, run = np.arange(n), 1
    while run < sizes.max(initial=0):
        at = np.flatnonzero(end - begin > run)
        within = at - begin[at]
        mine = within // run
        low = np.minimum(begin[at] + (mine ^ 1) * run, end[at])
        other, high = low.copy(), np.minimum(low + run, end[at])
        own = starts[order[at]]
        left = mine % 2 == 0
        todo = np.flatnonzero(low < high)
        while len(todo):
            middle = (low[todo] + high[todo]) // 2
            # Of equal suffixes, those of the left run come first.
            passed = hashes.before(starts[order[middle]], own[todo], limit, ~left[todo])
            low[todo] = np.where(passed, middle + 1, low[todo])
            high[todo] = np.where(passed, high[todo], middle)
            todo = todo[low[todo] < high[todo]]
        place = begin[at] + (mine & ~1) * run + within % run + low - other
        merged = order.copy()
        merged[place] = order[at]
        order, run = merged, run * 2
    return order


def same_bytes(text: np.ndarray, a: np.ndarray, b: np.ndarray, sizes: np.ndarray) -> bool:
    """Whether all pairs of stretches are equal, byte by byte."""
    for offset in range(int(sizes.max(initial=0))):
        longer = sizes > offset
        if (text[a[longer] + offset] != text[b[longer] + offset]).any():
            return False
    return True


def repeated(values: np.ndarray) -> np.ndarray:
    """Whether each value occurs more than once."""
    order = np.argsort(values)
    found = np.zeros(len(values), bool)
    again = values[order[1:]] == values[order[:-1]]
    found[order[1:][again]] = found[order[:-1][again]] = True
    return found


def dealt(anchors: np.ndarray) -> np.ndarray:
    return anchors * DEAL >> np.uint64(33)


def full_mask(runs: np.ndarray) -> np.ndarray:
    return (np.uint64(1) << runs.astype(np.uint64)) - np.uint64(1)


def pieces(text: np.ndarray, ends: np.ndarray, min_bytes: int) -> tuple[np.ndarray, ...]:
    """Anchor hash, document number, first start, count of starts and hash of
    every piece of the joined documents that end at ``ends``."""
    size = anchor_size(min_bytes)
    owner = np.repeat(np.arange(len(ends), dtype=np.int32), np.diff(ends, prepend=0))
    found = [[np.zeros(0, k)] for k in (np.uint64, np.int32, np.int64, np.int64, np.uint64)]
    for begin in range(0, len(text) - min_bytes + 1, SLICE):
        part = text[begin : begin + SLICE + min_bytes - 1]
        prefixes = PrefixHashes(part)
        hashes = prefixes.all_of(size)
        # The hash's upper bits, then the place: the first of equal anchors wins.
        place = np.uint64((1 << 21) - 1)
        lowest = hashes & ~place | np.arange(len(hashes), dtype=np.uint64)
        width, wanted = 1, min_bytes - size + 1
        while width < wanted:
            step = min(width, wanted - width)
            lowest = np.minimum(lowest[: len(lowest) - step], lowest[step:])
            width += step
        docs = owner[begin : begin + len(lowest)]
        whole = np.flatnonzero(docs == owner[begin + min_bytes - 1 : begin + min_bytes - 1 + len(lowest)])
        anchors, docs = (lowest[whole] & place).astype(np.int64), docs[whole]
        new = group_starts(anchors, docs)
        runs = np.diff(np.r_[new, len(whole)])
        keys = prefixes.of(whole[new], runs + min_bytes - 1)
        for column, values in zip(found, (hashes[anchors[new]], docs[new], begin + whole[new], runs, keys), strict=True):
            column.append(values)
    return tuple(np.concatenate(column) for column in found)


def anchor_size(min_bytes: int) -> int:
    return max(min(ANCHOR_BYTES, min_bytes), min_bytes - MOST_STARTS + 1)


def pack_documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Joins the texts of neighbouring rows, with their ids and ends."""
    for ids, texts in gather(batches, PACK_BYTES):
        parts = [t.encode() for t in texts]
        ends = np.cumsum([len(p) for p in parts], dtype=np.int64)
        content = pack_arrays(np.array(ids, np.int64), ends, np.frombuffer(b"".join(parts), np.uint8))
        yield pd.DataFrame({"n_bytes": [int(ends[-1])], "documents": [content]})


def distinct_pieces(
    text: np.ndarray, starts: np.ndarray, runs: np.ndarray, docs: np.ndarray, keys: np.ndarray, min_bytes: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Order of the pieces by text, then document, and the places in it where
    a new text begins. ``keys`` are the pieces' hashes."""
    sizes, seed = runs + min_bytes - 1, 0
    while True:
        order = np.lexsort((docs, runs, keys))
        new = group_starts(keys[order], runs[order])
        model = np.repeat(order[new], np.diff(np.r_[new, len(order)]))
        if same_bytes(text, starts[order], starts[model], sizes[order]):
            return order, new
        seed += 1
        keys = PrefixHashes(text, seed).of(starts, sizes)


def pieces_to_sort(text: np.ndarray, ids: np.ndarray, ends: np.ndarray, shared: np.ndarray, groups: int, min_bytes: int) -> Iterator[tuple[int, bytes]]:
    """For each sorting group, one copy of every piece with a shared anchor and
    the lowest document id that has it, its places there, and the places of the
    copies in later documents, which are repeats already. ``shared`` has
    the low halves of the shared anchors' hashes."""
    anchors, docs, starts, runs, keys = pieces(text, ends, min_bytes)
    short = anchors.astype(np.uint32)
    keep = np.flatnonzero(shared[np.minimum(np.searchsorted(shared, short), len(shared) - 1)] == short)
    anchors, docs, starts, runs = anchors[keep], ids[docs[keep]], starts[keep], runs[keep]
    order, new = distinct_pieces(text, starts, runs, docs, keys[keep], min_bytes)
    anchors, docs, starts, runs = anchors[order], docs[order], starts[order], runs[order]
    copies = np.diff(np.r_[new, len(order)])
    first = docs == np.repeat(docs[new], copies)
    own_copies = np.add.reduceat(first, new, dtype=np.int64) if len(new) else copies
    for group, rows in by_part(dealt(anchors[new]), groups):
        at, members = new[rows], spread(new[rows], copies[rows])
        own, later = members[first[members]], members[~first[members]]
        yield group, pack_arrays(
            anchors[at], docs[at], runs[at].astype("u1"), text[spread(starts[at], runs[at] + min_bytes - 1)],
            own_copies[rows].astype("<i4"), starts[own].astype("<u4"), starts[later].astype("<u4"), runs[later].astype("u1"))


def repeated_starts(text: np.ndarray, anchors: np.ndarray, docs: np.ndarray, starts: np.ndarray, runs: np.ndarray, min_bytes: int) -> np.ndarray:
    """For each piece a mask of its starts whose string also starts in a piece
    of a document with a smaller id."""
    hashes = PrefixHashes(text)
    keys = hashes.of(starts, runs + min_bytes - 1)
    order, new = distinct_pieces(text, starts, runs, docs, keys, min_bytes)
    counts = np.diff(np.r_[new, len(order)])
    models = order[new]
    # Only where an anchor has several texts can they share a part.
    models_order = np.argsort(anchors[models], kind="stable")
    sizes = np.diff(np.r_[group_starts(anchors[models][models_order]), len(models)])
    several = models_order[np.repeat(sizes, sizes) > 1]
    masks = np.zeros(len(models), np.uint64)
    if len(several):
        rows = models[several]
        owner = np.repeat(np.arange(len(rows)), runs[rows])
        offset = spread(np.zeros(len(rows), np.int64), runs[rows])
        at, seed = starts[rows][owner] + offset, 0
        while True:
            # A string whose hash is alone has no repeat to be sorted next to.
            alone = ~repeated(hashes.of(at, min_bytes))
            at, owner, offset = at[~alone], owner[~alone], offset[~alone]
            sorted_at = sort_suffixes(hashes, at, anchors[rows][owner], min_bytes)
            a, b = at[sorted_at[:-1]], at[sorted_at[1:]]
            same = hashes.of(a, min_bytes) == hashes.of(b, min_bytes)
            if same_bytes(text, a[same], b[same], np.full(int(same.sum()), min_bytes)):
                break
            seed += 1
            hashes = PrefixHashes(text, seed)
        begin = np.flatnonzero(np.r_[True, ~same][: len(at)])
        ids = docs[rows][owner][sorted_at]
        lowest = np.repeat(np.minimum.reduceat(ids, begin), np.diff(np.r_[begin, len(ids)]))
        repeats = sorted_at[lowest < ids]
        np.bitwise_or.at(masks, several[owner[repeats]], np.uint64(1) << offset[repeats].astype(np.uint64))
    result = np.zeros(len(order), np.uint64)
    result[order] = np.where(
        docs[order] == np.repeat(docs[models], counts), np.repeat(masks, counts), full_mask(runs[order]))
    return result


def remove_starts(text: np.ndarray, ends: np.ndarray, found: list[bytes], min_bytes: int) -> Iterator[tuple[bytes, np.ndarray, np.ndarray]]:
    """Of each document the bytes that stay, and starts and ends of what goes."""
    starts = np.zeros(len(text) + min_bytes, np.int32)
    for content in found:
        places, masks = unpack_arrays(content)
        for bit in range(MOST_STARTS):
            starts[places[masks >> np.uint64(bit) & np.uint64(1) == 1].astype(np.int64) + bit] = 1
    reach = np.cumsum(starts, dtype=np.int32)
    reach[min_bytes:] -= reach[:-min_bytes].copy()
    gone = reach[: len(text)] > 0
    begin = 0
    for end in ends:
        part = gone[begin:end]
        edges = np.flatnonzero(np.diff(part, prepend=False, append=False))
        yield text[begin:end][~part].tobytes(), edges[::2], edges[1::2]
        begin = end


def remove_repeated_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_bytes: int = MIN_BYTES) -> DataFrame:
    """``(doc_id, n_bytes, kept, span_starts, span_ends)``, one row per input
    row: the UTF-8 size of the text, the bytes that stay, and the byte ranges
    that were removed, which neither touch nor overlap.

    Ids are whole numbers. Null and empty texts stay empty. A row without an id
    counts as later than all rows with one. Rows with equal ids don't remove
    each other's text. An empty table gives no rows."""
    texts = spread_for_python(docs.select(packed_id(id_col).alias("doc_id"), text_or_empty(text_col).alias("text")))
    packs = texts.mapInPandas(pack_documents, "n_bytes long, documents binary")
    packs = stored(packs.select(F.monotonically_increasing_id().alias("pack"), "n_bytes", "documents"), "document_packs")
    groups = (packs.agg(F.sum("n_bytes").alias("n")).first().n or 0) // PACK_BYTES + 1

    def anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for pack, content in zip(batch["pack"], batch["documents"], strict=True):
                _, ends, text = unpack_arrays(content)
                hashes, owners, *_ = pieces(text, ends, min_bytes)
                # Documents are in order, and stay so among equal hashes.
                order = np.argsort(hashes, kind="stable")
                hashes, owners = hashes[order], owners[order]
                # Twice where two documents here have it, else once.
                hashes = hashes[group_starts(hashes, owners)]
                again = np.r_[False, False, hashes[2:] == hashes[:-2]][: len(hashes)]
                hashes = hashes[~again]
                rows = [(group, pack, pack_arrays(hashes[i].astype(np.uint32))) for group, i in by_part(dealt(hashes), groups)]
                yield pd.DataFrame(rows, columns=["part", "pack", "hashes"])

    def shared(rows: pd.DataFrame) -> pd.DataFrame:
        each = [unpack_arrays(h)[0] for h in rows["hashes"]]
        several = repeated(np.concatenate(each))
        kept = [h[r] for h, r in zip(each, np.split(several, np.cumsum([len(h) for h in each])[:-1]), strict=True)]
        out = [(pack, pack_arrays(k)) for pack, k in zip(rows["pack"], kept, strict=True) if len(k)]
        return pd.DataFrame(out, columns=["pack", "hashes"])

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for pack, content, hashes in zip(batch["pack"], batch["documents"], batch["found"], strict=True):
                if hashes is None:
                    continue
                ids, ends, text = unpack_arrays(content)
                wanted = np.sort(np.concatenate([unpack_arrays(h)[0] for h in hashes]))
                rows = [(group, pack, sent) for group, sent in pieces_to_sort(text, ids, ends, wanted, groups, min_bytes)]
                yield pd.DataFrame(rows, columns=["part", "pack", "pieces"])

    def match(rows: pd.DataFrame) -> pd.DataFrame:
        each = [unpack_arrays(p) for p in rows["pieces"]]
        anchor, doc, runs, text = (np.concatenate([e[i] for e in each]) for i in range(4))
        runs = runs.astype(np.int64)
        sizes = runs + min_bytes - 1
        masks = repeated_starts(text, anchor, doc, np.cumsum(sizes) - sizes, runs, min_bytes)
        out, at = [], 0
        for pack, (own, *_, places, own_starts, later, later_runs) in zip(rows["pack"], each, strict=True):
            of = np.r_[np.repeat(masks[at : at + len(own)], places), full_mask(later_runs)]
            at += len(own)
            if of.any():
                out.append((pack, pack_arrays(np.r_[own_starts, later][of > 0], of[of > 0])))
        return pd.DataFrame(out, columns=["pack", "found"])

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content, found in zip(batch["documents"], batch["found"], strict=True):
                ids, ends, text = unpack_arrays(content)
                rows = list(remove_starts(text, ends, [] if found is None else list(found), min_bytes))
                yield pd.DataFrame({
                    "doc_id": ids, "n_bytes": np.diff(ends, prepend=0), "kept": [r[0] for r in rows],
                    "span_starts": [r[1] for r in rows], "span_ends": [r[2] for r in rows]})

    def beside_packs(found: DataFrame, column: str) -> DataFrame:
        # Both joins have this form, so that Spark shuffles the packs once.
        found = found.groupBy("pack").agg(F.collect_list(column).alias("found"))
        return packs.select("pack", "documents").join(found, "pack", "left")

    seen = packs.mapInPandas(anchors, "part long, pack long, hashes binary")
    both = seen.groupBy("part").applyInPandas(shared, "pack long, hashes binary")
    sent = beside_packs(both, "hashes").mapInPandas(send, "part long, pack long, pieces binary")
    found = sent.groupBy("part").applyInPandas(match, "pack long, found binary")
    rows = beside_packs(found, "found").mapInPandas(
        remove, "doc_id long, n_bytes long, kept binary, span_starts array<long>, span_ends array<long>")
    return rows.withColumn("doc_id", real_id("doc_id"))


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats earlier documents, with a digest of
    the bytes that stay."""
    kept = remove_repeated_text(read_table(spark, tables_dir, "documents"))
    return kept.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("span_starts").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
