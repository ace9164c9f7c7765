"""Near-duplicate documents by SimHash fingerprints and Golay-code keys.

Every document gets a 64-bit fingerprint of its word shingles. Documents whose
fingerprints differ in at most ``max_bits`` bits are linked, and linked
documents form groups, also through others.

Equal fingerprints are first merged into one node. The 64 bits are cut into
three segments. When two fingerprints differ in at most four bits, either one
segment is equal in both, or two segments hold a single error each. So each
fingerprint gets its three segments as plain keys and, for every pair of
segments, the Golay codewords near both; every linked pair meets under at least
one key, and a comparison of the whole fingerprints decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txmon.functions.components import connected_components
from txmon.functions.joins import spread_join
from txmon.llm import golay
from txmon.llm.common import free_name, text_or_empty
from txmon.sources.tables import read_table, stored

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
#: First bit and width of each fingerprint segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
LANES = np.uint64(0x0101010101010101)


def simhash(text: str, shingle_words: int) -> int:
    """Signed 64-bit fingerprint: a bit is 1 when it is set in over half of the
    shingles' XXH64 values. Only A-Z are lower-cased and only the six ASCII
    white-space characters part words."""
    from xxhash import xxh64_intdigest

    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    k = min(shingle_words, len(words))
    n = len(words) - k + 1
    shingles = map(b" ".join, zip(*(words[i:] for i in range(k)), strict=False))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, n)
    # Eight counters per 64-bit number: bit i of every byte, for up to 255 hashes.
    padded = np.zeros(-(-n // 255) * 255, np.uint64)
    padded[:n] = hashes
    counts = np.zeros((8, 8), np.int64)
    for bit in range(8):
        lanes = (padded >> np.uint64(bit)) & LANES
        counts[:, bit] = lanes.reshape(-1, 255).sum(axis=1, dtype=np.uint64).view(np.uint8).reshape(-1, 8).sum(axis=0)
    return int(np.packbits((2 * counts > n).reshape(-1), bitorder="little").view(np.int64)[0])


def fingerprint(text: str | Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Fingerprint column of a text column; null and texts without a word get 0."""

    @F.pandas_udf("long")
    def compute(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return compute(text_or_empty(text))


def _search_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row numbers, keys and sides of the search keys of some fingerprints.

    Side 0 rows look for side 1 rows. The plain segments stand on both sides;
    of the codeword keys, side 0 has all nearby codewords and side 1 its own."""
    parts = [(prints.view(np.uint64) >> np.uint64(at) & np.uint64((1 << width) - 1)).astype(np.int64) for at, width in SEGMENTS]
    rows, keys, sides = [], [], []
    everyone = np.arange(len(prints))

    def add(row, key, kind, side):
        rows.append(row)
        keys.append(key | kind << 32)
        sides.append(np.full(len(row), side, np.int8))

    own, near = [golay.decode(p) for p in parts], [golay.nearby(p) for p in parts]
    for kind, part in enumerate(parts):
        add(everyone, part, kind, 0)
        add(everyone, part, kind, 1)
    for kind, (i, j) in enumerate(((0, 1), (0, 2), (1, 2)), start=3):
        add(everyone, own[i] << 12 | own[j], kind, 1)
        (a, first_a), (b, first_b) = near[i], near[j]
        row, at_a = np.nonzero(first_a)
        left = a[row, at_a]
        counts = first_b.sum(axis=1)
        again = np.repeat(np.arange(len(row)), counts[row])
        starts = np.concatenate([[0], np.cumsum(counts)[:-1]])
        turn = np.arange(len(again)) - np.repeat(np.cumsum(counts[row]) - counts[row], counts[row])
        right = b[first_b][starts[row[again]] + turn]
        add(row[again], left[again] << 12 | right, kind, 0)
    return np.concatenate(rows), np.concatenate(keys), np.concatenate(sides)


def search_keys(prints: DataFrame) -> DataFrame:
    """``(key, fingerprint, part, side)`` rows for distinct fingerprints and the
    part of the link graph that each is known to belong to."""

    def expand(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 2_000):
                some = batch.iloc[at : at + 2_000]
                values = some["fingerprint"].to_numpy(np.int64)
                rows, keys, sides = _search_keys(values)
                yield pd.DataFrame({"key": keys, "fingerprint": values[rows], "part": some["part"].to_numpy(np.int64)[rows], "side": sides})

    return prints.select("fingerprint", "part").mapInPandas(expand, "key long, fingerprint long, part long, side byte")


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(a, b)`` between distinct fingerprints that differ in at most
    ``max_bits`` (up to 4) bits, enough of them to join all that belong together.

    A large group of near copies meets under the same keys. So each fingerprint
    is first compared with just one other under each key, which joins nearly all
    of such a group. After that, only pairs that aren't joined yet are sought."""
    if not 0 <= max_bits <= 4:
        raise ValueError("the search keys cover up to 4 differing bits")
    close = (F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
    keys = search_keys(prints.select("fingerprint", F.col("fingerprint").alias("part")))
    seekers = keys.where("side = 0").select("key", F.col("fingerprint").alias("a"))
    hubs = keys.where("side = 1").groupBy("key").agg(F.min("fingerprint").alias("b"))
    first = stored(spread_join(seekers, hubs, "key").where(close).select("a", "b").distinct(), "fingerprint_links")
    parts = connected_components(first, "a", "b").withColumnRenamed("node", "fingerprint")
    keys = search_keys(spread_join(prints, parts, "fingerprint", "left").select("fingerprint", F.coalesce("component", "fingerprint").alias("part")))
    seekers = keys.where("side = 0").select("key", F.col("fingerprint").alias("a"), F.col("part").alias("part_a"))
    found = keys.where("side = 1").select("key", F.col("fingerprint").alias("b"), F.col("part").alias("part_b"))
    return first.union(spread_join(seekers, found, "key").where(close & (F.col("part_a") != F.col("part_b"))).select("a", "b"))


def fingerprint_groups(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``(fingerprint, group, component_id)`` for rows of ``doc_id, fingerprint``:
    ``group`` is one of the linked fingerprints, the same for all of them, and
    ``component_id`` the smallest id among their documents."""
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    links = stored(fingerprint_links(nodes, max_bits).distinct(), "fingerprint_links")
    members = connected_components(links, "a", "b").select(F.col("node").alias("fingerprint"), F.col("component").alias("group"))
    linked = spread_join(nodes, members, "fingerprint")
    roots = linked.groupBy("group").agg(F.min("first_id").alias("component_id"))
    merged = spread_join(linked, roots, "group").select("fingerprint", "group", "component_id")
    return stored(
        spread_join(nodes, merged, "fingerprint", "left").select(
            "fingerprint", F.coalesce("group", "fingerprint").alias("group"), F.coalesce("component_id", "first_id").alias("component_id")),
        "fingerprint_groups")


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
) -> DataFrame:
    """``(doc_id, fingerprint, component_id)``, one row per input row.

    ``component_id`` is the smallest id in the document's group, itself for a
    document without near duplicates. Documents without words (null texts too)
    share the fingerprint 0 and so one group. Repeated rows get equal results;
    other columns are ignored; an empty table gives no rows."""
    prints = stored(
        docs.select(F.col(id_col).alias("doc_id"), fingerprint(text_col, shingle_words).alias("fingerprint")),
        "fingerprints")
    groups = fingerprint_groups(prints, max_bits)
    return spread_join(prints, groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that stay when one row of each group is kept: the one with
    the smallest id, and among rows with that id the one with the smallest hash of
    all its columns. Null ids come last. All columns are kept."""
    row, kept_id, kept_row = (free_name(docs, n) for n in ("row_hash", "kept_id", "kept_row"))
    columns = [F.col(f"`{f.name}`") for f in docs.schema.fields if "map<" not in f.dataType.simpleString()]
    rows = docs.withColumn(row, F.xxhash64(*columns))
    prints = stored(
        rows.select(F.col(id_col).alias("doc_id"), F.col(row).alias("row"), fingerprint(text_col).alias("fingerprint")), "fingerprints")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "row")).alias("first")
    copies = prints.groupBy("fingerprint").agg(first).select("fingerprint", F.col("first.doc_id").alias("doc_id"), F.col("first.row").alias("row"))
    kept = spread_join(copies, fingerprint_groups(prints), "fingerprint").groupBy("group").agg(first)
    kept = kept.select(F.col("first.doc_id").alias(kept_id), F.col("first.row").alias(kept_row))
    same = F.col(id_col).eqNullSafe(F.col(kept_id)) & (F.col(row) == F.col(kept_row))
    return spread_join(rows, kept, same).dropDuplicates([id_col, row]).drop(row, kept_id, kept_row)


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(read_table(spark, tables_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
