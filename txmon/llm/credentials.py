"""Credentials in texts, judged by who else holds them.

Every text is searched for assigned values, access keys, long hexadecimal
strings and tokens of well-known formats. A hash of each value is counted over
the whole corpus: how many repositories and how many owners hold it. A value
that many owners or many repositories hold is an example copied from
documentation; a random-looking one in few places is likely a live credential.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txmon.llm.common import free_name, text_or_empty
from txmon.sources.tables import read_table, stored

#: Kinds in the order in which spans that start together are listed.
BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "token", "login", "private_key")
#: A value with more owners than this is a copied example.
MAX_OWNERS = 2
#: So is one in more repositories than this, however few owners they have.
MAX_REPOSITORIES = 5
MIN_ENTROPY = 3.0
REPLACEMENT = "[credential removed]"

ASSIGN_WORDS = ("password", "passwd", "secret", "token", "api_key", "apikey")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
#: Text that each further pattern needs, so that most texts skip it.
FURTHER = (
    ("token", ("ghp_", "gho_", "ghs_"), re.compile(r"gh[pos]_[A-Za-z0-9]{36,}")),
    ("token", ("xoxb-", "xoxp-", "xoxa-"), re.compile(r"xox[bpa]-[A-Za-z0-9-]{20,}")),
    ("token", ("sk_live_", "sk-"), re.compile(r"\bsk(?:_live_|-)[A-Za-z0-9]{20,}")),
    ("token", ("eyJ",), re.compile(r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}")),
    ("login", ("://",), re.compile(r"(?<=://)[^\s/:@]{1,100}:([^\s/:@]{6,100})(?=@)")),
    ("private_key", ("PRIVATE KEY-----",), re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+")),
)
FOUND_TYPE = "array<struct<start int, rank int, end int, value string, random boolean>>"


def entropy(value: str) -> float:
    """Bits per character."""
    return -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values()) if value else 0.0


def find_credentials(text: str) -> list[tuple[int, int, int, str, bool]]:
    """``(start, kind's rank, end, hash of the value, looks random)`` of all
    finds, sorted; positions are code points, the end exclusive."""
    found = []

    def add(kind: str, start: int, end: int, value: str) -> None:
        found.append((start, KINDS.index(kind), end, hashlib.sha256(value.encode("utf-8", "replace")).hexdigest(), entropy(value) >= MIN_ENTROPY))

    lower = text.lower()
    if any(word in lower for word in ASSIGN_WORDS):
        for m in ASSIGN.finditer(text):
            if len(m[2]) >= 8:
                add("assign", *m.span(), m[2])
    if "AKIA" in text:
        for m in ACCESS.finditer(text):
            if len(m[0]) >= 16:
                add("access", *m.span(), m[0])
    for m in HEX.finditer(text):
        add("hex", *m.span(), m[0])
    for kind, needs, pattern in FURTHER:
        if any(part in text for part in needs):
            for m in pattern.finditer(text):
                add(kind, *m.span(), m[m.lastindex or 0])
    return sorted(found)


def credentials(text: str | Column) -> Column:
    """Array of all finds in a text column; empty for null and empty texts."""

    @F.pandas_udf(FOUND_TYPE)
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        names = ("start", "rank", "end", "value", "random")
        for texts in batches:
            yield pd.Series([[dict(zip(names, f, strict=True)) for f in find_credentials(t)] for t in texts], dtype=object)

    return find(text_or_empty(text))


def text_hash(text: str | Column) -> Column:
    return F.xxhash64(text_or_empty(text))


def ownership(finds: DataFrame) -> DataFrame:
    """``(value, repositories, owners)`` over the corpus from rows of
    ``(value, repository, owner)``. Counts per owner come first, so a value that
    everybody copied is added up in parts."""
    per_owner = finds.distinct().groupBy("value", "owner").agg(F.count("*").alias("n"))
    return per_owner.groupBy("value").agg(F.sum("n").alias("repositories"), F.count("*").alias("owners"))


def judged_credentials(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    repository_col: str = "doc_id", owner_col: str = "source", max_owners: int = MAX_OWNERS,
    max_repositories: int = MAX_REPOSITORIES,
) -> DataFrame:
    """``(doc_id, text_hash, finds)``, one row per input row: an array of ``start, rank, end,
    live, shared``. ``shared``: has more than ``max_owners`` owners or
    ``max_repositories`` repositories; ``live``: looks random and isn't shared. A null owner or repository counts as one more.
    Null and empty texts have no finds; other columns are ignored. ``text_hash``
    tells texts with one id apart."""
    found = stored(
        docs.select(
            F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"), text_hash(text_col).alias("text_hash"),
            F.col(repository_col).cast("string").alias("repository"),
            F.col(owner_col).cast("string").alias("owner"), credentials(text_col).alias("finds")),
        "credentials")
    single = found.select("row", "repository", "owner", F.explode("finds").alias("f"))
    uses = stored(ownership(single.select("f.value", "repository", "owner")), "credential_owners")
    shared = (F.col("owners") > max_owners) | (F.col("repositories") > max_repositories)
    verdict = F.struct("f.start", "f.rank", "f.end", (F.col("f.random") & ~shared).alias("live"), shared.alias("shared"))
    judged = single.select("row", "f", F.col("f.value").alias("value")).join(uses, "value").groupBy("row").agg(
        F.sort_array(F.collect_set(verdict)).alias("judged"))
    rows = found.select("row", "doc_id", "text_hash").join(judged, "row", "left")
    nothing = F.array().cast(judged.schema["judged"].dataType)
    return rows.select("doc_id", "text_hash", F.coalesce("judged", nothing).alias("finds"))


def span_text(finds: Column) -> Column:
    """``kind:start:end`` of each find, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(finds, lambda f: F.concat_ws(":", kinds[f["rank"]], f["start"], f["end"])), ",")


def remove_credentials(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", owner_col: str = "source") -> DataFrame:
    """All documents and columns, with assigned values, access keys, long
    hexadecimal strings and every other live credential taken out of the text.
    A column ``n_chars`` follows the new text."""
    judged = judged_credentials(docs, id_col, text_col, id_col, owner_col)
    key, spans, hashed = (free_name(docs, f"credential_{n}") for n in ("doc", "spans", "hash"))
    doomed = F.filter("finds", lambda f: (f["rank"] < len(BASE_KINDS)) | f["live"])
    cuts = judged.select(
        F.col("doc_id").alias(key), F.col("text_hash").alias(hashed), F.transform(doomed, lambda f: F.array(f["start"], f["end"])).alias(spans))
    cuts = cuts.where(F.size(spans) > 0).dropDuplicates([key, hashed])

    @F.pandas_udf("string")
    def cut(texts: pd.Series, all_spans: pd.Series) -> pd.Series:
        def one(text: str, spans: list) -> str:
            parts, done = [], 0
            for start, end in sorted(map(tuple, spans)):
                if start >= done:
                    parts += [text[done:start], REPLACEMENT]
                done = max(done, end)
            return "".join([*parts, text[done:]])

        return pd.Series([one(t, s) for t, s in zip(texts, all_spans, strict=True)], dtype=object)

    joined = docs.join(cuts, F.col(id_col).eqNullSafe(F.col(key)) & (text_hash(text_col) == F.col(hashed)), "left")
    changed, text = F.col(spans).isNotNull(), free_name(docs, "credential_text")
    joined = joined.withColumn(text, F.when(changed, cut(text_or_empty(text_col), F.coalesce(spans, F.array().cast("array<array<int>>")))).otherwise(F.col(text_col)))
    kept = {text_col: F.col(text)}
    if "n_chars" in docs.columns:
        kept["n_chars"] = F.when(changed, F.length(text)).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return joined.select(*[kept[c].alias(c) if c in kept else F.col(c) for c in docs.columns])


def document_credentials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credential finds of every document: counts and digest of the plain
    patterns, and the spans of these and of all further live credentials."""
    judged = judged_credentials(read_table(spark, tables_dir, "documents"))
    base = F.filter("finds", lambda f: f["rank"] < len(BASE_KINDS))
    listed = F.filter("finds", lambda f: (f["rank"] < len(BASE_KINDS)) | f["live"])
    count = lambda test: F.size(F.filter("finds", test)).cast("long")
    of_kind = lambda rank: lambda f: f["rank"] == rank
    return judged.select(
        "doc_id",
        *[count(of_kind(i)).alias(f"n_{kind}") for i, kind in enumerate(BASE_KINDS)],
        F.sha2(span_text(base), 256).alias("base_sha256"), span_text(listed).alias("spans"),
        count(lambda f: f["live"]).alias("n_live"), count(lambda f: f["shared"]).alias("n_shared"),
    )
