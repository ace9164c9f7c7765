"""Web archives: pages written as WARC records and read back safely.

Writing stores equal payloads once: the page with the smallest id holds the
payload, the others are short revisit records that refer to it. Records are
built by Spark expressions and written by Spark's text writer, so any storage
that Spark reaches will do and failed tasks leave no half files.

Reading doesn't trust the text ``WARC/1.`` to start a record, since a payload
may hold it. Every such place is a candidate that points at the place behind
its stated length. The chain from the start of the file holds the real records;
pointer jumping finds them in a number of rounds that grows with the logarithm
of the record count. The rest is payload and is dropped.
"""

from __future__ import annotations

import os
import re
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txmon.llm.common import text_or_empty
from txmon.sources.tables import new_run_dir, read_table, stored

#: About the most bytes of an archive, which one task reads whole, unless a
#: single page is larger.
ARCHIVE_BYTES = 1 << 28
#: Pages up to each of these sizes share archives.
SIZES = [1 << 16, 1 << 20, 1 << 24, 1 << 31]
CAPTURED = "1970-01-01T00:00:00Z"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
RECORD_START = re.compile(rb"WARC/1\.[01]\r\n")
HEAD_END = re.compile(rb"\r\n\r\n")
#: Longer numbers are beyond any file.
STATED_LENGTH = re.compile(rb"(?i)\r\ncontent-length:[ \t]*(\d{1,15})[ \t]*(?=\r\n)")
FIELDS = "path string, offset long, record_id string, record_type string, url string, refers_to string, payload_digest string, payload_bytes long, payload binary"


def base32_digest(digest: Column) -> Column:
    """A SHA-1 digest in hex as upper-case base32, four letters from every five
    hex digits."""
    part = lambda i: F.conv(F.substring(digest, F.floor(i / 4).cast("int") * 5 + 1, F.lit(5)), 16, 10).cast("int")
    letter = lambda i: F.substring(F.lit(BASE32), F.floor(part(i) / F.pow(F.lit(2), 15 - i % 4 * 5)).cast("int") % 32 + 1, F.lit(1))
    return F.array_join(F.transform(F.sequence(F.lit(0), F.lit(31)), letter), "")


def record_text(page_id: Column, url: Column, html: Column, digest: Column, refers_to: Column, captured: str) -> Column:
    """One WARC record as text, without its last line feed."""
    again = refers_to.isNotNull()
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.octet_length(html).cast("string"), F.lit("\r\n\r\n"))
    block = F.when(again, http).otherwise(F.concat(http, html))
    name = lambda i: F.concat(F.lit("<urn:page:"), F.coalesce(i.cast("string"), F.lit("")), F.lit(">\r\n"))
    one_line = F.replace(F.replace(url, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(again, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "), name(page_id), F.lit(f"WARC-Date: {captured}\r\n"),
        F.when(url.isNotNull(), F.concat(F.lit("WARC-Target-URI: "), one_line, F.lit("\r\n"))).otherwise(""),
        F.lit("WARC-Payload-Digest: sha1:"), digest, F.lit("\r\n"),
        F.when(again, F.concat(F.lit(f"WARC-Profile: {REVISIT_PROFILE}\r\nWARC-Refers-To: "), name(refers_to))).otherwise(""),
        F.lit("Content-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(block).cast("string"), F.lit("\r\n\r\n"), block, F.lit("\r\n\r"))


def write_warc(
    pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
    min_revisit_bytes: int = 0, captured: str = CAPTURED,
) -> None:
    """Write one record per row to archives under ``path``.

    Of pages with equal payloads of at least ``min_revisit_bytes`` bytes, that
    with the smallest id is a response and the others revisit it (rows that
    repeat the smallest id are responses too). A null page is an empty payload,
    a null URL is left out, and a null page id gives an empty one. Other columns
    are ignored."""
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), text_or_empty(html_col).alias("html"))
    rows = rows.withColumn("digest", F.sha1(F.col("html").cast("binary")))
    long_enough = rows.where(F.octet_length("html") >= min_revisit_bytes)
    first = long_enough.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    first = stored(first.select("digest", "first"), "warc_first_payloads")
    joined = rows.join(first, "digest", "left")
    refers_to = F.when(F.col("first") != F.col("id"), F.col("first"))
    record = record_text(F.col("id"), F.col("url"), F.col("html"), base32_digest(F.col("digest")), refers_to, captured)
    size = F.octet_length("html")
    largest = rows.agg(F.max(size)).first()[0] or 0
    for low, high in zip([-1, *SIZES], SIZES, strict=False):
        if low < largest:
            part = joined.where((size > low) & (size <= high)).select(record.alias("value"))
            part.write.mode("append").option("maxRecordsPerFile", max(1, ARCHIVE_BYTES // high)).text(path)


def candidates(content: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every place of a file that reads like a record's start: its offset, where
    its head ends, and where the next record would start. One pass each finds
    starts, ends of heads and stated lengths, whatever the payloads hold."""
    starts = np.array([m.start() for m in RECORD_START.finditer(content)], np.int64)
    ends = np.array([m.start() for m in HEAD_END.finditer(content)], np.int64)
    lengths = [(m.start(), int(m[1])) for m in STATED_LENGTH.finditer(content)]
    at, stated = np.array(lengths, np.int64).reshape(-1, 2).T
    head, field = np.searchsorted(ends, starts), np.searchsorted(at, starts)
    known = (head < len(ends)) & (field < len(at))
    starts, head, field = starts[known], ends[head[known]], field[known]
    following = head + 4 + stated[field] + 4
    inside = (at[field] <= head) & (following <= len(content))
    return starts[inside], head[inside], following[inside]


def parse_record(path: str, content: bytes, start: int, head_end: int, following: int, payloads: bool) -> tuple:
    """The record at an offset, as ``FIELDS``."""
    lines = content[start:head_end].decode("utf-8", "replace").split("\r\n")[1:]
    head = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    block = content[head_end + 4 : following - 4]
    http, parted, payload = block.partition(b"\r\n\r\n")
    if not parted or not http.startswith(b"HTTP/"):
        http, payload = b"", block
    kind, size = head.get("warc-type"), len(payload)
    if kind == "revisit":
        stated = re.search(rb"(?im)^content-length:\s*(\d{1,18})\s*$", http)
        size = int(stated[1]) if stated else None
        digest = head.get("warc-payload-digest", "").removeprefix("sha1:")
    else:
        digest = b32encode(sha1(payload).digest()).decode()
    return (
        path, start, head.get("warc-record-id"), kind, head.get("warc-target-uri"), head.get("warc-refers-to"), digest, size,
        payload if payloads and kind != "revisit" else None)


def reachable(offsets: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Mask of the candidates on the chain that starts at offset 0, by pointer
    jumping. ``offsets`` ascend; ``following`` has where each record ends."""
    n = len(offsets)
    if not n:
        return np.zeros(0, bool)
    at = np.searchsorted(offsets, following)
    known = (at < n) & (offsets[np.minimum(at, n - 1)] == following)
    jump = np.append(np.where(known, at, n), n)
    reached = np.zeros(n + 1, bool)
    reached[0] = offsets[0] == 0
    for _ in range(n.bit_length() + 1):
        reached[jump[reached]] = True
        jump = jump[jump]
    return reached[:n]


def read_warc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The records of all archives under ``path``: columns ``FIELDS``.
    Digest and size describe the full payload, also of a revisit,
    whose own payload is null. A damaged archive gives the records before the
    damage; an empty one gives none."""

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [f.split()[0] for f in FIELDS.split(", ")]
        for batch in batches:
            for name, content in zip(batch["path"], batch["content"], strict=True):
                starts, heads, following = candidates(content)
                chain = np.flatnonzero(reachable(starts, following))
                for part in np.split(chain, range(1_000, len(chain), 1_000)):
                    found = [parse_record(name, content, *map(int, (starts[i], heads[i], following[i])), payloads) for i in part]
                    yield pd.DataFrame(found, columns=names, dtype=object)

    files = spark.read.format("binaryFile").load(path).where("length > 0").select("path", "content")
    return files.mapInPandas(scan, FIELDS)


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every stored page, read the archives back, and describe each
    page's record."""
    path = os.path.join(new_run_dir(spark, "page_archive"), "warc")
    write_warc(read_table(spark, tables_dir, "pages"), path)
    number = lambda c: F.regexp_extract(c, "^<urn:page:(-?[0-9]+)>$", 1).try_cast("long")
    return read_warc(spark, path, payloads=False).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to"), "url")
