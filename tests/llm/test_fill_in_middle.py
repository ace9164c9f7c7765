"""Reordered texts against a plain version, on made-up texts."""

import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F

from txmon.llm import fill_in_middle

TEXTS = [
    None, "", "\n", "one line", "one line\n", "a\nb\nc", "\n\n\n\n", "é\n😀 x\n\nlast", "has <P> inside\nand more", "a <\nS>\nP>\n<", "x\r\ny\r\n",
    "\n".join("w" * (i * i % 97) for i in range(3_000)), *[f"l{i}\nm\n{i}\n\nend{i}" for i in range(60)],
]


def plain_version(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, two, three, four = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    if not text or re.search("<[PSM]>", text) or three % 100 >= 100:
        return len(lines), "plain", None, None, text
    low, high = sorted((one % (len(lines) + 1), two % (len(lines) + 1)))
    prefix, middle, suffix = "".join(lines[:low]), "".join(lines[low:high]), "".join(lines[high:])
    if four % 100 < 50:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_every_text_is_cut_and_restored(docs):
    df = docs(TEXTS)
    df = df.union(df.limit(5)).union(df.selectExpr("null as doc_id", *df.columns[1:]).limit(9))
    made = fill_in_middle.fill_in_middle(df).withColumn("restored", fill_in_middle.restore_text("output", "form"))
    key = lambda r: (r[0] is None, r[0] or 0, r[5], r[1])
    want = [(r.doc_id, *plain_version(r.doc_id, r.text), r.text or "") for r in df.collect()]
    got = [tuple(r) for r in made.collect()]
    assert sorted(got, key=key) == sorted(want, key=key)
    assert {r[2] for r in got} == {"plain", "psm", "spm"}


def test_no_text_is_cut_at_rate_zero(docs):
    made = fill_in_middle.fill_in_middle(docs(TEXTS), rate=0)
    assert made.where(F.col("form") != "plain").count() == 0 and made.count() == len(TEXTS)
    assert fill_in_middle.fill_in_middle(docs([])).count() == 0


def test_rank_index_is_exact():
    rnd = random.Random(8)
    for n, step in ((0, 1), (1, 9), (2, 9), (5_000, 1), (5_000, 300), (3_000, 100_000)):
        offsets = np.cumsum([rnd.randint(1, step) for _ in range(n)], dtype=np.int64)
        index = fill_in_middle.RankIndex(offsets)
        assert len(index) == n and index.offsets(np.arange(n)).tolist() == offsets.tolist() if n else len(index) == 0
    # Even lines need one segment, and small residuals.
    even = fill_in_middle.RankIndex(np.arange(1, 100_001) * 80)
    assert len(even.firsts) == 1 and even.residuals.dtype == np.int8


def test_stored_documents(spark, data_root):
    path = f"{data_root}/sf0.001"
    rows = {r.doc_id: r for r in fill_in_middle.document_middles(spark, path).collect()}
    for r in spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "text").collect():
        n, form, prefix, middle, output = plain_version(r.doc_id, r.text)
        found = rows[r.doc_id]
        assert (found.n, found.form, found.prefix_chars, found.middle_chars) == (n, form, prefix, middle)
        assert found.output_sha256 == hashlib.sha256(output.encode()).hexdigest()
        assert found.restored_sha256 == hashlib.sha256((r.text or "").encode()).hexdigest()
