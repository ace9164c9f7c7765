"""Byte-exact removal of repeated text against brute force, on made-up texts."""

import hashlib
import random

import numpy as np

from txmon.llm import repeated_text


def brute_force(rows, size):
    """Kept bytes and removed ranges by looking every string up."""
    owners = {}
    for doc_id, text in rows:
        data = (text or "").encode()
        for i in range(len(data) - size + 1):
            key = data[i : i + size]
            owners[key] = min(owners.get(key, float("inf")), float("inf") if doc_id is None else doc_id)
    out = []
    for doc_id, text in rows:
        data, rank = (text or "").encode(), float("inf") if doc_id is None else doc_id
        gone = bytearray(len(data))
        for i in range(len(data) - size + 1):
            if owners[data[i : i + size]] < rank:
                gone[i : i + size] = b"\1" * size
        spans, at = [], 0
        for i in range(len(data) + 1):
            if i == len(data) or not gone[i]:
                if at < i:
                    spans.append((at, i))
                at = i + 1
        out.append((doc_id, bytes(b for b, g in zip(data, gone, strict=True) if not g), spans))
    return out


def texts():
    rnd = random.Random(3)
    words = ["".join(rnd.choice("abcdé") for _ in range(rnd.randint(2, 7))) for _ in range(60)]

    def prose(n):
        return " ".join(rnd.choice(words) for _ in range(n))

    shared = [prose(40) for _ in range(6)]
    made = [None, "", "short", "x" * 500, "x" * 49, "x" * 50, "ab" * 400, prose(3000)]
    made += [f"{prose(rnd.randint(0, 30))} {rnd.choice(shared)[rnd.randint(0, 90):]}{prose(rnd.randint(0, 20))}" for _ in range(150)]
    made += [made[-1], made[-2], shared[0], shared[0][:70], shared[0][20:69]]
    rnd.shuffle(made)
    return made


def check(df, size=50):
    got = repeated_text.remove_repeated_text(df, min_bytes=size).collect()
    want = brute_force([(r.doc_id, r.text) for r in df.collect()], size)
    key = lambda r: (r[0] is None, r[0] or 0, r[1], r[2])
    found = [(r.doc_id, bytes(r.kept), list(zip(r.span_starts, r.span_ends, strict=True))) for r in got]
    assert sorted(found, key=key) == sorted(want, key=key)
    assert sum(r.n_bytes for r in got) == sum(len((r.text or "").encode()) for r in df.collect())


def test_every_repeated_byte_goes(docs, monkeypatch):
    # Small packs, so that repeats are found within and across tasks.
    monkeypatch.setattr(repeated_text, "PACK_BYTES", 6_000)
    monkeypatch.setattr(repeated_text, "SLICE", 1_000)
    check(docs(texts()))
    check(docs(texts()[:60]), size=20)


def test_repeated_and_missing_ids(docs):
    df = docs(texts()[:50])
    check(df.union(df.limit(5)).union(df.selectExpr("null as doc_id", *df.columns[1:]).limit(9)))


def test_empty_table(docs):
    assert repeated_text.remove_repeated_text(docs([])).count() == 0


def test_suffix_order_is_that_of_the_bytes():
    rng = np.random.default_rng(4)
    text = rng.integers(97, 99, 4_000).astype(np.uint8)
    starts = rng.integers(0, len(text) - 30, 900)
    groups = np.sort(rng.integers(0, 12, 900))
    order = repeated_text.sort_suffixes(repeated_text.PrefixHashes(text), starts, groups, 30)
    data = text.tobytes()
    want = sorted(range(900), key=lambda i: (groups[i], data[starts[i] : starts[i] + 30]))
    assert order.tolist() == want


def test_colliding_hashes_are_noticed(docs, monkeypatch):
    """The first hashes see no difference between letters."""
    real = repeated_text.PrefixHashes.__init__

    def blind(self, text, seed=0):
        real(self, np.zeros_like(text) if seed < 2 else text, seed)
        self.text = text

    text = np.frombuffer(b"abcabcabd" * 9, np.uint8)
    monkeypatch.setattr(repeated_text.PrefixHashes, "__init__", blind)
    starts, runs, docs_of = np.array([0, 3, 6, 9]), np.array([2, 2, 2, 2]), np.array([4, 3, 2, 1])
    masks = repeated_text.repeated_starts(text, np.zeros(4, np.uint64), docs_of, starts, runs, 5)
    data, strings = text.tobytes(), {}
    for s, d in zip(starts, docs_of, strict=True):
        for i in range(2):
            strings.setdefault(data[s + i : s + i + 5], set()).add(d)
    want = [sum(1 << i for i in range(2) if min(strings[data[s + i : s + i + 5]]) < d) for s, d in zip(starts, docs_of, strict=True)]
    assert masks.tolist() == want


def test_stored_documents(spark, data_root):
    path = f"{data_root}/sf0.001"
    rows = spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "text").collect()
    want = {i: (len(s), hashlib.sha256(k).hexdigest()) for i, k, s in brute_force(rows, 50)}
    assert {r.doc_id: (r.n_spans, r.kept_sha256) for r in repeated_text.document_repeats(spark, path).collect()} == want
