"""The jobs over stored tables, compared value by value with plain Python."""

import base64
import collections
import hashlib
import re
import struct
import zlib

import pytest
import tiktoken
import tokenizers
import xxhash

from txmon.llm import byte_bpe, credentials, near_duplicates, quality_rules, token_counts, token_index, warc
from txmon.llm.common import read_bytes, tokenizer_file

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SECRETS = [
    ("assign", re.compile(r"(?ai:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"), lambda m: len(m[2]) >= 8),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 16),
    ("hex", re.compile(r"[0-9a-f]+"), lambda m: len(m[0]) >= 32),
]


@pytest.fixture(scope="module")
def tables(spark, data_root):
    path = f"{data_root}/sf0.001"
    rows = spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "text").orderBy("doc_id").collect()
    return path, {r.doc_id: r.text or "" for r in rows}


def by_id(df, *columns, key="doc_id"):
    return {r[key]: tuple(r[c] for c in columns) for r in df.collect()}


def test_base_secrets(spark, tables):
    path, texts = tables
    want = {}
    for i, text in texts.items():
        found = [(m.start(), rank, kind, m.end()) for rank, (kind, pattern, good) in enumerate(SECRETS) for m in pattern.finditer(text) if good(m)]
        spans = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found))
        kinds = collections.Counter(kind for _, _, kind, _ in found)
        want[i] = (kinds["assign"], kinds["access"], kinds["hex"], hashlib.sha256(spans.encode()).hexdigest())
    assert by_id(credentials.document_credentials(spark, path), "n_assign", "n_access", "n_hex", "base_sha256") == want


def test_byte_level_ids(spark, tables):
    path, texts = tables
    ranks = byte_bpe.parse_ranks(read_bytes(tokenizer_file(byte_bpe.RANKS_FILE)))
    coder = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    want = {}
    for i, text in texts.items():
        ids = coder.encode_ordinary(text)
        want[i] = (len(ids), hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(), hashlib.sha256(text.encode()).hexdigest())
    assert by_id(byte_bpe.document_token_digests(spark, path), "n_tokens", "ids_sha256", "decoded_sha256") == want


def test_token_counts(spark, tables):
    path, texts = tables
    model = tokenizers.Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    sizes = {i: len(model.encode(text, add_special_tokens=False).ids) for i, text in texts.items()}
    want = {i: (len(text.encode()), sizes[i], sizes[i] > 1024) for i, text in texts.items()}
    assert by_id(token_counts.document_token_counts(spark, path), "n_bytes", "n_tokens", "over_limit") == want


def test_token_index(spark, tables):
    path, texts = tables
    model = tokenizers.Tokenizer.from_file(tokenizer_file(token_index.MODEL_FILE))
    want, start = {}, 0
    for i, text in texts.items():
        ids = [*model.encode(text, add_special_tokens=False).ids, 2]
        want[i] = (start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        start += len(ids)
    assert by_id(token_index.document_token_index(spark, path), "start", "n_tokens", "ids_crc32") == want


def test_fingerprints(spark, tables):
    path, texts = tables
    want = {}
    for i, text in texts.items():
        words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text))
        shingles = [" ".join(words[k : k + 4]) for k in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        want[i] = (f"{bits:016x}",)
    assert by_id(near_duplicates.document_near_duplicates(spark, path), "fingerprint") == want


def test_base_quality(spark, tables):
    path, texts = tables
    want = {}
    for i, text in texts.items():
        words = WORD.findall(text)
        windows = collections.Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))
        repeated = {k + j for k in range(len(words) - 4) if windows[tuple(words[k : k + 5])] > 1 for j in range(5)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
        want[i] = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed)
    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert by_id(quality_rules.document_quality(spark, path), *columns) == want


def test_page_records(spark, tables):
    path, _ = tables
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{path}/pages.parquet").select("page_id", "html").collect()}
    first = {}
    for i in sorted(pages):
        first.setdefault(pages[i], i)
    want = {
        i: (len(html), base64.b32encode(hashlib.sha1(html).digest()).decode(), *(("response", None) if first[html] == i else ("revisit", first[html])))
        for i, html in pages.items()}
    assert by_id(warc.page_archive(spark, path), "payload_bytes", "payload_digest", "record_type", "refers_to", key="page_id") == want
