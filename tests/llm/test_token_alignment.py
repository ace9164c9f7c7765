"""Token groups of two tokenizers against a plain loop, on made-up texts."""

import collections
import os
import random

import numpy as np
import pyarrow.parquet as pq
import sentencepiece
import tiktoken

from txmon.llm import byte_bpe, token_alignment
from txmon.llm.common import read_bytes, tokenizer_file

TEXTS = [
    None, "", " ", "a", "The quick brown fox", "The quick brown fox", "tabs\tand\n\nlines  here ", " leading", "名前は 太郎です", "naïve café 😀!!",
    "holds ▁ itself", "<s> and <|endoftext|> are text", "x" * 300, "fox fox fox brown brown", "\x00odd\x01", "1234567 12.5%",
]


def brute_force(texts):
    """Groups of ids per text, and its links, by walking over both lists."""
    ranks = byte_bpe.parse_ranks(read_bytes(tokenizer_file(byte_bpe.RANKS_FILE)))
    first = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    second = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file(token_alignment.PIECES_FILE))
    out = []
    for text in texts:
        a = first.encode_ordinary(f" {text}") if text else []
        b = second.encode(text) if text else []
        a_bytes = [first.decode_single_token_bytes(i) for i in a]
        b_bytes = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, map(second.id_to_piece, b), strict=True)]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
            out.append([])
            continue
        groups, j, a_at, b_at, own, other = [], 0, 0, 0, [], []
        for i, token in zip(a, a_bytes, strict=True):
            own.append(i)
            a_at += len(token)
            while b_at < a_at:
                other.append(b[j])
                b_at += len(b_bytes[j])
                j += 1
            if a_at == b_at:
                groups.append((own, other))
                own, other = [], []
        out.append(groups)
    return out


def check(df):
    rows = df.collect()
    groups = brute_force([r.text for r in rows])
    links = [collections.Counter((a, b) for own, other in g for a in own for b in other) for g in groups]
    counts = collections.Counter(p for found in links for p in found)
    best = collections.defaultdict(int)
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    want = [
        (
            r.doc_id, sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g),
            ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in g),
            sum(found.values()), sum(n for p, n in found.items() if counts[p] == best[p[0]]), sum(n * counts[p] for p, n in found.items()),
        )
        for r, g, found in zip(rows, groups, links, strict=True)
    ]
    aligned = token_alignment.align_tokens(df)
    joined = token_alignment.token_groups(aligned).join(token_alignment.link_counts(aligned), ["pack", "number"], "left").fillna(0, ["n_links", "n_best", "count_sum"])
    got = [tuple(r) for r in joined.select("doc_id", "n_a", "n_b", "n_groups", "groups", "n_links", "n_best", "count_sum").collect()]
    key = lambda r: (r[0] is None, r[0] or 0, r[1:])
    assert sorted(got, key=key) == sorted(want, key=key)


def test_groups_and_links(docs, monkeypatch):
    df = docs(TEXTS)
    check(df)
    monkeypatch.setattr(token_alignment, "PACK_BYTES", 40)
    monkeypatch.setattr(token_alignment, "PIECE_ENDS", 5)
    monkeypatch.setattr(token_alignment, "SLICE", 7)
    check(df.union(df.limit(6)).union(df.selectExpr("null as doc_id", *df.columns[1:])))


def test_empty_table(docs):
    aligned = token_alignment.align_tokens(docs([]))
    assert token_alignment.token_groups(aligned).count() == 0 and token_alignment.link_counts(aligned).count() == 0


def test_pieces_of_a_merge_give_all_shared_ends():
    rnd = random.Random(2)
    for size in (1, 2, 3, 7, 64):
        for _ in range(40):
            a, b = (np.array(sorted(rnd.sample(range(90), rnd.randint(0, 60))), np.int64) for _ in range(2))
            assert sorted(token_alignment.shared_ends(a, b, size).tolist()) == sorted(set(a.tolist()) & set(b.tolist()))
            in_a, in_b = token_alignment.merge_path(a, b, size)
            assert set(np.diff(in_a + in_b)[:-1]) <= {size}


def test_stored_documents(spark, data_root):
    path = os.path.join(data_root, "sf0.001")
    rows = {r.doc_id: r for r in token_alignment.document_alignment(spark, path).collect()}
    stored = spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "text").collect()
    for r, groups in zip(stored, brute_force([r.text for r in stored]), strict=True):
        assert rows[r.doc_id].n_groups == len(groups) and (rows[r.doc_id].groups_sha256 == "") == (not groups)


def test_stored_packs_are_gathered_by_size(docs, monkeypatch):
    """Few packs wait in memory for a file's next row group. The texts are random digits."""
    monkeypatch.setattr(token_alignment, "PACK_BYTES", 1)
    monkeypatch.setitem(token_alignment.PACK_FILES, "parquet.block.size", 20_000)
    rnd = random.Random(4)
    aligned = token_alignment.align_tokens(docs([str(rnd.getrandbits(9_000)) for _ in range(60)]).repartition(4))
    for path in aligned.inputFiles():
        file = pq.ParquetFile(path.removeprefix("file:")).metadata
        assert file.num_row_groups > 1 or file.num_rows < 8
