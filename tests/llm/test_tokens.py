"""Token operators against the tokenizer libraries they must agree with."""

import os
import random

import numpy as np
import pytest

from txmon.llm import byte_bpe, token_counts, token_index

FOLDER = os.environ["TOKENIZER_DIR"]
PIECES = [*" \n\t'strevmldAB12.,!$éß漢字😀", "　", "\x1c", "\x85", "́", "<|endoftext|>", "'re", "'ll", " the", "\r\n", "aaaa", "İ", "ΑΣ"]


def odd_texts(n, longest=30, seed=1):
    """Deliberately messy texts, made up for the test."""
    rnd = random.Random(seed)
    return ["".join(rnd.choice(PIECES) for _ in range(rnd.randint(0, longest))) for _ in range(n)]


@pytest.fixture(scope="module")
def byte_tokenizer():
    import tiktoken

    ranks = byte_bpe.parse_ranks(open(os.path.join(FOLDER, byte_bpe.RANKS_FILE), "rb").read())
    return ranks, tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def library(name):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(FOLDER, name))


@pytest.mark.parametrize("leaf_chars", [1, 3, 50])
def test_tree_encoding_equals_encoding_the_whole(byte_tokenizer, leaf_chars):
    ranks, whole = byte_tokenizer
    codec = byte_bpe.TreeCodec(ranks, leaf_chars)
    for text in [*odd_texts(1_500), "a" * 500, " " * 300, "word " * 400, "!" * 301 + "x"]:
        ids = codec.encode(text)
        assert ids.tolist() == whole.encode_ordinary(text), text
        assert codec.decode(ids) == text.encode()


def test_transducer_counts_like_the_library():
    counter = token_counts.TokenCounter(open(os.path.join(FOLDER, token_counts.MODEL_FILE), "rb").read())
    tokenizer, rnd = library(token_counts.MODEL_FILE), random.Random(2)
    for text in [*odd_texts(4_000), "x" * 2_000, " " * 50]:
        want = len(tokenizer.encode(text, add_special_tokens=False).ids)
        assert counter.count(text) == want, text
        size = rnd.randint(1, 9)
        maps = [counter.chunk_map(text[i : i + size]) for i in range(0, len(text), size)]
        assert counter.compose(maps) == want, (text, size)


def test_token_counts_of_a_table(docs):
    texts = [None, "", *odd_texts(40), "long words " * 3_000]
    tokenizer = library(token_counts.MODEL_FILE)
    df = docs(texts)
    got = {r.doc_id: r for r in token_counts.token_counts(df.union(df.limit(5)), chunk_chars=100).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts, 1):
        assert got[i].n_tokens == len(tokenizer.encode(text or "", add_special_tokens=False).ids)
        assert got[i].n_bytes == len((text or "").encode())
    assert token_counts.token_counts(docs([])).count() == 0


def test_token_counts_of_texts_under_one_id_stay_apart(docs):
    texts = [None, "one", "two words " * 50, "two words " * 50]
    for same in ("CAST(NULL AS long)", "7L"):
        df = docs(texts).withColumn("doc_id", token_counts.F.expr(same))
        got = token_counts.token_counts(df, chunk_chars=100).collect()
        assert sorted(r.n_bytes for r in got) == [0, 3, 500, 500]


def test_wavelet_matrix_answers_like_the_plain_list():
    ids = np.random.default_rng(3).integers(0, 40, 3_000).astype(np.uint32)
    doc_ids, sizes, matrix = token_index.open_shard(token_index.pack_shard(np.array([5, 7]), np.array([1_000, 2_000]), ids))
    assert doc_ids.tolist() == [5, 7] and sizes.tolist() == [1_000, 2_000]
    assert (matrix.tokens() == ids).all()
    for at in (0, 511, 512, 2_999):
        assert matrix.access(at) == ids[at]
    for token in (0, 7, 39, 63):
        places = np.nonzero(ids == token)[0]
        assert matrix.count(token) == len(places)
        assert matrix.count(token, 100, 1_700) == ((places >= 100) & (places < 1_700)).sum()
        assert all(matrix.select(token, k) == p for k, p in enumerate(places))
    with pytest.raises(IndexError):
        matrix.select(63, 0)


def test_token_index_round_trip(spark, docs, tmp_path):
    texts = [None, "", *odd_texts(200), "Tokens in ORDER, don't drop any! " * 50]
    tokenizer = library(token_index.MODEL_FILE)
    df = docs(texts)
    token_index.write_token_index(df.repartition(5), str(tmp_path / "index"), shard_bytes=1_000)
    rows = sorted(token_index.read_token_index(spark, str(tmp_path / "index")).collect(), key=lambda r: r.doc_id)
    start = 0
    assert [r.doc_id for r in rows] == list(range(1, len(texts) + 1))
    for row, text in zip(rows, texts, strict=True):
        want = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert np.frombuffer(row.token_ids, "<u4").tolist() == want, text
        assert (row.start, row.n_tokens) == (start, len(want))
        start += len(want)
    token_index.write_token_index(docs([]), str(tmp_path / "none"))
    assert token_index.read_token_index(spark, str(tmp_path / "none")).count() == 0


def test_encoded_documents(docs):
    rows = byte_bpe.encode_documents(docs([None, "", "two words"])).orderBy("doc_id").collect()
    assert [r.n_tokens for r in rows] == [0, 0, 2]
    assert byte_bpe.encode_documents(docs([])).count() == 0
