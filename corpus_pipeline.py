"""Cleans the stored documents and turns them into token ids.

Every stage works on all documents that the one before it kept, and is written
before the next one reads it. Toxic documents go first; of near duplicates one
stays; documents that hold benchmark items go; credentials are taken out of the
texts; and what remains is encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txmon.llm import byte_bpe, credentials, leaks, near_duplicates, toxicity
from txmon.llm.common import text_or_empty, tokenizer_file
from txmon.sources.tables import read_table, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that aren't toxic, judged by a model learned from the labels."""
    return toxicity.drop_toxic(docs, toxicity.fit_toxicity(docs, read_table(spark, tables_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return leaks.drop_leaked(docs, read_table(spark, tables_dir, "benchmark"))


def remove_credentials(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the credentials in their texts."""
    return credentials.remove_credentials(docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``(doc_id, token_ids, n_tokens, lossless)``: packed token ids, and whether
    decoding them gives the text back. The ids are stored before they are decoded,
    so that encoders and decoders don't take memory at the same time."""
    ranks = tokenizer_file(byte_bpe.RANKS_FILE)
    encoded = stored(
        docs.select("doc_id", text_or_empty("text").alias("text"), byte_bpe.encode_text(spark, "text", ranks).alias("token_ids")), "encoded_texts")
    same = byte_bpe.decode_ids(spark, "token_ids", ranks) == F.col("text").cast("binary")
    return encoded.select("doc_id", "token_ids", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), same.alias("lossless"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("credentials", remove_credentials),
    ("token ids", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of the stored documents that all stages keep."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs
