"""Export jobs: stored payments to XML wire messages, and the XML round trip."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from txmon.plans.ingest import ingest_wire_batches
from txmon.sources import wire_xml
from txmon.sources.tables import head_payments, new_run_dir, read_payments, read_table, stored

EXPORT_BANK = "Example Bank"
EXPORT_DATE = "2024-01-01"


def payments_to_wire_messages(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, batch_size: int = 10_000,
    bank: str = EXPORT_BANK, date: str = EXPORT_DATE,
) -> DataFrame:
    """Every stored payment as a text wire message with a rank-based id; the
    messages are also written as gzipped XML documents of at most
    ``batch_size`` messages each, under ``out_dir``."""
    out_dir = out_dir or new_run_dir(spark, "payments_to_wire_messages")
    messages = wire_xml.payments_to_wire_messages(read_payments(spark, tables_dir))
    path = os.path.join(out_dir, "messages")
    messages.write.mode("overwrite").parquet(path)
    stored = spark.read.parquet(path)
    wire_xml.write_wire_xml(wire_xml.wire_batch_documents(stored, bank, date, batch_size), os.path.join(out_dir, "xml"), "gzip")
    return stored


def export_wire_xml(
    spark: SparkSession, tables_dir: str, n: int = 200, out_dir: str | None = None,
    bank: str = EXPORT_BANK, date: str = EXPORT_DATE,
) -> DataFrame:
    """The first ``n`` payments in source order as wire messages, written as
    one batch document under ``out_dir``; returns the messages."""
    out_dir = out_dir or new_run_dir(spark, "export_wire_xml")
    first = head_payments(read_payments(spark, tables_dir), n)
    messages = stored(wire_xml.payments_to_wire_messages(first), "first_wire_messages")
    wire_xml.write_wire_xml(wire_xml.wire_batch_documents(messages, bank, date, batch_size=max(n, 1)), out_dir)
    return messages


def wire_xml_roundtrip(spark: SparkSession, tables_dir: str, n: int = 200) -> DataFrame:
    """Export the first ``n`` payments as one XML document, read it back,
    validate and upsert the messages into the stored wire table, and count
    stored messages per format in the new snapshot."""
    run = new_run_dir(spark, "wire_xml_roundtrip")
    export_wire_xml(spark, tables_dir, n, os.path.join(run, "xml"))
    batches = wire_xml.read_wire_files(spark, os.path.join(run, "xml"))
    store = read_table(spark, tables_dir, "wire_store")
    snapshot = ingest_wire_batches(spark, store, batches, os.path.join(run, "ingest"))
    return wire_xml.wire_format_summary(snapshot)
