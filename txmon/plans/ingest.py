"""Ingest jobs: CSV ledger lines into the payments table, XML wire batches
into the message store."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from txmon.operators import summaries
from txmon.sources import ledger
from txmon.sources.tables import new_run_dir, read_table, write_payments


def ingest_ledger_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the raw ledger lines into a stored payments table.

    Writes ``payments`` (replaced on every run, never appended) and the
    ``ledger_rejections`` quarantine under ``out_dir`` (a fresh folder under
    the shared work root by default) and returns the stored payments."""
    lines = read_table(spark, tables_dir, "ledger_lines")
    out_dir = out_dir or new_run_dir(spark, "ingest_ledger_csv")
    payments_path = os.path.join(out_dir, "payments")
    # Each line is parsed once for both outputs.
    classified = ledger.classify_ledger_lines(lines).persist()
    write_payments(ledger.loaded_payments(classified), payments_path)
    ledger.rejected_lines(classified).write.mode("overwrite").parquet(os.path.join(out_dir, "ledger_rejections"))
    classified.unpersist()
    stored = spark.read.parquet(payments_path)
    summaries.load_summary(stored).write.mode("overwrite").parquet(os.path.join(out_dir, "load_summary"))
    return stored


def ledger_loaded_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The payments the ledger lines load into, without storing them."""
    return ledger.ingest_ledger_lines(read_table(spark, tables_dir, "ledger_lines"))


def ledger_line_rejections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger.ledger_line_rejections(read_table(spark, tables_dir, "ledger_lines"))


def ledger_load_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total, fraud, legitimate and fraud % of the loaded ledger."""
    return summaries.load_summary(ledger_loaded_payments(spark, tables_dir))


def parse_wire_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    from txmon.sources import wire_xml

    return wire_xml.parse_wire_batches(read_table(spark, tables_dir, "wire_batches"))


def validate_wire_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    from txmon.sources import wire_xml

    return wire_xml.validate_wire_messages(parse_wire_batches(spark, tables_dir))


def wire_message_rejections(spark: SparkSession, tables_dir: str) -> DataFrame:
    from txmon.sources import wire_xml

    return wire_xml.wire_message_rejections(parse_wire_batches(spark, tables_dir))


def wire_batch_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    from txmon.sources import wire_xml

    return wire_xml.wire_batch_errors(read_table(spark, tables_dir, "wire_batches"))


def wire_ingest_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    from txmon.sources import wire_xml

    return wire_xml.wire_ingest_summary(read_table(spark, tables_dir, "wire_batches"))


def ingest_wire_batches(spark: SparkSession, store: DataFrame, batches: DataFrame, out_dir: str) -> DataFrame:
    """Parse, validate and upsert ``batches`` into ``store``; write the new
    store snapshot, the quarantines and the ingest counters under
    ``out_dir`` (never the folder the store was read from) and return the
    written snapshot."""
    from txmon.sources import wire_xml

    # Check and parse each document once for the store and the reports.
    batches = wire_xml.check_documents(batches).persist()
    parsed = wire_xml.parse_wire_batches(batches).persist()
    accepted = wire_xml.validate_wire_messages(parsed)
    snapshot = os.path.join(out_dir, "wire_store")
    wire_xml.upsert_wire_messages(store, accepted).write.mode("overwrite").parquet(snapshot)
    wire_xml.wire_message_rejections(parsed).write.mode("overwrite").parquet(os.path.join(out_dir, "rejected_messages"))
    wire_xml.wire_batch_errors(batches).write.mode("overwrite").parquet(os.path.join(out_dir, "rejected_documents"))
    wire_xml.wire_ingest_summary(batches).write.mode("overwrite").parquet(os.path.join(out_dir, "ingest_summary"))
    parsed.unpersist()
    batches.unpersist()
    stored = spark.read.parquet(snapshot)
    wire_xml.wire_format_summary(stored).write.mode("overwrite").parquet(os.path.join(out_dir, "format_summary"))
    return stored


def ingest_wire_xml(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Upsert the inbound wire batches into the stored message table and
    return the new store (a fresh snapshot folder per run)."""
    out_dir = out_dir or new_run_dir(spark, "ingest_wire_xml")
    store = read_table(spark, tables_dir, "wire_store")
    batches = read_table(spark, tables_dir, "wire_batches")
    return ingest_wire_batches(spark, store, batches, out_dir)


def wire_format_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored messages per payment format after the upsert."""
    from txmon.sources import wire_xml

    return wire_xml.wire_format_summary(ingest_wire_xml(spark, tables_dir))


def wire_message_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each wire message, which the message store overwrites."""
    from txmon.sources import wire_xml

    batches = read_table(spark, tables_dir, "wire_batches")
    accepted = wire_xml.validate_wire_messages(wire_xml.parse_wire_batches(batches))
    return wire_xml.wire_message_history(read_table(spark, tables_dir, "wire_store"), accepted, batches)
