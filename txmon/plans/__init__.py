"""Runnable jobs: each takes a Spark session and a folder of Parquet tables
(``payments.parquet``, ``ledger_lines.parquet``, ``wire_batches.parquet``,
``wire_store.parquet``) and returns its result as a DataFrame."""
