"""Jobs that support case work on alerts and keep the ledger clean."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txmon.operators import cases, rules
from txmon.schema import PAYMENT_COLUMNS
from txmon.sources.tables import new_run_dir, query_payments, read_payments, read_table, stored, table_path

#: Bank-to-bank corridors that carried laundering.
CORRIDORS_SQL = """
SELECT from_bank, to_bank, COUNT(*) AS total_wires, SUM(is_laundering) AS fraud_count, SUM(amount_paid) AS total_amount
FROM wire_transactions GROUP BY from_bank, to_bank HAVING SUM(is_laundering) > 0
"""


def query_transactions(spark: SparkSession, tables_dir: str, sql: str = CORRIDORS_SQL) -> DataFrame:
    """Answer a SQL query over the stored payments, named ``wire_transactions``."""
    return query_payments(spark, table_path(tables_dir, "payments"), sql)


def account_day_velocity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rules.account_day_velocity(read_payments(spark, tables_dir))


def remove_resent_payments(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the payments without re-sent copies as a new table under
    ``out_dir``; returns each removed copy with its original."""
    out_dir = out_dir or new_run_dir(spark, "remove_resent_payments")
    marked = stored(cases.resent_payments(read_payments(spark, tables_dir)), "resent_payments")
    marked.where("copy_no = 0").select(*PAYMENT_COLUMNS).write.mode("overwrite").parquet(os.path.join(out_dir, "payments.parquet"))
    return marked.where(F.col("copy_no") > 0).select("txn_id", "original_txn_id", "copy_no")


def alert_evidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cases.alert_evidence(read_payments(spark, tables_dir))


def rule_effectiveness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cases.rule_effectiveness(read_payments(spark, tables_dir))


def laundering_networks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cases.laundering_networks(read_payments(spark, tables_dir))


def post_fraud_dispersal(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cases.post_fraud_dispersal(read_payments(spark, tables_dir))


def wire_payment_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cases.reconcile_wires(read_table(spark, tables_dir, "wire_archive"), read_payments(spark, tables_dir))


def nearest_wire_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored wire messages and the payments they were sent for, also where the
    two times differ by up to an hour."""
    return cases.nearest_wire_payments(read_table(spark, tables_dir, "wire_archive"), read_payments(spark, tables_dir))
