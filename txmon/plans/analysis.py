"""Jobs over the stored payments table: summaries, rules and windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txmon.operators import rules, summaries, windows
from txmon.sources.tables import head_payments as _head
from txmon.sources.tables import read_payments, write_side_outputs


def dataset_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shape of the stored payments table: one row per column."""
    return summaries.dataset_profile(read_payments(spark, tables_dir))


def head_payments(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` payments in source order."""
    return _head(read_payments(spark, tables_dir), n)


def explore_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per label value; the table's shape and a five-row preview are
    written beside as reports."""
    outputs = explore_report(spark, tables_dir)
    write_side_outputs(spark, "explore_transactions", {"shape": outputs["shape"], "preview": outputs["preview"]})
    return outputs["labels"]


def explore_report(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """All three outputs of the exploration step."""
    tx = read_payments(spark, tables_dir)
    return {
        "shape": summaries.dataset_profile(tx),
        "preview": _head(tx, 5),
        "labels": summaries.label_distribution(tx).orderBy("payment_count", ascending=False),
    }


def portfolio_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.portfolio_overview(read_payments(spark, tables_dir))


def approx_portfolio_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.approx_portfolio_overview(read_payments(spark, tables_dir))


def fraud_rate_by_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.fraud_rate_by_format(read_payments(spark, tables_dir))


def structuring_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rules.structuring_alerts(read_payments(spark, tables_dir))


def velocity_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rules.velocity_alerts(read_payments(spark, tables_dir))


def currency_mismatch_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rules.currency_mismatch_alerts(read_payments(spark, tables_dir))


def currency_mismatch_by_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rules.currency_mismatch_by_account(read_payments(spark, tables_dir))


def top_fraud_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rules.top_fraud_accounts(read_payments(spark, tables_dir))


def detect_fraud_rules(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every rule alert, tagged by rule; the fraud rate per payment format is
    written beside as a report."""
    tx = read_payments(spark, tables_dir)
    write_side_outputs(spark, "detect_fraud_rules", {"fraud_rate_by_format": summaries.fraud_rate_by_format(tx)},
                       out_dir)
    return rules.detect_fraud_rules(tx)


def rank_fraud_by_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    return windows.rank_fraud_by_amount(read_payments(spark, tables_dir))


def amount_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return windows.amount_spikes(read_payments(spark, tables_dir))


def amount_spikes_any_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    return windows.amount_spikes(read_payments(spark, tables_dir), fraud_only=False)


def fraud_running_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    return windows.fraud_running_total(read_payments(spark, tables_dir))


def next_fraud_wire(spark: SparkSession, tables_dir: str) -> DataFrame:
    return windows.next_fraud_wire(read_payments(spark, tables_dir))


def account_risk_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return windows.account_risk_rank(read_payments(spark, tables_dir))


def window_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return windows.window_analysis(read_payments(spark, tables_dir))
