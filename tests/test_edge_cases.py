"""Threshold, tie and null rules on small hand-made inputs."""

from pyspark.sql import functions as F

from tests.frames import payments
from txmon.operators import features, summaries


def test_single_payment_account_has_zero_deviation(spark):
    row = features.account_statistics(payments(spark, [{"amount_paid": 12.5}])).collect()[0]
    assert row.std_amount == 0.0 and row.total_wires == 1


def test_common_format_tie_goes_to_smallest(spark):
    tx = payments(spark, [{"payment_format": f} for f in ("Wire", "Wire", "ACH", "ACH")])
    assert features.account_common_format(tx).collect()[0].common_format == "ACH"


def test_empty_table_summaries(spark):
    tx = payments(spark, []).limit(0)
    overview = summaries.portfolio_overview(tx).collect()[0]
    assert overview.total_transactions == 0 and overview.fraud_rate_pct is None
    assert summaries.load_summary(tx).collect()[0].fraud_rate_pct is None
    assert summaries.dataset_profile(tx).count() == 12


def test_first_rows_in_source_order(spark):
    from tests.helpers import data_dir
    from txmon.functions.positions import first_range, first_rows
    from txmon.sources.tables import read_payments

    tx = read_payments(spark, data_dir("odd"))
    ids = sorted(r.txn_id for r in tx.select("txn_id").collect())
    for n in (5, 200, 5000, len(ids) + 10):
        for rows in (first_rows(tx, "txn_id", n), first_range(tx, "txn_id", n, bucket_bits=10)):
            assert sorted(r.txn_id for r in rows.select("txn_id").collect()) == ids[:n]
