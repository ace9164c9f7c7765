"""Case-work jobs against reference SQL and small made-up ledgers."""

import datetime as dt
import random

import pytest

from tests.frames import T0, payments
from tests.helpers import data_dir, duck, plan_text
from txmon.operators import cases
from txmon.plans import cases as jobs
from txmon.schema import PAYMENT_COLUMNS


def test_networks_match_a_graph_search(spark):
    d = data_dir("sf0.01")
    got = {r.account: r for r in jobs.laundering_networks(spark, d).collect()}
    links = duck(d, "SELECT from_account a, to_account b FROM payments WHERE is_laundering = 1 AND a IS NOT NULL AND b IS NOT NULL")
    near: dict[str, set] = {}
    for a, b in links.itertuples(index=False):
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    seen: set[str] = set()
    for start in near:
        if start in seen:
            continue
        network, todo = {start}, [start]
        while todo:
            for other in near[todo.pop()] - network:
                network.add(other)
                todo.append(other)
        seen |= network
        assert {got[x].network_id for x in network} == {min(network)}
        assert {got[x].network_accounts for x in network} == {len(network)}
        assert sum(got[x].sent_payments for x in network) == got[start].network_payments == links["a"].isin(network).sum()
    assert set(got) == seen


def test_no_payments_give_defined_results(spark):
    empty = spark.read.parquet(f"{data_dir('odd')}/payments.parquet").where("false").select(*PAYMENT_COLUMNS)
    rows = cases.rule_effectiveness(empty).collect()
    assert len(rows) == 4 and all(r.alerted_senders == 0 and r.recall_pct is None for r in rows)
    assert cases.laundering_networks(empty).count() == 0


def test_lookups_follow_new_rows_in_one_session(spark, tmp_path):
    """A new payment format that arrives between two runs changes the codes."""
    from txmon.plans import profiles

    row = [1, dt.datetime(2026, 3, 8, 2, 30), 1, "A", 2, "B", 10.0, "Euro", 10.0, "Euro", "Wire", 0]
    source = spark.read.parquet(f"{data_dir('odd')}/payments.parquet").select(*PAYMENT_COLUMNS).schema
    path = str(tmp_path / "payments.parquet")
    spark.createDataFrame([row], source).write.parquet(path)
    assert [r.payment_format_code for r in profiles.transaction_features(spark, str(tmp_path)).collect()] == [0]
    spark.createDataFrame([[2, *row[1:10], "ACH", 0]], source).write.mode("append").parquet(path)
    codes = {r.txn_id: r.payment_format_code for r in profiles.transaction_features(spark, str(tmp_path)).collect()}
    assert codes == {1: 1, 2: 0}


def test_a_time_with_a_line_feed_behind_it_is_rejected(spark):
    from txmon.functions.time import parse_minute_time

    df = spark.createDataFrame([("2024/01/01 09:30",), ("2024/01/01 09:30\n",)], "t string")
    assert [r.x is None for r in df.select(parse_minute_time("t").alias("x")).collect()] == [False, True]


def test_dispersal_ignores_the_session_zone(spark):
    """Payments around a change to summer time, made up for the test."""
    at = dt.datetime(2026, 3, 8, 1, 50)
    tx = payments(spark, [
        {"to_account": "B", "amount_received": 10.0, "is_laundering": 1, "timestamp": at},
        {"from_account": "B", "to_account": "C", "amount_paid": 9.0, "timestamp": at + dt.timedelta(minutes=40)},
        {"from_account": "B", "to_account": "C", "amount_paid": 9.0, "timestamp": at + dt.timedelta(hours=24, minutes=1)}])
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", name)
            assert [r.onward_payments for r in cases.post_fraud_dispersal(tx).collect()] == [1]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_nearest_pairs_match_a_greedy_search(spark):
    """Messages and payments within a few hours, made up for the test."""
    rnd = random.Random(3)
    at = lambda: dt.datetime(2026, 3, 3, rnd.randint(8, 11), rnd.randint(0, 59))
    sent = [{"from_account": rnd.choice("AB"), "to_account": "C", "amount_paid": rnd.choice([5.0, 6.0]), "timestamp": at()} for _ in range(80)]
    tx = payments(spark, [*sent, {"to_account": None, "amount_paid": 5.0}])
    rows = [(f"WT-{i:03}", rnd.choice("AB"), "C", "US Dollar", rnd.choice([5.0, 6.0]), at()) for i in range(70)] + [("WT-900", "A", "C", "US Dollar", 5.0, None)]
    messages = spark.createDataFrame(rows, "wire_id string, from_account string, to_account string, payment_currency string, amount_paid double, timestamp timestamp_ntz")
    every = []
    for w, a, _, _, amount, t in rows[:-1]:
        for i, r in enumerate(sent):
            gap = abs(r["timestamp"] - t)
            if (a, amount) == (r["from_account"], r["amount_paid"]) and gap <= dt.timedelta(minutes=20):
                every.append((gap, *sorted([(t, 0, w), (r["timestamp"], 1, str(i))]), w, i, int((t - r["timestamp"]).total_seconds() // 60)))
    want, used = set(), set()
    for *_, w, i, minutes in sorted(every):
        if w not in used and i not in used:
            used |= {w, i}
            want.add((w, i, minutes))
    got = cases.nearest_wire_payments(messages, tx, minutes=20).collect()
    assert len(got) == len(want) > 30 and sum(abs(r.minutes_later) for r in got) == sum(abs(m) for *_, m in want)
    assert {r.wire_id for r in got} == {w for w, *_ in want}


def test_wires_far_from_payments_are_sorted_once(spark, monkeypatch):
    """Rows with no partner near enough are not carried into later passes."""
    kept = []

    def stored(df, job):
        rows = df.localCheckpoint()
        kept.append((job, rows.count()))
        return rows

    monkeypatch.setattr(cases, "stored", stored)
    columns = "timestamp timestamp_ntz, from_account string, to_account string, payment_currency string, amount_paid double"
    at = dt.datetime(2026, 3, 2)
    tx = spark.createDataFrame([(i, at + dt.timedelta(hours=5 * i), "A", "B", "Euro", 7.0) for i in range(20)], f"txn_id long, {columns}")
    messages = spark.createDataFrame([("WT-1", at + dt.timedelta(minutes=3), "A", "B", "Euro", 7.0)], f"wire_id string, {columns}")
    assert [tuple(r) for r in cases.nearest_wire_payments(messages, tx).collect()] == [("WT-1", 0, 3)]
    assert [n for job, n in kept if job == "wire_payment_times"] == [21, 0]


def test_busy_receivers_make_no_pairs_of_payments(spark):
    """An account that gets and sends a payment every minute; the rows are made
    up for the test. Each laundering payment has a day of onward ones."""
    rows = [{"to_account": "H", "amount_received": 2.0, "is_laundering": 1} for _ in range(3000)]
    rows += [{"from_account": "H", "to_account": f"R{i % 1500}", "amount_paid": 1.0, "timestamp": T0 + dt.timedelta(minutes=i)} for i in range(3000)]
    found = cases.post_fraud_dispersal(payments(spark, rows))
    assert "Inner" not in plan_text(found)
    got = {r.txn_id: r for r in found.collect()}
    assert len(got) == 3000
    for i in range(3000):
        n = min(1440, 2999 - i)
        assert (got[i].onward_payments, got[i].onward_accounts, got[i].onward_amount) == (n, n, n)
        assert got[i].first_onward == (T0 + dt.timedelta(minutes=i + 1) if n else None)


def test_reconciliation_deals_rows_out_once(spark):
    d = data_dir("sf0.001")
    assert plan_text(jobs.wire_payment_reconciliation(spark, d)).count("Exchange") == 1
