"""Scores of payments that are probably laundering. Payments are made up."""

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.frames import T0, payments
from tests.helpers import data_dir
from txmon.functions import joins
from txmon.functions.positions import mark_first
from txmon.operators import review
from txmon.plans import models
from txmon.sources.tables import read_payments


def scores(tx):
    inputs = review.payment_inputs(review.split_by_time(tx))
    rows = review.laundering_probability(inputs, review.fit_payment_model(inputs)).collect()
    return {r.txn_id: (r.split, r.laundering_probability) for r in rows}


@pytest.mark.parametrize("n", [0, 1, 7, 20, 39, 40, 50])
def test_first_rows_by_time_then_id(spark, n):
    pick = random.Random(n)
    times = [pick.choice([None, None, T0, T0 + dt.timedelta(minutes=1), T0 + dt.timedelta(days=1)]) for _ in range(40)]
    tx = payments(spark, [{"timestamp": t} for t in times])
    got = {r.txn_id for r in mark_first(tx, "timestamp", n, "first").where("first").collect()}
    order = sorted(range(40), key=lambda i: (times[i] is not None, times[i] or T0, i))
    assert got == set(order[:n])


def test_labels_of_later_payments_change_no_score(spark):
    tx = read_payments(spark, data_dir("odd"))
    split = review.split_by_time(tx)
    turned = split.withColumn("is_laundering", F.when(F.col("split") == "test", 1 - F.col("is_laundering")).otherwise(F.col("is_laundering")))
    before = scores(tx)
    assert before == scores(turned.drop("split"))
    assert len(before) == tx.count() and sum(s == "test" for s, _ in before.values()) == len(before) // 5
    assert all(0 <= p <= 1 for _, p in before.values())


@pytest.mark.parametrize("labels", [[0] * 12, [1] * 12, [None] * 12, []])
def test_every_payment_gets_a_score_without_both_labels(spark, labels):
    tx = payments(spark, [{"is_laundering": y, "amount_paid": None} for y in labels])
    assert scores(tx) == {i: ("test" if i >= 10 else "train", 0.0) for i in range(len(labels))}


def test_first_hundredth_holds_much_of_the_laundering(spark, tmp_path):
    models.laundering_payment_scores(spark, data_dir("sf0.1"), str(tmp_path))
    quality = spark.read.parquet(str(tmp_path / "quality")).first()
    assert quality.reviewed == 680 and quality.recall > 0.25


def test_payments_of_a_busy_sender_are_dealt_to_several_tasks(spark):
    """Its entry is found for every payment, and no task gets most of them."""
    rows = [(i, "H" if i % 2 else None if i % 10 == 0 else f"A{i}") for i in range(20_000)]
    left = spark.createDataFrame(rows, "txn_id long, account string")
    right = spark.createDataFrame([("H", 1)] + [(f"A{i}", i) for i in range(2, 24_004, 2)], "account string, value long")
    joined = joins.join_lookup(left, right, "account", "txn_id", task_rows=1_000)
    dealt = joined.withColumn("task", F.spark_partition_id()).collect()
    assert {(r.txn_id, r.account, r.value) for r in dealt} == {(i, a, 1 if a == "H" else a and i) for i, a in rows} and len(dealt) == len(rows)
    assert max(Counter(r.task for r in dealt).values()) < 3_000
