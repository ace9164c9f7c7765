"""Streaming jobs: many micro-batches and restarts give the batch result."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.frames import payments
from tests.helpers import assert_frames_match, data_dir
from txmon.plans import analysis, ingest
from txmon.sources import ledger
from txmon.sources.tables import read_payments, read_table
from txmon.streaming import jobs as S


def _chunks(spark, df, order, n, folder):
    """Write ``df`` as ``n`` files in ``order`` (arrival order = name order)."""
    ranked = df.withColumn("_chunk", F.ntile(n).over(Window.orderBy(order)))
    os.makedirs(folder, exist_ok=True)
    for i in range(1, n + 1):
        part = ranked.where(F.col("_chunk") == i).drop("_chunk")
        part.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"tmp_{i:04d}"))
        written = [f for f in os.listdir(os.path.join(folder, f"tmp_{i:04d}")) if f.endswith(".parquet")][0]
        os.rename(os.path.join(folder, f"tmp_{i:04d}", written), os.path.join(folder, f"part_{i:04d}.parquet"))


def _stage(spark, tmp_path, table, order, n, first=None):
    src = str(tmp_path / f"{table}_all")
    _chunks(spark, read_table(spark, data_dir("odd"), table), order, n, src)
    live = str(tmp_path / f"{table}_live")
    os.makedirs(live)
    names = sorted(f for f in os.listdir(src) if f.startswith("part_"))
    return src, live, names


def _arrive(src, live, names):
    for name in names:
        os.link(os.path.join(src, name), os.path.join(live, name))


def frozen_accounts(tx):
    """Payments by or to frozen accounts, found in one pass over all payments."""
    rows, frozen = [], {}
    for r in tx.orderBy("txn_id").collect():
        sides = [frozen.get((r.from_bank, r.from_account)), frozen.get((r.to_bank, r.to_account))]
        if any(s is not None for s in sides):
            rows.append((r.txn_id, *sides, r.amount_paid, r.payment_currency))
        if r.is_laundering == 1 and r.from_bank is not None and r.from_account is not None:
            frozen.setdefault((r.from_bank, r.from_account), r.txn_id)
    return tx.sparkSession.createDataFrame(rows, "txn_id long, sender_frozen_by long, receiver_frozen_by long, amount_paid double, payment_currency string")


def test_ledger_stream_with_restart(spark, tmp_path):
    src, live, names = _stage(spark, tmp_path, "ledger_lines", "line_id", 5)
    out = str(tmp_path / "out")
    _arrive(src, live, names[:2])
    S.ledger_stream(S.file_stream(spark, live, "part_*.parquet", max_files=1), out)
    _arrive(src, live, names[2:])
    S.ledger_stream(S.file_stream(spark, live, "part_*.parquet", max_files=1), out)
    expected = ledger.ingest_ledger_lines(read_table(spark, data_dir("odd"), "ledger_lines"))
    assert_frames_match(S.ledger_result(spark, out).toPandas(), expected.toPandas())


def test_wire_stream_matches_batch_ingest(spark, tmp_path):
    src, live, names = _stage(spark, tmp_path, "wire_batches", "doc_id", 3)
    out = str(tmp_path / "out")
    _arrive(src, live, names[:1])
    S.wire_stream(S.file_stream(spark, live, "part_*.parquet", max_files=1), out)
    _arrive(src, live, names[1:])
    S.wire_stream(S.file_stream(spark, live, "part_*.parquet", max_files=1), out)
    store = read_table(spark, data_dir("odd"), "wire_store")
    got = S.wire_result(spark, store, out).drop("parsed_at")
    want = ingest.ingest_wire_xml(spark, data_dir("odd"), str(tmp_path / "batch")).drop("parsed_at")
    assert_frames_match(got.toPandas(), want.toPandas())


def test_registered_stream_job_runs_over_table(spark):
    d = data_dir("sf0.001")
    got = S.stream_velocity_alerts(spark, d).toPandas()
    assert_frames_match(got, analysis.velocity_alerts(spark, d).toPandas())


def test_anomaly_stream_scores_each_payment_once(spark, tmp_path):
    from txmon.plans import models

    d = data_dir("sf0.001")
    model_dir = models.fit_and_save_forest(spark, d, str(tmp_path / "model"))
    src = str(tmp_path / "payments_all")
    _chunks(spark, read_table(spark, d, "payments"), "txn_id", 4, src)
    live = str(tmp_path / "payments_live")
    os.makedirs(live)
    names = sorted(f for f in os.listdir(src) if f.startswith("part_"))
    out = str(tmp_path / "out")
    _arrive(src, live, names[:2])
    S.anomaly_stream(spark, S.file_stream(spark, live, "part_*.parquet", max_files=1), model_dir, out)
    _arrive(src, live, names[2:])
    S.anomaly_stream(spark, S.file_stream(spark, live, "part_*.parquet", max_files=1), model_dir, out)
    streamed = spark.read.parquet(str(tmp_path / "out" / "scores"))
    batch = models.score_payments(spark, d, model_dir)
    assert streamed.count() == batch.count() == read_table(spark, d, "payments").count()
    assert_frames_match(streamed.toPandas(), batch.toPandas(), rel=0.0)


def test_busy_hours_with_late_payments(spark, tmp_path):
    """With a long delay the stream finds every busy hour; with a short one it
    sets late payments aside and forgets old minutes."""
    src, live, names = _stage(spark, tmp_path, "payments", "txn_id", 4)
    tx = read_payments(spark, data_dir("odd")).where("timestamp IS NOT NULL")
    times = {}
    for r in tx.collect():
        times.setdefault((r.from_account, r.from_bank), []).append(r.timestamp)
    hour, want = dt.timedelta(minutes=60), {}
    for sender, at in times.items():
        best = max(((sum(t <= x < t + hour for x in at), -t.timestamp()), t) for t in at)
        if best[0][0] > 3:
            want[sender] = (best[1], best[0][0])
    for delay, out in ((24 * 365, str(tmp_path / "all")), (2, str(tmp_path / "short"))):
        for some in (names[:2], names[2:]):
            if not os.path.exists(os.path.join(live, some[0])):
                _arrive(src, live, some)
            stream = S.conform_payments(S.file_stream(spark, live, "part_*.parquet", max_files=1))
            S.hourly_velocity_stream(stream, out, more_than=3, delay_hours=delay)
        late = spark.read.parquet(f"{out}/late/*").count()
        if delay > 24:
            got = {(r.from_account, r.from_bank): (r.busiest_from, r.payments) for r in S.hourly_velocity_result(spark, out).collect()}
            assert got == want and want and late == 0
        else:
            state = spark.read.parquet(f"{out}/minutes/batch_id=3")
            assert late > 0 and state.agg(F.max("minute") - F.min("minute")).first()[0] <= 3 * 60


@pytest.mark.parametrize("job", [
    "stream_amount_spikes",
    "stream_fraud_by_format",
    "stream_anomaly_scoring",
    "stream_frozen_account_payments",
    "stream_hourly_velocity",
    "stream_portfolio_overview",
    "stream_ledger_ingest",
    "stream_report_alerts",
    "stream_structuring_alerts",
    "stream_velocity_alerts",
    "stream_wire_ingest",
])
def test_tables_stored_as_folders(spark, tmp_path, job):
    """A table may be a folder of files with any names, as Spark writes them."""
    for name in ("payments", "ledger_lines", "wire_batches", "wire_store"):
        read_table(spark, data_dir("sf0.001"), name).repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    run = getattr(S, job)
    assert_frames_match(run(spark, str(tmp_path)).toPandas(), run(spark, data_dir("sf0.001")).toPandas(), ignore=("parsed_at",))
