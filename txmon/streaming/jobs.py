"""Structured Streaming jobs.

Each job reads its input as a file stream (new Parquet files in a folder,
consumed in arrival order, ``max_files`` per micro-batch), keeps its progress
and state in a checkpoint, and writes each micro-batch with the exactly-once
pattern of :mod:`txmon.streaming.changelog`. Running a job again with the same
``out_dir`` resumes after the last committed batch.

- Rule and summary streams use Spark's stateful streaming aggregation (state
  per group in the state store, no watermark: late rows are accepted whenever
  they arrive); each batch records the groups it changed, and the current
  result is the latest version of each group.
- The amount-spike stream keeps each account's last payment, which is enough
  for payments that arrive in order. The stored history is read only for
  accounts with late payments.
- The ledger and wire streams reuse the batch parsers per micro-batch; the
  ledger numbers accepted lines after the counts of all committed batches,
  the wire store is the latest accepted message per id across batches.
- The anomaly stream scores each arriving payment once with a saved forest
  and appends to a file sink, which is exactly-once by itself.

The ``stream_*`` functions run a job over a table folder until it is caught
up and return the resulting table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txmon.functions.money import percent, round_half_away
from txmon.functions.joins import broadcast_if_small
from txmon.functions.ordered import null_safe_join
from txmon.functions.positions import with_positions
from txmon.functions.time import ntz_seconds
from txmon.operators import anomaly, features, rules, summaries, windows
from txmon.schema import MONEY, PAYMENT_COLUMNS, WIRE_STORE_COLUMNS
from txmon.sources import ledger, wire_xml
from txmon.sources.tables import conform_payments, is_folder, new_run_dir, read_table, stored, table_path
from txmon.streaming.changelog import (
    batch_path,
    latest_per_key,
    read_batches,
    run_until_caught_up,
    write_batch,
)

SENDER = ["from_account", "from_bank"]
#: What identifies an alert of the report. Mismatch alerts merge an account's
#: banks, so ``bank`` is null for them.
REPORT_KEYS = ["section", "from_account", "bank", "payment_currency", "receiving_currency"]


def file_stream(spark: SparkSession, folder: str, pattern: str = "*.parquet", max_files: int | None = None) -> DataFrame:
    """A stream of the rows of Parquet files named like ``pattern`` arriving
    in ``folder``; the schema is taken from the files already there."""
    schema = spark.read.option("pathGlobFilter", pattern).parquet(folder).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def table_stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A stream of a stored table's rows. A table is one Parquet file or a
    folder of them, whatever their names."""
    path = table_path(tables_dir, name)
    if is_folder(spark, path):
        return file_stream(spark, path, "*")
    return file_stream(spark, tables_dir, os.path.basename(path))


# ---------------------------------------------------------------------------
# Stateful aggregations


def _aggregate_stream(stream: DataFrame, keys: list[str], aggs: list, out_dir: str) -> None:
    changes = os.path.join(out_dir, "changes")

    def handler(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, changes, batch_id)

    grouped = stream.groupBy(*keys).agg(*aggs)
    run_until_caught_up(grouped, os.path.join(out_dir, "checkpoint"), handler, output_mode="update")


def _current_groups(spark: SparkSession, out_dir: str, keys: list[str]) -> DataFrame | None:
    changes = read_batches(spark, os.path.join(out_dir, "changes"))
    return None if changes is None else latest_per_key(changes, keys)


def velocity_stream(payments: DataFrame, out_dir: str) -> None:
    """Keep per sender account and bank: payments, exact amount total and
    first and last payment time."""
    _aggregate_stream(payments, SENDER, [
        F.count(F.lit(1)).alias("total_wires"),
        F.sum(F.col("amount_paid").cast(MONEY)).alias("total_amount"),
        F.min("timestamp").alias("first_wire"),
        F.max("timestamp").alias("last_wire"),
    ], out_dir)


def velocity_result(spark: SparkSession, out_dir: str, more_than: int = 50) -> DataFrame:
    groups = _current_groups(spark, out_dir, SENDER)
    return groups.where(F.col("total_wires") > more_than).select(
        *SENDER, "total_wires", F.col("total_amount").cast("double").alias("total_amount"), "first_wire", "last_wire"
    )


def structuring_stream(payments: DataFrame, out_dir: str, low: float = 9000, high: float = 9999) -> None:
    """Keep per sender account and bank the in-band payments' count, exact
    total, minimum and maximum."""
    kept = payments.where(F.col("amount_paid").between(F.lit(low), F.lit(high)))
    _aggregate_stream(kept, SENDER, [
        F.count(F.lit(1)).alias("wire_count"),
        F.sum(F.col("amount_paid").cast(MONEY)).alias("_total"),
        F.min("amount_paid").alias("min_amount"),
        F.max("amount_paid").alias("max_amount"),
    ], out_dir)


def structuring_result(spark: SparkSession, out_dir: str, min_count: int = 3) -> DataFrame:
    groups = _current_groups(spark, out_dir, SENDER)
    total = F.col("_total").cast("double")
    return groups.where(F.col("wire_count") >= min_count).select(
        *SENDER, "wire_count", total.alias("total_sent"), (total / F.col("wire_count")).alias("avg_amount"),
        "min_amount", "max_amount",
    )


def fraud_by_format_stream(payments: DataFrame, out_dir: str) -> None:
    _aggregate_stream(payments, ["payment_format"], [
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum("is_laundering").alias("confirmed_fraud"),
    ], out_dir)


def fraud_by_format_result(spark: SparkSession, out_dir: str) -> DataFrame:
    groups = _current_groups(spark, out_dir, ["payment_format"])
    return groups.select(
        "payment_format", "total_transactions", "confirmed_fraud",
        round_half_away(percent("confirmed_fraud", "total_transactions"), 2).alias("fraud_rate_pct"),
    )


def portfolio_stream(payments: DataFrame, out_dir: str) -> None:
    """Keep per sender account and bank the partial sums of the overview; the
    distinct counts are then the numbers of distinct keys."""
    _aggregate_stream(payments, SENDER, summaries.sender_sums(), out_dir)


def portfolio_result(spark: SparkSession, out_dir: str) -> DataFrame:
    return summaries.portfolio_of(_current_groups(spark, out_dir, SENDER))


def report_alert_stream(payments: DataFrame, out_dir: str) -> None:
    """Keep the alerts of the report's four sections in one changelog.

    All groups that rules look at share one stateful aggregation. A batch writes
    only the alerts that are new or changed; payments are only ever added, so an
    alert once raised stays."""
    totals = rules.rule_groups(payments).groupBy(*rules.RULE_GROUP).agg(
        F.min("from_bank").alias("from_bank"), F.count(F.lit(1)).alias("payment_count"),
        F.sum(F.col("amount_paid").cast(MONEY)).alias("total"), F.sum("is_laundering").alias("fraud_count"))

    def handler(batch: DataFrame, batch_id: int) -> None:
        alerts = batch.withColumn("section", F.explode(rules.alert_sections(F.col("payment_count"), F.col("fraud_count"))))
        top, fraud = F.col("section") == "top_fraud", F.col("fraud_count")
        write_batch(alerts.select(
            *REPORT_KEYS, "from_bank", "payment_count", F.round("total", 2).cast("double").alias("total_amount"),
            F.when(top, fraud).alias("fraud_count"), F.when(top, round_half_away(percent(fraud, "payment_count"), 2)).alias("fraud_rate_pct"),
        ), os.path.join(out_dir, "changes"), batch_id)

    run_until_caught_up(totals, os.path.join(out_dir, "checkpoint"), handler, output_mode="update")


def report_alert_result(spark: SparkSession, out_dir: str) -> DataFrame:
    alerts = _current_groups(spark, out_dir, REPORT_KEYS)
    return alerts.select(
        "section", "from_account", "from_bank", "payment_currency", "receiving_currency", "payment_count", "total_amount",
        "fraud_count", "fraud_rate_pct")


def frozen_account_stream(payments: DataFrame, out_dir: str) -> None:
    """Report payments by or to accounts that an earlier payment froze: the first
    laundering payment that an account (bank and number) sent.

    The frozen accounts are the state: each batch adds those that it freezes, and
    meets them and all earlier ones. Ids tell what came first, also in a batch."""
    frozen_dir, account = os.path.join(out_dir, "frozen"), ["bank", "account"]

    def handler(batch: DataFrame, batch_id: int) -> None:
        fraud = batch.where("is_laundering = 1").select(F.col("from_bank").alias("bank"), F.col("from_account").alias("account"), "txn_id")
        new = fraud.dropna().groupBy(*account).agg(F.min("txn_id").alias("frozen_by"))
        schema = "bank long, account string, frozen_by long, batch_id int"
        before = read_batches(batch.sparkSession, frozen_dir, schema, before=batch_id)
        if before is not None:
            new = new.join(before, account, "left_anti")
        write_batch(new, frozen_dir, batch_id)
        frozen = broadcast_if_small(read_batches(batch.sparkSession, frozen_dir, schema, before=batch_id + 1).drop("batch_id"))
        rows = batch.select("txn_id", "from_bank", "from_account", "to_bank", "to_account", "amount_paid", "payment_currency")
        for side, name in (("from", "sender_frozen_by"), ("to", "receiver_frozen_by")):
            known = frozen.select(F.col("bank").alias(f"{side}_bank"), F.col("account").alias(f"{side}_account"), F.col("frozen_by").alias(name))
            rows = rows.join(known, [f"{side}_bank", f"{side}_account"], "left")
            rows = rows.withColumn(name, F.when(F.col(name) < F.col("txn_id"), F.col(name)))
        caught = rows.where("sender_frozen_by IS NOT NULL OR receiver_frozen_by IS NOT NULL")
        write_batch(caught.select("txn_id", "sender_frozen_by", "receiver_frozen_by", "amount_paid", "payment_currency"),
                    os.path.join(out_dir, "caught"), batch_id)

    run_until_caught_up(payments, os.path.join(out_dir, "checkpoint"), handler)


def frozen_account_result(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, os.path.join(out_dir, "caught")).drop("batch_id")


def hourly_velocity_stream(
    payments: DataFrame, out_dir: str, minutes: int = 60, more_than: int = 20, delay_hours: int = 24,
) -> None:
    """Find senders with more than ``more_than`` payments within ``minutes``, as
    payments arrive.

    The state holds payments per sender and minute, and only of the last
    ``delay_hours`` before the newest payment seen, so it doesn't grow with the
    stream. Payments that arrive later than that go to the ``late`` table."""
    state_dir, reach = os.path.join(out_dir, "minutes"), delay_hours * 60
    columns = "from_account string, from_bank long, minute long, first timestamp_ntz, n long, batch_id int"

    def handler(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        timed = batch.where("timestamp IS NOT NULL").withColumn("minute", F.floor(ntz_seconds("timestamp") / 60))
        state = read_batches(spark, state_dir, columns, before=batch_id)
        state = spark.createDataFrame([], columns) if state is None else state.where(F.col("batch_id") == batch_id - 1)
        newest = state.agg(F.max("minute")).first()[0]
        oldest = F.lit(None if newest is None else newest - reach).cast("long")
        is_late = F.coalesce(F.col("minute") < oldest, F.lit(False))
        write_batch(timed.where(is_late).select(*PAYMENT_COLUMNS), os.path.join(out_dir, "late"), batch_id)

        new = timed.where(~is_late).groupBy(*SENDER, "minute").agg(F.min("timestamp").alias("first"), F.count("*").alias("n"))
        both = new.withColumn("new", F.col("n")).unionByName(state.drop("batch_id").withColumn("new", F.lit(0).cast("long")))
        merged = both.groupBy(*SENDER, "minute").agg(F.min("first").alias("first"), F.sum("n").alias("n"), F.sum("new").alias("new")).persist()
        newest = merged.agg(F.max("minute")).first()[0] or 0
        write_batch(merged.where(F.col("minute") >= newest - reach - minutes).drop("new"), state_dir, batch_id)
        ahead = Window.partitionBy(*SENDER).orderBy("minute").rangeBetween(0, minutes - 1)
        busy = merged.select(*SENDER, "first", F.sum("n").over(ahead).alias("payments"), F.sum("new").over(ahead).alias("new"))
        busy = busy.where((F.col("payments") > more_than) & (F.col("new") > 0)).drop("new")
        write_batch(busy, os.path.join(out_dir, "changes"), batch_id)
        merged.unpersist()

    run_until_caught_up(payments, os.path.join(out_dir, "checkpoint"), handler)


def hourly_velocity_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """Each alerted sender's busiest stretch, the earliest of equal ones."""
    stretches = read_batches(spark, os.path.join(out_dir, "changes")).groupBy(*SENDER, "first").agg(F.max("payments").alias("payments"))
    best = stretches.groupBy(*SENDER).agg(F.min(F.struct((-F.col("payments")).alias("less"), "first")).alias("b"))
    return best.select(*SENDER, F.col("b.first").alias("busiest_from"), (-F.col("b.less")).alias("payments"))


# ---------------------------------------------------------------------------
# Amount spikes with late rows

_HISTORY = "txn_id long, from_account string, from_bank long, timestamp timestamp_ntz, amount_paid double, is_laundering int"
#: Day number of payments without a time, which come before all others.
NO_DAY = -1_000_000
#: Parts that each account's stored payments are dealt to when late payments are placed among them.
HISTORY_PARTS = 16
#: How many days a late payment's predecessor is first sought back, then how many more, then in all days.
SEARCH_DAYS = (7, 90, None)


def _of_accounts(history: DataFrame, accounts: DataFrame) -> DataFrame:
    """The stored payments of some accounts with the accounts' columns. A hub
    account's payments are dealt to several tasks."""
    dealt = history.withColumn("part", F.pmod("txn_id", F.lit(HISTORY_PARTS)))
    copies = accounts.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(HISTORY_PARTS - 1)))).withColumn("sought", F.lit(True))
    return null_safe_join(dealt, copies, ["from_account", "part"]).where("sought").drop("part", "sought")


def _rows_before(history: DataFrame, late: DataFrame) -> DataFrame:
    """For each account in ``late`` its last stored payment before ``start``.

    ``late`` holds only accounts that have one. Most paid in the days before, so
    older days are read only for the others."""
    low, high = late.agg(F.min("start_day"), F.max("start_day")).first()
    found = None
    for days in SEARCH_DAYS:
        low = NO_DAY if days is None else low - days
        earlier = _of_accounts(history.where(F.col("day").between(low, high)), late).where(F.col("place") < F.col("start"))
        some = stored(earlier.groupBy("from_account").agg(F.max_by("payment", "place").alias("before")), "payments_before")
        found = some if found is None else found.union(some)
        late = null_safe_join(late, some, ["from_account"]).where("before IS NULL").drop("before")
        if late.isEmpty():
            break
        high = low - 1
    return found


def amount_spike_stream(payments: DataFrame, out_dir: str, factor: float = 5, min_previous: float = 1000) -> None:
    """Maintain laundering amount spikes as payments arrive in any time
    order.

    The state is one row per account with its first place in time and its last
    payment, which is all that payments arriving in order need. The stored
    history, partitioned by day, is read only for accounts with late payments:
    from the first late one on, and back to the payment before it."""
    history_dir, state_dir = os.path.join(out_dir, "history"), os.path.join(out_dir, "accounts")

    columns = [c.split()[0] for c in _HISTORY.split(", ")]

    def with_place(history: DataFrame) -> DataFrame:
        return history.select("from_account", "day", "txn_id", F.struct("timestamp", "txn_id").alias("place"), F.struct(*columns).alias("payment"))

    def handler(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Two account tables take turns, so a repeated batch finds the one it started from.
        state, state_before = (os.path.join(state_dir, f"turn={n % 2}") for n in (batch_id, batch_id + 1))
        day = F.coalesce(F.unix_date(F.to_date("timestamp")), F.lit(NO_DAY))
        batch.select(*columns, day.alias("day")).write.mode("overwrite").partitionBy("day").parquet(batch_path(history_dir, batch_id))
        new = with_place(spark.read.schema(f"{_HISTORY}, day int").parquet(batch_path(history_dir, batch_id)))

        accounts = new.groupBy("from_account").agg(
            F.min("place").alias("start"), F.min("day").alias("start_day"), F.max_by("payment", "place").alias("last"), F.max("place").alias("last_place"))
        accounts = accounts.select("*", F.col("start").alias("first_place"), F.lit(None).cast(accounts.schema["last"].dataType).alias("before"),
                                   F.lit(None).cast(accounts.schema["start"].dataType).alias("before_place"))
        if batch_id > 0:
            known = spark.read.schema(accounts.schema).parquet(state_before)
            known = known.select("from_account", "first_place", "last", "last_place", F.col("last").alias("before"), F.col("last_place").alias("before_place"))
            accounts = accounts.unionByName(known, allowMissingColumns=True).groupBy("from_account").agg(
                F.max("start").alias("start"), F.max("start_day").alias("start_day"), F.max_by("last", "last_place").alias("last"),
                F.max("last_place").alias("last_place"), F.min("first_place").alias("first_place"),
                F.max("before").alias("before"), F.max("before_place").alias("before_place"))
        accounts.write.mode("overwrite").parquet(state)
        touched = spark.read.schema(accounts.schema).parquet(state).where("start IS NOT NULL")

        rows = new.select("payment", F.lit(True).alias("placed"))
        in_order = touched.where("before_place < start")
        rows = rows.union(in_order.select("before", F.lit(False)))
        late = touched.where("before_place > start").select("from_account", "start", "start_day", "first_place")
        first_day = late.agg(F.min("start_day")).first()[0]
        if first_day is not None:
            past = with_place(read_batches(spark, history_dir, f"{_HISTORY}, day int, batch_id int", before=batch_id))
            later = _of_accounts(past.where(F.col("day") >= first_day), late).where(F.col("place") > F.col("start"))
            rows = rows.union(later.select("payment", F.lit(True)))
            late = late.where("first_place < start").drop("first_place")
            if not late.isEmpty():
                rows = rows.union(_rows_before(past, late).select("before", F.lit(False)))

        # Only laundering payments can be spikes, now or after a later batch.
        changed = windows.previous_payment(rows.select("payment.*", "placed")).where("placed AND is_laundering = 1")
        cur, prev = F.col("amount_paid"), F.col("previous_amount")
        spike = (cur > F.lit(float(factor)) * prev) & (prev > F.lit(float(min_previous)))
        out = changed.select(
            "txn_id", "from_account", "from_bank", "previous_amount", cur.alias("current_amount"),
            round_half_away(cur - prev, 2).alias("amount_increase"),
            round_half_away(percent(cur, prev), 1).alias("pct_of_previous"), "is_laundering",
            F.coalesce(spike, F.lit(False)).alias("is_spike"),
        )
        write_batch(out, os.path.join(out_dir, "changes"), batch_id)

    run_until_caught_up(payments, os.path.join(out_dir, "checkpoint"), handler)


def amount_spike_result(spark: SparkSession, out_dir: str) -> DataFrame:
    changes = read_batches(spark, os.path.join(out_dir, "changes"))
    latest = latest_per_key(changes, ["txn_id"])
    return latest.where("is_spike").select(
        "txn_id", "from_account", "from_bank", "previous_amount", "current_amount", "amount_increase",
        "pct_of_previous", "is_laundering",
    )


# ---------------------------------------------------------------------------
# Ledger and wire ingest


def ledger_stream(lines: DataFrame, out_dir: str) -> None:
    """Load ledger lines into ``payments`` as they arrive (in ``line_id``
    order); rejected lines go to ``rejections``."""
    payments_dir = os.path.join(out_dir, "payments")
    rejections_dir = os.path.join(out_dir, "rejections")
    counts_dir = os.path.join(out_dir, "accepted_counts")

    def handler(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        counts = read_batches(spark, counts_dir)
        loaded_before = 0
        if counts is not None:
            loaded_before = counts.where(F.col("batch_id") < batch_id).agg(F.sum("accepted")).first()[0] or 0
        classified = ledger.classify_ledger_lines(batch)
        accepted = classified.where(F.col("kind") == "accepted").select("line_id", *PAYMENT_COLUMNS[1:])
        numbered = with_positions(accepted, "line_id", "txn_id", start=loaded_before).select(*PAYMENT_COLUMNS)
        write_batch(numbered, payments_dir, batch_id)
        write_batch(classified.where(F.col("kind") == "rejected").select("line_id", "file_name", "line_no", "reason"),
                    rejections_dir, batch_id)
        written = read_batches(spark, payments_dir).where(F.col("batch_id") == batch_id).count()
        write_batch(spark.createDataFrame([(written,)], "accepted long"), counts_dir, batch_id)

    run_until_caught_up(lines, os.path.join(out_dir, "checkpoint"), handler)


def ledger_result(spark: SparkSession, out_dir: str) -> DataFrame:
    loaded = read_batches(spark, os.path.join(out_dir, "payments"))
    return conform_payments(loaded.drop("batch_id"))


def wire_stream(batches: DataFrame, out_dir: str) -> None:
    """Upsert inbound documents as they arrive: each batch records, per id,
    its last accepted message; quarantines go beside."""
    changes_dir = os.path.join(out_dir, "changes")

    def handler(docs: DataFrame, batch_id: int) -> None:
        parsed = wire_xml.parse_wire_batches(docs)
        accepted = wire_xml.validate_wire_messages(parsed)
        empty = accepted.sparkSession.createDataFrame([], _store_schema())
        latest = wire_xml.upsert_wire_messages(empty, accepted)
        write_batch(latest, changes_dir, batch_id)
        write_batch(wire_xml.wire_message_rejections(parsed), os.path.join(out_dir, "rejected_messages"), batch_id)
        write_batch(wire_xml.wire_batch_errors(docs), os.path.join(out_dir, "rejected_documents"), batch_id)

    run_until_caught_up(batches, os.path.join(out_dir, "checkpoint"), handler)


def _store_schema() -> str:
    return (
        "wire_id string, timestamp timestamp_ntz, from_bank string, from_account string, to_bank string, "
        "to_account string, amount_paid double, payment_currency string, amount_received double, "
        "receiving_currency string, payment_format string, is_laundering int, parsed_at timestamp"
    )


def wire_result(spark: SparkSession, store: DataFrame, out_dir: str) -> DataFrame:
    """The starting store with every batch's accepted messages applied in
    order."""
    base = store.select(*WIRE_STORE_COLUMNS).withColumn("batch_id", F.lit(-1))
    changes = read_batches(spark, os.path.join(out_dir, "changes"))
    both = base if changes is None else base.unionByName(changes.select(*WIRE_STORE_COLUMNS, "batch_id"))
    return latest_per_key(both, ["wire_id"]).select(*WIRE_STORE_COLUMNS)


def anomaly_stream(spark: SparkSession, payments: DataFrame, model_dir: str, out_dir: str) -> None:
    """Score each arriving payment once with the saved forest and append it
    to ``scores`` (a file sink: exactly-once with its checkpoint)."""
    forest = anomaly.IsolationForest.load(spark, model_dir)
    codes = spark.read.parquet(os.path.join(model_dir, "codes"))
    matrix = features.anomaly_feature_matrix(conform_payments(payments), codes)
    scored = anomaly.anomaly_scores(matrix, forest)
    query = (
        scored.writeStream.format("parquet")
        .option("path", os.path.join(out_dir, "scores"))
        .option("checkpointLocation", os.path.join(out_dir, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# ---------------------------------------------------------------------------
# Jobs over a table folder


def _payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conform_payments(table_stream(spark, tables_dir, "payments"))


def stream_velocity_alerts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or new_run_dir(spark, "stream_velocity_alerts")
    velocity_stream(_payments(spark, tables_dir), out_dir)
    return velocity_result(spark, out_dir)


def stream_structuring_alerts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or new_run_dir(spark, "stream_structuring_alerts")
    structuring_stream(_payments(spark, tables_dir), out_dir)
    return structuring_result(spark, out_dir)


def stream_fraud_by_format(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or new_run_dir(spark, "stream_fraud_by_format")
    fraud_by_format_stream(_payments(spark, tables_dir), out_dir)
    return fraud_by_format_result(spark, out_dir)


def stream_portfolio_overview(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or new_run_dir(spark, "stream_portfolio_overview")
    portfolio_stream(_payments(spark, tables_dir), out_dir)
    return portfolio_result(spark, out_dir)


def stream_report_alerts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or new_run_dir(spark, "stream_report_alerts")
    report_alert_stream(_payments(spark, tables_dir), out_dir)
    return report_alert_result(spark, out_dir)


def stream_frozen_account_payments(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or new_run_dir(spark, "stream_frozen_account_payments")
    frozen_account_stream(_payments(spark, tables_dir), out_dir)
    return frozen_account_result(spark, out_dir)


def stream_hourly_velocity(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or new_run_dir(spark, "stream_hourly_velocity")
    hourly_velocity_stream(_payments(spark, tables_dir), out_dir)
    return hourly_velocity_result(spark, out_dir)


def stream_amount_spikes(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or new_run_dir(spark, "stream_amount_spikes")
    amount_spike_stream(_payments(spark, tables_dir), out_dir)
    return amount_spike_result(spark, out_dir)


def stream_ledger_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or new_run_dir(spark, "stream_ledger_ingest")
    ledger_stream(table_stream(spark, tables_dir, "ledger_lines"), out_dir)
    return ledger_result(spark, out_dir)


def stream_wire_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or new_run_dir(spark, "stream_wire_ingest")
    wire_stream(table_stream(spark, tables_dir, "wire_batches"), out_dir)
    return wire_result(spark, read_table(spark, tables_dir, "wire_store"), out_dir)


def stream_anomaly_scoring(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    from txmon.plans.models import fit_and_save_forest

    out_dir = out_dir or new_run_dir(spark, "stream_anomaly_scoring")
    model_dir = fit_and_save_forest(spark, tables_dir, os.path.join(out_dir, "model"))
    anomaly_stream(spark, table_stream(spark, tables_dir, "payments"), model_dir, out_dir)
    return spark.read.parquet(os.path.join(out_dir, "scores"))
