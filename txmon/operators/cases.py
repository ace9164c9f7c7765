"""Case work on alerts: evidence, effectiveness of the rules, networks, onward
payments, re-sent copies, and the match between wire messages and payments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txmon.functions.components import connected_components
from txmon.functions.joins import deal_out
from txmon.functions.money import percent, round_half_away
from txmon.functions.ordered import bucketed_row_number, null_safe_join
from txmon.functions.time import ntz_seconds
from txmon.operators import rules
from txmon.schema import PAYMENT_COLUMNS
from txmon.sources.tables import stored

SENDER = rules.SENDER
CURRENCIES = ["payment_currency", "receiving_currency"]


def resent_payments(tx: DataFrame) -> DataFrame:
    """All payments with ``original_txn_id`` and ``copy_no``: payments that agree
    in everything but ``txn_id`` (nulls agree) are copies, the lowest id is the
    original, and its copy number is 0."""
    same = Window.partitionBy(*[c for c in PAYMENT_COLUMNS if c != "txn_id"])
    return tx.select(*PAYMENT_COLUMNS).withColumns({
        "original_txn_id": F.min("txn_id").over(same),
        "copy_no": (F.row_number().over(same.orderBy("txn_id")) - 1).cast("long"),
    })


REMOVED_PAYMENTS_SQL = """
SELECT txn_id, original_txn_id, copy_no
FROM (
  SELECT txn_id, MIN(txn_id) OVER same AS original_txn_id, ROW_NUMBER() OVER (same ORDER BY txn_id) - 1 AS copy_no
  FROM payments
  WINDOW same AS (PARTITION BY timestamp, from_bank, from_account, to_bank, to_account, amount_received,
    receiving_currency, amount_paid, payment_currency, payment_format, is_laundering)
)
WHERE copy_no > 0
"""


def alert_evidence(tx: DataFrame) -> DataFrame:
    """The payments that each structuring, velocity and currency-mismatch alert
    counts, numbered in time order. An alert's payments are numbered by minute,
    so one busy sender is spread over many tasks."""
    alerts = {
        "structuring": (rules.in_structuring_band(tx), rules.structuring_alerts(tx), SENDER, "wire_count"),
        "velocity": (tx, rules.velocity_alerts(tx), SENDER, "total_wires"),
        "currency_mismatch": (rules.mismatched(tx), rules.currency_mismatch_alerts(tx), [*SENDER, *CURRENCIES], "mismatch_count"),
    }
    out = None
    for rule, (rows, found, keys, count) in alerts.items():
        found = found.select(*keys, F.col(count).cast("long").alias("alert_payments"))
        evidence = null_safe_join(rows, found, keys).where(F.col("alert_payments").isNotNull())
        numbered = bucketed_row_number(
            evidence, keys=keys, bucket=F.col("timestamp"), bucket_order=F.col("_bucket").asc_nulls_first(),
            order=[F.col("txn_id").asc()], out="evidence_no")
        part = numbered.select(
            F.lit(rule).alias("rule"), "txn_id", "from_account", "from_bank", "alert_payments", "evidence_no",
            "timestamp", "to_bank", "to_account", "amount_paid", *CURRENCIES)
        out = part if out is None else out.unionByName(part)
    return out


_EVIDENCE_PART = """
SELECT '{rule}' AS rule, txn_id, from_account, from_bank, COUNT(*) OVER (PARTITION BY {keys}) AS alert_payments,
       ROW_NUMBER() OVER (PARTITION BY {keys} ORDER BY timestamp NULLS FIRST, txn_id) AS evidence_no,
       timestamp, to_bank, to_account, amount_paid, payment_currency, receiving_currency
FROM payments WHERE {where} QUALIFY alert_payments >= {least}
"""
ALERT_EVIDENCE_SQL = " UNION ALL ".join(
    f"SELECT * FROM ({_EVIDENCE_PART.format(rule=rule, keys=keys, where=where, least=least)})"
    for rule, keys, where, least in (
        ("structuring", "from_account, from_bank", "amount_paid BETWEEN 9000 AND 9999", 3),
        ("velocity", "from_account, from_bank", "true", 51),
        ("currency_mismatch", "from_account, from_bank, payment_currency, receiving_currency",
         "payment_currency <> receiving_currency", 6)))


def rule_effectiveness(tx: DataFrame) -> DataFrame:
    """One row per rule and one for any of them: alerted senders, how many of
    them launder, their laundering payments, precision and recall in percent."""
    names = ["structuring", "velocity", "currency_mismatch"]
    found = [rules.structuring_alerts(tx), rules.velocity_alerts(tx), rules.currency_mismatch_alerts(tx)]
    flags = None
    for name, alerts in zip(names, found, strict=True):
        part = alerts.select(*SENDER, *[F.lit(n == name).alias(n) for n in names])
        flags = part if flags is None else flags.unionByName(part)
    senders = tx.groupBy(*SENDER).agg(F.coalesce(F.sum("is_laundering"), F.lit(0)).cast("long").alias("fraud"))
    flags = flags.groupBy(*SENDER).agg(*[F.max(n).alias(n) for n in names]).withColumn("any", F.lit(True))
    judged = null_safe_join(senders, flags, SENDER)
    launders = F.col("fraud") > 0
    every = [*names, "any"]
    # Four rows at most come from each task's partial sums.
    counted = judged.select("fraud", F.explode(F.array(*[
        F.struct(F.lit(n).alias("rule"), F.coalesce(n, F.lit(False)).alias("alerted")) for n in every])).alias("r")).groupBy("r.rule").agg(
            F.count_if("r.alerted").alias("alerted_senders"),
            F.count_if(F.col("r.alerted") & launders).alias("fraud_senders"),
            F.coalesce(F.sum(F.when(F.col("r.alerted"), F.col("fraud"))), F.lit(0)).alias("fraud_payments"),
            F.count_if(launders).alias("_all"))
    all_rules = tx.sparkSession.createDataFrame([(n,) for n in every], "rule string")
    counts = ["alerted_senders", "fraud_senders", "fraud_payments", "_all"]
    full = all_rules.join(counted, "rule", "left").fillna(0, counts)
    share = lambda part, whole: F.coalesce(round_half_away(percent(part, whole), 1), F.lit(0.0))
    known = F.col("_all") > 0
    return full.select(
        "rule", *counts[:3],
        F.when(known, F.when(F.col("alerted_senders") > 0, share("fraud_senders", "alerted_senders")).otherwise(0.0)).alias("precision_pct"),
        F.when(known, share("fraud_senders", "_all")).alias("recall_pct"))


def laundering_networks(tx: DataFrame) -> DataFrame:
    """Accounts joined by laundering payments, directly or through others, with
    the size of their network and what each account sent and received."""
    links = tx.where((F.col("is_laundering") == 1) & F.col("from_account").isNotNull() & F.col("to_account").isNotNull())
    pairs = links.groupBy("from_account", "to_account").agg(F.count("*").alias("n"))
    members = connected_components(pairs, "from_account", "to_account")
    sides = pairs.select(F.explode(F.array(
        F.struct(F.col("from_account").alias("account"), F.col("n").alias("sent"), F.lit(0).cast("long").alias("received")),
        F.struct(F.col("to_account").alias("account"), F.lit(0).cast("long").alias("sent"), F.col("n").alias("received")))).alias("s"))
    accounts = sides.groupBy("s.account").agg(F.sum("s.sent").alias("sent_payments"), F.sum("s.received").alias("received_payments"))
    accounts = accounts.join(members.select(F.col("node").alias("account"), F.col("component").alias("network_id")), "account")
    networks = accounts.groupBy("network_id").agg(
        F.count("*").alias("network_accounts"), F.sum("sent_payments").alias("network_payments"))
    return accounts.join(networks, "network_id").select(
        "account", "network_id", "network_accounts", "network_payments", "sent_payments", "received_payments")


def post_fraud_dispersal(tx: DataFrame, hours: int = 24) -> DataFrame:
    """For each laundering payment, what its receiver sent on to other accounts
    in the same currency within ``hours``.

    An onward payment counts from ``hours`` before its own time until then. Each
    is added where that period begins and taken off where it ends, so running
    sums in time order answer all laundering payments of an account, and no pairs
    are made. Rows are divided by account, currency and stretch of ``hours``."""
    span, place = hours * 3600, ["_account", "_currency", "_stretch"]
    received = tx.where("is_laundering = 1").select(
        "txn_id", "to_account", "amount_received", "receiving_currency", ntz_seconds("timestamp").alias("_at"))
    asked = received.select(
        F.col("to_account").alias("_account"), F.col("receiving_currency").alias("_currency"), F.floor(F.col("_at") / span).alias("_stretch"),
        "_at", "txn_id").dropna()
    sent = tx.where((F.col("to_account") != F.col("from_account")) & F.col("timestamp").isNotNull()).select(
        F.col("from_account").alias("_account"), F.col("payment_currency").alias("_currency"), F.col("to_account").alias("_next"), "timestamp", "amount_paid")
    own, n_rows = F.floor(ntz_seconds("timestamp") / span), 2 * tx.count()
    sent = deal_out(sent.withColumn("_stretch", F.explode(F.array(own - 1, own))), place, n_rows)
    onward = sent.join(asked.select(*place).distinct(), place, "left_semi").withColumns({
        "_then": ntz_seconds("timestamp"), "_paid": F.coalesce(F.col("amount_paid").cast("decimal(30,6)"), F.lit(0)).cast("decimal(30,6)")})

    # A receiver who is paid again counts only from the last time on, or it would count twice.
    again = F.lag("_then").over(Window.partitionBy(*place, "_next").orderBy("_then"))
    start, whole = F.col("_then") - span, lambda n: F.lit(n).cast("long")
    step = lambda at, n, paid, accounts, until: F.struct(
        at.alias("_at"), whole(n).alias("_n"), paid.cast("decimal(30,6)").alias("_paid"), whole(accounts).alias("_accounts"),
        until.cast("timestamp_ntz").alias("_until"))
    steps = onward.withColumn("_again", F.greatest(start, again)).select(*place, F.inline(F.array(
        step(start, 1, F.col("_paid"), 0, F.lit(None)), step(F.col("_again"), 0, F.lit(0), 1, F.lit(None)),
        step(F.col("_then"), -1, -F.col("_paid"), -1, F.col("timestamp")))))
    rows = deal_out(steps.unionByName(asked, allowMissingColumns=True), place, n_rows).withColumn("_asks", F.col("txn_id").isNotNull())
    so_far = Window.partitionBy(*place).orderBy("_at", "_asks").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    from_end = Window.partitionBy(*place).orderBy(F.desc("_at"), F.desc("_asks"), F.desc("_until")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = rows.withColumns({
        "onward_payments": F.sum("_n").over(so_far), "onward_accounts": F.sum("_accounts").over(so_far),
        "onward_amount": F.sum("_paid").over(so_far).cast("double"), "_first": F.last("_until", ignorenulls=True).over(from_end),
    }).where("_asks").select(
        "txn_id", "onward_payments", "onward_accounts", "onward_amount", F.when(F.col("onward_payments") > 0, F.col("_first")).alias("first_onward"))
    out = received.join(sums, "txn_id", "left").fillna(0, ["onward_payments", "onward_accounts", "onward_amount"])
    share = F.when(F.col("amount_received") != 0, F.lit(100.0) * F.col("onward_amount") / F.col("amount_received"))
    return out.select(
        "txn_id", "to_account", "amount_received", "receiving_currency", "onward_payments", "onward_accounts",
        "onward_amount", "first_onward", share.alias("dispersed_pct"))


POST_FRAUD_DISPERSAL_SQL = """
SELECT f.txn_id, f.to_account, f.amount_received, f.receiving_currency, COUNT(o.txn_id) AS onward_payments,
       COUNT(DISTINCT o.to_account) AS onward_accounts,
       coalesce(CAST(SUM(CAST(o.amount_paid AS DECIMAL(30,6))) AS DOUBLE), 0) AS onward_amount,
       MIN(o.timestamp) AS first_onward,
       CASE WHEN f.amount_received <> 0 THEN
         100.0 * coalesce(CAST(SUM(CAST(o.amount_paid AS DECIMAL(30,6))) AS DOUBLE), 0) / f.amount_received END AS dispersed_pct
FROM payments f LEFT JOIN payments o
  ON o.from_account = f.to_account AND o.to_account <> f.to_account AND o.payment_currency = f.receiving_currency
 AND o.timestamp > f.timestamp AND o.timestamp <= f.timestamp + INTERVAL 24 HOUR
WHERE f.is_laundering = 1
GROUP BY f.txn_id, f.to_account, f.amount_received, f.receiving_currency
"""


def reconcile_wires(messages: DataFrame, tx: DataFrame) -> DataFrame:
    """Pair stored wire messages with payments of the same accounts and minute,
    first where the amounts paid agree, then among the rest, each in id order.

    One row per pair, per message left over, and per left-over payment of a
    format that sends messages. Both tables are dealt out by accounts and minute
    once, and both rounds of pairing take place there."""
    compared = ["amount_paid", "payment_currency", "amount_received", "receiving_currency", "payment_format"]
    keys = ["from_account", "to_account", "_minute"]

    def side(df: DataFrame, number: str, name: str) -> DataFrame:
        row = F.struct(F.col(number), *compared)
        return df.select("from_account", "to_account", F.floor(ntz_seconds("timestamp") / 60).alias("_minute"), row.alias(name))

    def paired(rows: DataFrame, on: list[str], can_pair: Column) -> DataFrame:
        """Joins the k-th message and the k-th payment of each group into one row."""
        kind = F.when(~can_pair | (F.col("_message").isNotNull() & F.col("_payment").isNotNull()), F.when(F.col("_message").isNull(), 1).otherwise(2)).otherwise(0)
        group = Window.partitionBy(*on, "_kind", F.col("_message").isNull()).orderBy("_message.wire_id", "_payment.txn_id")
        turns = rows.withColumn("_kind", kind).withColumn("_turn", F.row_number().over(group))
        return turns.groupBy(*on, "_kind", "_turn").agg(F.max("_message").alias("_message"), F.max("_payment").alias("_payment"))

    wires, payments = side(messages, "wire_id", "_message"), side(tx, "txn_id", "_payment")
    both = wires.dropna(subset=keys).unionByName(payments.dropna(subset=keys), allowMissingColumns=True)
    both = deal_out(both, keys, messages.count() + tx.count())
    amount = F.coalesce("_message.amount_paid", "_payment.amount_paid")
    exact = paired(both.withColumn("_amount", amount), [*keys, "_amount"], F.col("_amount").isNotNull())
    near = paired(exact, keys, F.lit(True)).select("_message", "_payment")
    unplaced = lambda df: df.where(" OR ".join(f"{k} IS NULL" for k in keys)).drop(*keys)
    rows = near.unionByName(unplaced(wires).unionByName(unplaced(payments), allowMissingColumns=True))

    names = [F.when(~F.col(f"_message.{c}").eqNullSafe(F.col(f"_payment.{c}")), F.lit(c)) for c in compared]
    no_message, no_payment = F.col("_message").isNull(), F.col("_payment").isNull()
    differences = F.when(~no_message & ~no_payment, F.concat_ws(",", *names))
    status = F.when(no_message, "payment_only").when(no_payment, "message_only").when(differences == "", "matched").otherwise("different")
    return rows.where(~no_message | F.col("_payment.payment_format").isin("ACH", "Wire")).select(
        status.alias("status"), "_message.wire_id", "_payment.txn_id", F.col("_message.amount_paid").alias("message_amount"),
        F.col("_payment.amount_paid").alias("payment_amount"), differences.alias("differences"))


def nearest_wire_payments(messages: DataFrame, tx: DataFrame, minutes: int = 60) -> DataFrame:
    """Pair wire messages with payments of the same accounts, amount and currency
    that are at most ``minutes`` apart, the nearest first: ``wire_id``, ``txn_id``
    and by how many minutes the message is later. No row is in two pairs.

    Both sides are sorted together, so each row sees its neighbours of the other
    side without a join. Two rows that are each other's nearest become a pair and
    leave; the rest is sorted again until no pair is left. Rows with nobody near
    enough leave at once, as others only leave too. Of equally near pairs the
    earlier one counts, then the one with the lower ids."""
    keys = ["from_account", "to_account", "payment_currency", "amount_paid"]

    def side(df: DataFrame, number: str, later: int) -> DataFrame:
        return df.select(*keys, ntz_seconds("timestamp").alias("at"), F.lit(later).alias("side"), F.col(number).cast("string").alias("id")).dropna()

    left, found = stored(side(messages, "wire_id", 0).union(side(tx, "txn_id", 1)), "wire_payment_times"), []
    in_order = Window.partitionBy(*keys).orderBy("at", "side", "id")
    own = F.struct("at", "side", "id")
    while True:
        others = lambda s: F.when(F.col("side") == s, own)
        before = [F.last(others(s), ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, -1)).alias(f"before{s}") for s in (0, 1)]
        after = [F.first(others(s), ignorenulls=True).over(in_order.rowsBetween(1, Window.unboundedFollowing)).alias(f"after{s}") for s in (0, 1)]
        rows = left.select(*keys, own.alias("own"), *before, *after)
        last = F.when(F.col("own.side") == 0, F.col("before1")).otherwise(F.col("before0"))
        following = F.when(F.col("own.side") == 0, F.col("after1")).otherwise(F.col("after0"))
        pair = lambda a, b: F.when(b["at"] - a["at"] <= minutes * 60, F.struct((b["at"] - a["at"]).alias("gap"), a.alias("a"), b.alias("b")))
        nearest = rows.select(*keys, "own", F.array_min(F.array_compact(F.array(pair(last, F.col("own")), pair(F.col("own"), following)))).alias("pair"))
        nearest = stored(nearest.where("pair IS NOT NULL"), "wire_payment_neighbours")
        mutual = nearest.groupBy(*keys, "pair").agg(F.count("*").alias("n")).where("n = 2")
        pairs = stored(mutual.select(*keys, "pair"), "wire_payment_pairs")
        if pairs.isEmpty():
            break
        found.append(pairs)
        used = pairs.select(*keys, F.explode(F.array("pair.a", "pair.b")).alias("p")).select(*keys, "p.*")
        left = stored(nearest.select(*keys, "own.*").join(used, [*keys, "at", "side", "id"], "left_anti"), "wire_payment_times")
    out = left.sparkSession.createDataFrame([], "wire_id string, txn_id long, minutes_later long")
    for pairs in found:
        first = F.col("pair.a.side") == 0
        out = out.union(pairs.select(
            F.when(first, F.col("pair.a.id")).otherwise(F.col("pair.b.id")), F.when(first, F.col("pair.b.id")).otherwise(F.col("pair.a.id")).cast("long"),
            F.when(first, -F.col("pair.gap")).otherwise(F.col("pair.gap")) / 60))
    return out.withColumn("minutes_later", F.col("minutes_later").cast("long"))


_COMPARED = ("amount_paid", "payment_currency", "amount_received", "receiving_currency", "payment_format")
WIRE_RECONCILIATION_SQL = f"""
WITH w AS (SELECT *, date_trunc('minute', timestamp) AS m FROM wire_archive),
     p AS (SELECT *, date_trunc('minute', timestamp) AS m FROM payments),
     w1 AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY from_account, to_account, m, amount_paid ORDER BY wire_id) AS k FROM w),
     p1 AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY from_account, to_account, m, amount_paid ORDER BY txn_id) AS k FROM p),
     r1 AS (SELECT wire_id, txn_id FROM w1 JOIN p1 USING (from_account, to_account, m, amount_paid, k)),
     w2 AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY from_account, to_account, m ORDER BY wire_id) AS k
            FROM w ANTI JOIN r1 USING (wire_id)),
     p2 AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY from_account, to_account, m ORDER BY txn_id) AS k
            FROM p ANTI JOIN r1 USING (txn_id)),
     r2 AS (SELECT wire_id, txn_id FROM w2 JOIN p2 USING (from_account, to_account, m, k)),
     r AS (SELECT * FROM r1 UNION ALL SELECT * FROM r2),
     b AS (SELECT wire_id, txn_id, w.amount_paid AS message_amount, p.amount_paid AS payment_amount,
             concat_ws(',', {", ".join(f"CASE WHEN w.{c} IS DISTINCT FROM p.{c} THEN '{c}' END" for c in _COMPARED)}) AS differences
           FROM r JOIN w USING (wire_id) JOIN p USING (txn_id))
SELECT CASE WHEN differences = '' THEN 'matched' ELSE 'different' END AS status, * FROM b
UNION ALL SELECT 'message_only', wire_id, NULL, amount_paid, NULL, NULL FROM w ANTI JOIN r USING (wire_id)
UNION ALL SELECT 'payment_only', NULL, txn_id, NULL, amount_paid, NULL FROM p ANTI JOIN r USING (txn_id)
  WHERE payment_format IN ('ACH', 'Wire')
"""
