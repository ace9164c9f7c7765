"""Profiling and summary aggregations over the payments table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txmon.functions.money import exact_total, mean_of, percent, round_half_away, rounded_total


def dataset_profile(tx: DataFrame) -> DataFrame:
    """One row per column, in table order: position, name, the table's row
    count and its column count. An empty table still lists its columns."""
    columns = tx.columns
    listing = F.array(
        *[F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column_name")) for i, c in enumerate(columns)]
    )
    return tx.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.inline(listing),
        F.col("row_count"),
        F.lit(len(columns)).alias("column_count"),
    )


DATASET_PROFILE_SQL = """
SELECT CAST(ordinal_position AS INTEGER) AS position,
       column_name,
       (SELECT COUNT(*) FROM payments) AS row_count,
       CAST((SELECT COUNT(*) FROM information_schema.columns WHERE table_name = 'payments') AS INTEGER)
         AS column_count
FROM information_schema.columns
WHERE table_name = 'payments'
"""


def label_distribution(tx: DataFrame) -> DataFrame:
    """Rows per non-null ``is_laundering`` value (presented most frequent
    first). Re-sent copies count each time."""
    return (
        tx.where(F.col("is_laundering").isNotNull())
        .groupBy("is_laundering")
        .agg(F.count(F.lit(1)).alias("payment_count"))
    )


LABEL_DISTRIBUTION_SQL = """
SELECT is_laundering, COUNT(*) AS payment_count
FROM payments
WHERE is_laundering IS NOT NULL
GROUP BY is_laundering
"""


def load_summary(tx: DataFrame) -> DataFrame:
    """Total, laundering (label 1), legitimate (the rest) and the laundering
    percentage to 2 places; null percentage for an empty table."""
    agg = tx.agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.count_if(F.col("is_laundering") == 1).alias("fraud_transactions"),
    )
    return agg.select(
        "total_transactions",
        "fraud_transactions",
        (F.col("total_transactions") - F.col("fraud_transactions")).alias("legitimate_transactions"),
        round_half_away(percent("fraud_transactions", "total_transactions"), 2).alias("fraud_rate_pct"),
    )


LOAD_SUMMARY_SQL_TEMPLATE = """
SELECT total_transactions, fraud_transactions,
       total_transactions - fraud_transactions AS legitimate_transactions,
       sign(r) * floor(abs(r) * 100.0 + 0.5) / 100.0 AS fraud_rate_pct
FROM (
  SELECT COUNT(*) AS total_transactions,
         COUNT(*) FILTER (WHERE is_laundering = 1) AS fraud_transactions,
         CAST(COUNT(*) FILTER (WHERE is_laundering = 1) AS DOUBLE) * 100.0 / NULLIF(COUNT(*), 0) AS r
  FROM {source}
)
"""


def sender_sums() -> list[Column]:
    """Sums per sender account and bank that make up the overview."""
    return [
        F.count(F.lit(1)).alias("_rows"), F.sum("is_laundering").alias("_fraud"), exact_total("amount_paid").alias("_paid"),
        F.count("amount_paid").alias("_amounts")]


def portfolio_of(senders: DataFrame) -> DataFrame:
    """The overview from the sums of all senders."""
    agg = senders.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("total_transactions"),
        F.sum("_fraud").cast("long").alias("confirmed_fraud"),
        F.round(F.sum("_paid"), 2).cast("double").alias("total_volume"),
        round_half_away(F.sum("_paid").cast("double") / F.sum("_amounts"), 2).alias("avg_transaction"),
        F.count_distinct("from_account").alias("unique_accounts"),
        F.count_distinct("from_bank").alias("unique_banks"),
    )
    return agg.withColumn("fraud_rate_pct", round_half_away(percent("confirmed_fraud", "total_transactions"), 3))


def portfolio_overview(tx: DataFrame) -> DataFrame:
    """One row: payments, confirmed fraud, total and mean paid (2 places,
    currencies unconverted), exact distinct sending accounts and banks, and
    the fraud rate to 3 places. The distinct counts run over one row per sender
    instead of over all payments."""
    return portfolio_of(tx.groupBy("from_account", "from_bank").agg(*sender_sums()))


PORTFOLIO_OVERVIEW_SQL = """
SELECT total_transactions, confirmed_fraud, total_volume,
       sign(m) * floor(abs(m) * 100.0 + 0.5) / 100.0 AS avg_transaction,
       unique_accounts, unique_banks,
       sign(r) * floor(abs(r) * 1000.0 + 0.5) / 1000.0 AS fraud_rate_pct
FROM (
  SELECT COUNT(*) AS total_transactions,
         CAST(SUM(is_laundering) AS BIGINT) AS confirmed_fraud,
         CAST(ROUND(SUM(CAST(amount_paid AS DECIMAL(30,6))), 2) AS DOUBLE) AS total_volume,
         CAST(SUM(CAST(amount_paid AS DECIMAL(30,6))) AS DOUBLE) / COUNT(amount_paid) AS m,
         COUNT(DISTINCT from_account) AS unique_accounts,
         COUNT(DISTINCT from_bank) AS unique_banks,
         CAST(SUM(is_laundering) AS DOUBLE) * 100.0 / NULLIF(COUNT(*), 0) AS r
  FROM payments
)
"""


def approx_portfolio_overview(tx: DataFrame, lg_nominal_entries: int = 12) -> DataFrame:
    """The portfolio overview with sketched distinct counts for very large
    tables. Theta sketches are exact up to ``2**lg_nominal_entries`` distinct
    values and have a relative standard error near
    ``1/sqrt(2**lg_nominal_entries)`` beyond; they merge map-side, so no
    shuffle carries more than one sketch per partition."""
    agg = tx.agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum("is_laundering").alias("confirmed_fraud"),
        rounded_total("amount_paid", 2).alias("total_volume"),
        round_half_away(mean_of("amount_paid"), 2).alias("avg_transaction"),
        F.theta_sketch_estimate(F.theta_sketch_agg("from_account", lg_nominal_entries)).alias("unique_accounts"),
        F.theta_sketch_estimate(F.theta_sketch_agg("from_bank", lg_nominal_entries)).alias("unique_banks"),
    )
    return agg.withColumn(
        "fraud_rate_pct", round_half_away(percent("confirmed_fraud", "total_transactions"), 3)
    ).select(
        "total_transactions",
        "confirmed_fraud",
        "total_volume",
        "avg_transaction",
        F.col("unique_accounts").cast("long"),
        F.col("unique_banks").cast("long"),
        "fraud_rate_pct",
    )


def fraud_rate_by_format(tx: DataFrame, digits: int = 2) -> DataFrame:
    """Per payment format (null its own row): payments, confirmed fraud and
    fraud percentage rounded to ``digits`` (presented by rate descending)."""
    agg = tx.groupBy("payment_format").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum("is_laundering").alias("confirmed_fraud"),
    )
    return agg.withColumn(
        "fraud_rate_pct", round_half_away(percent("confirmed_fraud", "total_transactions"), digits)
    )


FRAUD_RATE_BY_FORMAT_SQL = """
SELECT payment_format, total_transactions, confirmed_fraud,
       sign(r) * floor(abs(r) * 100.0 + 0.5) / 100.0 AS fraud_rate_pct
FROM (
  SELECT payment_format, COUNT(*) AS total_transactions,
         CAST(SUM(is_laundering) AS BIGINT) AS confirmed_fraud,
         CAST(SUM(is_laundering) AS DOUBLE) * 100.0 / COUNT(*) AS r
  FROM payments GROUP BY payment_format
)
"""


CUBE_DIMENSIONS = ["week", "from_bank", "payment_currency", "payment_format"]


def risk_cube(tx: DataFrame) -> DataFrame:
    """Laundering rate for every combination of week, sending bank, currency and
    payment format, with all subtotals; ``grouped_by`` names the dimensions that
    a row's values stand for, so a null value differs from a subtotal.

    The payments are added up once, by all four dimensions; the subtotals come
    from those sums."""
    day = F.to_date("timestamp")
    sums = tx.groupBy(F.date_sub(day, F.weekday(day)).alias("week"), *CUBE_DIMENSIONS[1:]).agg(
        F.count("*").alias("n"), F.sum("is_laundering").alias("bad"), exact_total("amount_paid").alias("paid"))
    named = F.concat_ws(",", *[F.when(F.grouping(d) == 0, F.lit(d)) for d in CUBE_DIMENSIONS])
    cube = sums.cube(*CUBE_DIMENSIONS).agg(
        named.alias("grouped_by"), F.sum("n").alias("total_transactions"), F.sum("bad").alias("confirmed_fraud"),
        F.sum("paid").cast("double").alias("total_amount"))
    rate = round_half_away(percent("confirmed_fraud", "total_transactions"), 2)
    return cube.where("total_transactions > 0").select(
        "grouped_by", *CUBE_DIMENSIONS, "total_transactions", "confirmed_fraud", "total_amount", rate.alias("fraud_rate_pct"))


RISK_CUBE_SQL = """
SELECT concat_ws(',', CASE WHEN GROUPING(week) = 0 THEN 'week' END, CASE WHEN GROUPING(from_bank) = 0 THEN 'from_bank' END,
                 CASE WHEN GROUPING(payment_currency) = 0 THEN 'payment_currency' END,
                 CASE WHEN GROUPING(payment_format) = 0 THEN 'payment_format' END) AS grouped_by,
       week, from_bank, payment_currency, payment_format, COUNT(*) AS total_transactions,
       CAST(SUM(is_laundering) AS BIGINT) AS confirmed_fraud,
       CAST(SUM(CAST(amount_paid AS DECIMAL(30,6))) AS DOUBLE) AS total_amount,
       floor(CAST(SUM(is_laundering) AS DOUBLE) * 100.0 / COUNT(*) * 100.0 + 0.5) / 100.0 AS fraud_rate_pct
FROM (SELECT *, CAST(date_trunc('week', timestamp) AS DATE) AS week FROM payments)
GROUP BY CUBE (week, from_bank, payment_currency, payment_format)
"""
