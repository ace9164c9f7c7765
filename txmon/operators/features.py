"""Feature engineering: category codes, per-payment features, account
profiles and the numeric inputs of the two models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txmon.functions.joins import broadcast_if_small
from txmon.functions.money import exact_sum, mean_of
from txmon.sources.tables import stored

CATEGORY_COLUMNS = ("payment_currency", "receiving_currency", "payment_format")

# Inputs of the isolation forest, in order.
ANOMALY_FEATURES = [
    "log_amount",
    "amount_paid",
    "amount_received",
    "amount_difference",
    "currency_mismatch",
    "payment_currency_code",
    "receiving_currency_code",
    "payment_format_code",
    "from_bank",
    "to_bank",
]

# Inputs of the account risk model, in order; the label is is_fraud.
RISK_FEATURES = [
    "total_wires",
    "total_amount",
    "avg_amount",
    "max_amount",
    "min_amount",
    "std_amount",
    "unique_banks",
    "unique_currencies",
    "mismatch_rate",
    "format_code",
]


def category_codes(tx: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS) -> DataFrame:
    """Per column, its distinct non-null values sorted by code point and
    numbered from 0. Each column is coded on its own, so one currency can get
    different codes in the two currency columns.

    The distinct step aggregates map-side, so only one row per value and
    partition is shuffled; the numbering window runs over the small
    dictionary."""
    pairs = tx.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns]))
    )
    values = pairs.where(F.col("value").isNotNull()).distinct()
    order = Window.partitionBy("column_name").orderBy("value")
    return values.withColumn("code", (F.row_number().over(order) - 1).cast("int"))


CATEGORY_CODES_SQL = """
SELECT column_name, value, CAST(ROW_NUMBER() OVER (PARTITION BY column_name ORDER BY value) - 1 AS INTEGER) AS code
FROM (
  SELECT DISTINCT 'payment_currency' AS column_name, payment_currency AS value FROM payments
    WHERE payment_currency IS NOT NULL
  UNION
  SELECT DISTINCT 'receiving_currency', receiving_currency FROM payments WHERE receiving_currency IS NOT NULL
  UNION
  SELECT DISTINCT 'payment_format', payment_format FROM payments WHERE payment_format IS NOT NULL
)
"""


def label_encode(df: DataFrame, codes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Adds ``<column>_code`` for each column from a ``category_codes``
    dictionary; null values get a null code."""
    out = df
    codes = broadcast_if_small(codes)
    for c in columns:
        d = codes.where(F.col("column_name") == c).select(F.col("value").alias(f"_v_{c}"),
                                                          F.col("code").alias(f"{c}_code"))
        out = out.join(d, out[c] == d[f"_v_{c}"], "left").drop(f"_v_{c}")
    return out


def currency_mismatch_flag() -> F.Column:
    """1 unless both currencies are present and equal (a null currency counts
    as a mismatch)."""
    pc, rc = F.col("payment_currency"), F.col("receiving_currency")
    return F.when(pc.isNotNull() & rc.isNotNull() & (pc == rc), F.lit(0)).otherwise(F.lit(1))


def transaction_features(tx: DataFrame, codes: DataFrame | None = None) -> DataFrame:
    """Adds per payment: currency mismatch flag, absolute amount difference
    (unconverted), natural log of 1 plus the amount paid, and the three
    category codes; the input columns are kept."""
    codes = category_codes(tx) if codes is None else codes
    base = tx.select(
        "*",
        currency_mismatch_flag().alias("currency_mismatch"),
        F.abs(F.col("amount_paid") - F.col("amount_received")).alias("amount_difference"),
        F.log(F.lit(1.0) + F.col("amount_paid")).alias("log_amount"),
    )
    return label_encode(base, codes, CATEGORY_COLUMNS)


TRANSACTION_FEATURES_SQL = f"""
WITH codes AS ({CATEGORY_CODES_SQL})
SELECT p.txn_id,
       CASE WHEN p.payment_currency IS NOT NULL AND p.receiving_currency IS NOT NULL
                 AND p.payment_currency = p.receiving_currency THEN 0 ELSE 1 END AS currency_mismatch,
       abs(p.amount_paid - p.amount_received) AS amount_difference,
       ln(1.0 + p.amount_paid) AS log_amount,
       pc.code AS payment_currency_code, rc.code AS receiving_currency_code, pf.code AS payment_format_code
FROM payments p
LEFT JOIN codes pc ON pc.column_name = 'payment_currency' AND pc.value = p.payment_currency
LEFT JOIN codes rc ON rc.column_name = 'receiving_currency' AND rc.value = p.receiving_currency
LEFT JOIN codes pf ON pf.column_name = 'payment_format' AND pf.value = p.payment_format
"""


def transaction_feature_columns(tx: DataFrame) -> DataFrame:
    """:func:`transaction_features` with its published columns only."""
    return transaction_features(tx).select(
        "txn_id",
        "currency_mismatch",
        "amount_difference",
        "log_amount",
        "payment_currency_code",
        "receiving_currency_code",
        "payment_format_code",
    )


def feature_matrix(df: DataFrame, columns: Sequence[str], out: str = "features") -> DataFrame:
    """Packs ``columns`` in order into an ``array<double>``, nulls as 0."""
    return df.withColumn(out, F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in columns]))


def anomaly_feature_matrix(tx: DataFrame, codes: DataFrame | None = None) -> DataFrame:
    """``txn_id`` and the ten ordered isolation-forest inputs per payment;
    category codes come from ``codes`` (a saved dictionary) or from ``tx``."""
    return feature_matrix(transaction_features(tx, codes), ANOMALY_FEATURES).select("txn_id", "features")


ANOMALY_FEATURE_MATRIX_SQL = f"""
SELECT f.txn_id,
       [coalesce(f.log_amount, 0), coalesce(p.amount_paid, 0), coalesce(p.amount_received, 0),
        coalesce(f.amount_difference, 0), coalesce(f.currency_mismatch, 0),
        coalesce(f.payment_currency_code, 0), coalesce(f.receiving_currency_code, 0),
        coalesce(f.payment_format_code, 0), coalesce(p.from_bank, 0), coalesce(p.to_bank, 0)]::DOUBLE[]
         AS features
FROM ({TRANSACTION_FEATURES_SQL}) f JOIN payments p ON p.txn_id = f.txn_id
"""


def _senders(tx: DataFrame) -> DataFrame:
    return tx.where(F.col("from_account").isNotNull())


def _statistics_columns() -> list[F.Column]:
    paid = F.col("amount_paid")
    return [
        F.count(paid).alias("total_wires"),
        F.coalesce(exact_sum(paid), F.lit(0.0)).alias("total_amount"),
        mean_of(paid).alias("avg_amount"),
        F.max(paid).alias("max_amount"),
        F.min(paid).alias("min_amount"),
        F.coalesce(F.stddev_samp(paid), F.lit(0.0)).alias("std_amount"),
        F.size(F.collect_set("to_bank")).cast("long").alias("unique_banks"),
        F.size(F.collect_set("payment_currency")).cast("long").alias("unique_currencies"),
        F.coalesce(F.sum("is_laundering"), F.lit(0)).cast("long").alias("fraud_count"),
        F.coalesce(exact_sum("amount_received"), F.lit(0.0)).alias("total_received"),
    ]


def account_statistics(tx: DataFrame) -> DataFrame:
    """Per sending account (its banks merged): count, sum, mean, max, min and
    sample deviation of the non-null amounts paid, distinct receiving banks
    and payment currencies, fraud count and the total received on its
    outgoing payments. One shuffle: the distinct counts are small sets
    merged map-side."""
    return _senders(tx).groupBy("from_account").agg(*_statistics_columns())


ACCOUNT_STATISTICS_SQL = """
SELECT from_account,
       COUNT(amount_paid) AS total_wires,
       coalesce(CAST(SUM(CAST(amount_paid AS DECIMAL(30,6))) AS DOUBLE), 0) AS total_amount,
       CAST(SUM(CAST(amount_paid AS DECIMAL(30,6))) AS DOUBLE) / COUNT(amount_paid) AS avg_amount,
       MAX(amount_paid) AS max_amount, MIN(amount_paid) AS min_amount,
       coalesce(STDDEV_SAMP(amount_paid), 0) AS std_amount,
       COUNT(DISTINCT to_bank) AS unique_banks,
       COUNT(DISTINCT payment_currency) AS unique_currencies,
       CAST(coalesce(SUM(is_laundering), 0) AS BIGINT) AS fraud_count,
       coalesce(CAST(SUM(CAST(amount_received AS DECIMAL(30,6))) AS DOUBLE), 0) AS total_received
FROM payments
WHERE from_account IS NOT NULL
GROUP BY from_account
"""


def _mismatch_rate_column() -> F.Column:
    return (F.sum(currency_mismatch_flag()) / F.count(F.lit(1))).alias("mismatch_rate")


def account_mismatch_rate(tx: DataFrame) -> DataFrame:
    """Share of each sending account's payments whose currencies differ."""
    return _senders(tx).groupBy("from_account").agg(_mismatch_rate_column())


ACCOUNT_MISMATCH_RATE_SQL = """
SELECT from_account,
       CAST(SUM(CASE WHEN payment_currency IS NOT NULL AND receiving_currency IS NOT NULL
                      AND payment_currency = receiving_currency THEN 0 ELSE 1 END) AS DOUBLE) / COUNT(*)
         AS mismatch_rate
FROM payments
WHERE from_account IS NOT NULL
GROUP BY from_account
"""


def _common_format_column() -> F.Column:
    return F.mode("payment_format", deterministic=True).alias("common_format")


def account_common_format(tx: DataFrame) -> DataFrame:
    """Most frequent non-null payment format per sending account; a tie goes
    to the smallest text (Wire twice and ACH twice give ACH)."""
    return _senders(tx).groupBy("from_account").agg(_common_format_column())


ACCOUNT_COMMON_FORMAT_SQL = """
WITH counted AS (
  SELECT from_account, payment_format, COUNT(*) AS n
  FROM payments WHERE from_account IS NOT NULL AND payment_format IS NOT NULL
  GROUP BY from_account, payment_format
), ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY from_account ORDER BY n DESC, payment_format) AS rn FROM counted
)
SELECT a.from_account, r.payment_format AS common_format
FROM (SELECT DISTINCT from_account FROM payments WHERE from_account IS NOT NULL) a
LEFT JOIN ranked r ON r.from_account = a.from_account AND r.rn = 1
"""

PROFILE_COLUMNS = [
    "from_account",
    "total_wires",
    "total_amount",
    "avg_amount",
    "max_amount",
    "min_amount",
    "std_amount",
    "unique_banks",
    "unique_currencies",
    "fraud_count",
    "total_received",
    "mismatch_rate",
    "common_format",
    "is_fraud",
    "format_code",
]


def account_profiles(tx: DataFrame) -> DataFrame:
    """Behaviour profile per sending account: the statistics, mismatch rate
    and usual format, fused into one aggregation (the three share the key),
    plus ``is_fraud`` and ``format_code``, the position of the usual format
    among all profiles' distinct usual formats."""
    stats = _senders(tx).groupBy("from_account").agg(
        *_statistics_columns(), _mismatch_rate_column(), _common_format_column()
    )
    # The result and the format codes both read the aggregate; compute it once.
    stats = stored(stats.withColumn("is_fraud", (F.col("fraud_count") > 0).cast("int")), "account_statistics")
    formats = stats.where(F.col("common_format").isNotNull()).select("common_format").distinct()
    format_codes = formats.select(
        F.col("common_format").alias("_format"),
        (F.row_number().over(Window.orderBy("common_format")) - 1).cast("int").alias("format_code"),
    )
    format_codes = broadcast_if_small(format_codes)
    joined = stats.join(format_codes, stats["common_format"] == format_codes["_format"], "left").drop("_format")
    return joined.select(*PROFILE_COLUMNS)


ACCOUNT_PROFILES_SQL = f"""
WITH s AS ({ACCOUNT_STATISTICS_SQL}),
     m AS ({ACCOUNT_MISMATCH_RATE_SQL}),
     c AS ({ACCOUNT_COMMON_FORMAT_SQL}),
     f AS (SELECT common_format, CAST(ROW_NUMBER() OVER (ORDER BY common_format) - 1 AS INTEGER) AS format_code
           FROM (SELECT DISTINCT common_format FROM c WHERE common_format IS NOT NULL))
SELECT s.*, m.mismatch_rate, c.common_format,
       CAST(CASE WHEN s.fraud_count > 0 THEN 1 ELSE 0 END AS INTEGER) AS is_fraud, f.format_code
FROM s JOIN m USING (from_account) JOIN c USING (from_account)
LEFT JOIN f ON f.common_format = c.common_format
"""


def profile_counts(profiles: DataFrame) -> DataFrame:
    """Number of profiled accounts and of fraud accounts among them."""
    return profiles.agg(
        F.count(F.lit(1)).alias("accounts"), F.coalesce(F.sum("is_fraud"), F.lit(0)).cast("long").alias("fraud_accounts")
    )


def risk_feature_matrix(profiles: DataFrame) -> DataFrame:
    """``from_account``, the ten ordered risk-model inputs and the label."""
    return feature_matrix(profiles, RISK_FEATURES).select("from_account", "features", "is_fraud")


RISK_FEATURE_MATRIX_SQL = f"""
SELECT from_account,
       [coalesce(total_wires, 0), coalesce(total_amount, 0), coalesce(avg_amount, 0), coalesce(max_amount, 0),
        coalesce(min_amount, 0), coalesce(std_amount, 0), coalesce(unique_banks, 0),
        coalesce(unique_currencies, 0), coalesce(mismatch_rate, 0), coalesce(format_code, 0)]::DOUBLE[]
         AS features,
       is_fraud
FROM ({ACCOUNT_PROFILES_SQL})
"""
