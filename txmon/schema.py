"""Canonical column names and types of the payment tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Exact money type for sums: amounts carry at most six decimals, so the cast is
# lossless and the sums do not depend on the order rows are added in.
MONEY = T.DecimalType(30, 6)

PAYMENT_COLUMNS = [
    "txn_id",
    "timestamp",
    "from_bank",
    "from_account",
    "to_bank",
    "to_account",
    "amount_received",
    "receiving_currency",
    "amount_paid",
    "payment_currency",
    "payment_format",
    "is_laundering",
]

PAYMENT_SCHEMA = T.StructType(
    [
        T.StructField("txn_id", T.LongType(), False),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("from_bank", T.LongType()),
        T.StructField("from_account", T.StringType()),
        T.StructField("to_bank", T.LongType()),
        T.StructField("to_account", T.StringType()),
        T.StructField("amount_received", T.DoubleType()),
        T.StructField("receiving_currency", T.StringType()),
        T.StructField("amount_paid", T.DoubleType()),
        T.StructField("payment_currency", T.StringType()),
        T.StructField("payment_format", T.StringType()),
        T.StructField("is_laundering", T.IntegerType()),
    ]
)

# Header line of a CSV ledger export. Two columns are both named "Account":
# the sender's, then the receiver's, so fields bind by position.
LEDGER_HEADER = (
    "Timestamp,From Bank,Account,To Bank,Account,Amount Received,Receiving Currency,"
    "Amount Paid,Payment Currency,Payment Format,Is Laundering"
)

# Ledger CSV field order (1-based position -> column).
LEDGER_FIELDS = [
    "timestamp",
    "from_bank",
    "from_account",
    "to_bank",
    "to_account",
    "amount_received",
    "receiving_currency",
    "amount_paid",
    "payment_currency",
    "payment_format",
    "is_laundering",
]

# Child elements of a <WireTransfer> message, in document order (paid before
# received), with the column each one maps to.
WIRE_ELEMENTS = [
    ("Timestamp", "timestamp"),
    ("FromBank", "from_bank"),
    ("FromAccount", "from_account"),
    ("ToBank", "to_bank"),
    ("ToAccount", "to_account"),
    ("AmountPaid", "amount_paid"),
    ("PaymentCurrency", "payment_currency"),
    ("AmountReceived", "amount_received"),
    ("ReceivingCurrency", "receiving_currency"),
    ("PaymentFormat", "payment_format"),
    ("IsLaundering", "is_laundering"),
]

WIRE_FIELDS = [column for _, column in WIRE_ELEMENTS]

# Columns of the stored wire-message table, keyed by wire_id.
WIRE_STORE_COLUMNS = [
    "wire_id",
    "timestamp",
    "from_bank",
    "from_account",
    "to_bank",
    "to_account",
    "amount_paid",
    "payment_currency",
    "amount_received",
    "receiving_currency",
    "payment_format",
    "is_laundering",
    "parsed_at",
]

WIRE_TIME_FORMAT = "yyyy/MM/dd HH:mm"
