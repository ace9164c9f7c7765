"""CSV ledger exports: parse raw lines into typed payments.

Input is one row per text line (``line_id``, ``file_name``, ``line_no``,
``line``), either the stored ``ledger_lines`` table or files read with
:func:`read_ledger_files`. Parsing runs as column expressions, so every line
is checked and typed inside the JVM without a Python round trip.

A line is classified as:

- ``blank``: empty once a trailing ``\\r`` and a leading byte-order mark are
  removed;
- ``header``: equal to the export header;
- ``accepted``: 11 comma-separated fields (double quotes protect commas and
  are removed), a valid ``yyyy/MM/dd HH:mm`` time or nothing in field 1,
  integers or nothing in fields 2, 4 and 11, decimal numbers or nothing in
  fields 6 and 8;
- ``rejected``: anything else, with the first failed check as its reason.

Fields bind by position: the header names two columns ``Account``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txmon.functions.positions import with_positions
from txmon.functions.time import parse_minute_time
from txmon.schema import LEDGER_FIELDS, LEDGER_HEADER, PAYMENT_COLUMNS

# A comma splits fields only when an even number of double quotes follows it.
# Nothing is tried twice, so a line may hold any number of quotes.
_FIELD_SPLIT = ',(?=(?:[^"]*+"[^"]*+")*+[^"]*+$)'
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"

_INTEGER_FIELDS = {"from_bank": "bigint", "to_bank": "bigint", "is_laundering": "int"}
_DECIMAL_FIELDS = ["amount_received", "amount_paid"]


def _unquote(f: Column) -> Column:
    """A split field with surrounding double quotes removed (doubled quotes
    inside become one); empty text as null."""
    inner = F.regexp_replace(F.substring(f, F.lit(2), F.length(f) - 2), '""', '"')
    value = F.when(f.rlike(r'^".*"$'), inner).otherwise(f)
    return F.nullif(value, F.lit(""))


def classify_ledger_lines(lines: DataFrame) -> DataFrame:
    """Adds ``kind`` (blank, header, accepted, rejected), ``reason`` (for
    rejected lines) and the 11 typed payment fields (for accepted lines).

    Each stage is a separate projection, so every field is split, unquoted
    and converted once and the checks only read the converted columns."""
    text = F.regexp_replace(F.regexp_replace(F.col("line"), "^\ufeff", ""), "\r$", "")
    staged = lines.withColumn("_text", text).withColumn(
        "_fields", F.transform(F.split(F.col("_text"), _FIELD_SPLIT, -1), _unquote)
    )
    staged = staged.select(
        *lines.columns, "_text", F.size("_fields").alias("_n"),
        *[F.get(F.col("_fields"), i).alias(f"_raw_{name}") for i, name in enumerate(LEDGER_FIELDS)],
    )
    staged = staged.select(
        "*",
        parse_minute_time("_raw_timestamp").alias("_ts"),
        *[F.col(f"_raw_{n}").try_cast(k).alias(f"_int_{n}") for n, k in _INTEGER_FIELDS.items()],
        *[F.col(f"_raw_{n}").rlike(INTEGER_PATTERN).alias(f"_intok_{n}") for n in _INTEGER_FIELDS],
        *[F.col(f"_raw_{n}").rlike(DECIMAL_PATTERN).alias(f"_decok_{n}") for n in _DECIMAL_FIELDS],
    )

    checks: list[tuple[Column, Column]] = [
        (F.col("_n") != 11, F.concat(F.lit("field count "), F.col("_n").cast("string"))),
        (F.col("_raw_timestamp").isNotNull() & F.col("_ts").isNull(), F.lit("time")),
    ]
    for name in _INTEGER_FIELDS:
        raw = F.col(f"_raw_{name}")
        bad = raw.isNotNull() & (~F.col(f"_intok_{name}") | F.col(f"_int_{name}").isNull())
        checks.append((bad, F.lit(f"integer {name}")))
    for name in _DECIMAL_FIELDS:
        checks.append((F.col(f"_raw_{name}").isNotNull() & ~F.col(f"_decok_{name}"), F.lit(f"number {name}")))

    reason = F.lit(None).cast("string")
    for bad, why in reversed(checks):
        reason = F.when(bad, why).otherwise(reason)
    kind = (
        F.when(F.col("_text") == "", F.lit("blank"))
        .when(F.col("_text") == LEDGER_HEADER, F.lit("header"))
        .when(F.col("_reason").isNull(), F.lit("accepted"))
        .otherwise(F.lit("rejected"))
    )
    staged = staged.withColumn("_reason", reason).withColumn("kind", kind)
    typed = {
        "timestamp": F.col("_ts"),
        "from_bank": F.col("_int_from_bank"),
        "from_account": F.col("_raw_from_account"),
        "to_bank": F.col("_int_to_bank"),
        "to_account": F.col("_raw_to_account"),
        "amount_received": F.col("_raw_amount_received").try_cast("double"),
        "receiving_currency": F.col("_raw_receiving_currency"),
        "amount_paid": F.col("_raw_amount_paid").try_cast("double"),
        "payment_currency": F.col("_raw_payment_currency"),
        "payment_format": F.col("_raw_payment_format"),
        "is_laundering": F.col("_int_is_laundering"),
    }
    accepted = F.col("kind") == "accepted"
    # The verdict leaves as one generated row per line: a filter on ``kind``
    # then stays above the parse instead of being rewritten into a copy of
    # it, so each line is parsed once whatever is selected downstream.
    verdict = F.struct(
        F.col("kind").alias("kind"),
        F.when(F.col("kind") == "rejected", F.col("_reason")).alias("reason"),
        *[F.when(accepted, typed[n]).alias(n) for n in LEDGER_FIELDS],
    )
    return staged.select(*lines.columns, F.inline(F.array(verdict)))


def ingest_ledger_lines(lines: DataFrame, first_txn_id: int = 0) -> DataFrame:
    """The payments loaded from ledger lines: one row per accepted line
    (repeated lines included), ``txn_id`` its position among accepted lines
    in ``line_id`` order, starting at ``first_txn_id``."""
    return loaded_payments(classify_ledger_lines(lines), first_txn_id)


def loaded_payments(classified: DataFrame, first_txn_id: int = 0) -> DataFrame:
    """The accepted rows of :func:`classify_ledger_lines` as numbered
    payments."""
    flagged = classified.withColumn("_accepted", F.col("kind") == "accepted")
    numbered = with_positions(flagged.select("line_id", "_accepted", *LEDGER_FIELDS), "line_id", "txn_id",
                              first_txn_id, where="_accepted")
    return numbered.where(F.col("_accepted")).select(*PAYMENT_COLUMNS)


def rejected_lines(classified: DataFrame) -> DataFrame:
    """The rejected rows of :func:`classify_ledger_lines`."""
    return classified.where(F.col("kind") == "rejected").select("line_id", "file_name", "line_no", "reason")


def ledger_line_rejections(lines: DataFrame) -> DataFrame:
    """Quarantine: lines that are neither blank nor a header and fail a
    check, with their file, line number and reason."""
    return rejected_lines(classify_ledger_lines(lines))


def read_ledger_files(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV export files as raw lines: ``line_id`` ascending in file path
    and line order, ``file_name``, 1-based ``line_no`` within the file and the
    line text. Nothing is inferred; parse with :func:`ingest_ledger_lines`."""
    from txmon.functions.ordered import bucketed_row_number

    raw = spark.read.option("lineSep", "\n").text(path)
    lines = raw.select(
        F.monotonically_increasing_id().alias("_read"),
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("value").alias("line"),
    )
    # A block is read by one task, in order; blocks are ordered by file and place.
    per_file = bucketed_row_number(
        lines, keys=["file_name"], bucket=F.col("_block"), bucket_order=F.col("_bucket").asc(),
        order=[F.col("_read").asc()], out="line_no")
    numbered = bucketed_row_number(
        per_file, keys=[], bucket=F.struct("file_name", "_block"), bucket_order=F.col("_bucket").asc(),
        order=[F.col("_read").asc()], out="line_id")
    return numbered.select((F.col("line_id") - 1).alias("line_id"), "file_name", "line_no", "line")


def read_transactions_csv(spark: SparkSession, path: str) -> DataFrame:
    """Scan headed CSV exports into typed payments, binding the 11 fields by
    position; bad lines are skipped (see :func:`ledger_line_rejections`)."""
    return ingest_ledger_lines(read_ledger_files(spark, path))


# Reference SQL: the same line rules written for DuckDB, as a check of the
# column-expression parser above (different split technique, same rules).
LEDGER_CLASSIFIED_SQL = r"""
WITH t AS (
  SELECT line_id, file_name, line_no,
         regexp_replace(regexp_replace(line, '^' || chr(65279), ''), chr(13) || '$', '') AS text
  FROM ledger_lines
), f AS (
  SELECT *, list_transform(
           regexp_extract_all(',' || text, ',("(?:[^"]|"")*"|[^,]*)', 1),
           lambda x: NULLIF(CASE WHEN regexp_full_match(x, '".*"') THEN replace(x[2:-2], '""', '"') ELSE x END, '')
         ) AS v
  FROM t
), c AS (
  SELECT *, len(v) AS n,
         v[1] AS f1, v[2] AS f2, v[3] AS f3, v[4] AS f4, v[5] AS f5, v[6] AS f6,
         v[7] AS f7, v[8] AS f8, v[9] AS f9, v[10] AS f10, v[11] AS f11
  FROM f
), k AS (
  SELECT *,
    CASE
      WHEN text = '' THEN 'blank'
      WHEN text = 'Timestamp,From Bank,Account,To Bank,Account,Amount Received,Receiving Currency,Amount Paid,Payment Currency,Payment Format,Is Laundering' THEN 'header'
      WHEN n <> 11 THEN 'rejected'
      WHEN f1 IS NOT NULL AND NOT (regexp_full_match(f1, '[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}')
                                   AND try_strptime(f1, '%Y/%m/%d %H:%M') IS NOT NULL) THEN 'rejected'
      WHEN f2 IS NOT NULL AND NOT (regexp_full_match(f2, '[+-]?[0-9]+') AND TRY_CAST(f2 AS BIGINT) IS NOT NULL) THEN 'rejected'
      WHEN f4 IS NOT NULL AND NOT (regexp_full_match(f4, '[+-]?[0-9]+') AND TRY_CAST(f4 AS BIGINT) IS NOT NULL) THEN 'rejected'
      WHEN f11 IS NOT NULL AND NOT (regexp_full_match(f11, '[+-]?[0-9]+') AND TRY_CAST(f11 AS INTEGER) IS NOT NULL) THEN 'rejected'
      WHEN f6 IS NOT NULL AND NOT regexp_full_match(f6, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN 'rejected'
      WHEN f8 IS NOT NULL AND NOT regexp_full_match(f8, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN 'rejected'
      ELSE 'accepted'
    END AS kind
  FROM c
)
SELECT * FROM k
"""

INGEST_LEDGER_CSV_SQL = f"""
SELECT ROW_NUMBER() OVER (ORDER BY line_id) - 1 AS txn_id,
       CAST(try_strptime(f1, '%Y/%m/%d %H:%M') AS TIMESTAMP) AS timestamp,
       TRY_CAST(f2 AS BIGINT) AS from_bank, f3 AS from_account, TRY_CAST(f4 AS BIGINT) AS to_bank,
       f5 AS to_account, TRY_CAST(f6 AS DOUBLE) AS amount_received, f7 AS receiving_currency,
       TRY_CAST(f8 AS DOUBLE) AS amount_paid, f9 AS payment_currency, f10 AS payment_format,
       TRY_CAST(f11 AS INTEGER) AS is_laundering
FROM ({LEDGER_CLASSIFIED_SQL})
WHERE kind = 'accepted'
"""

LEDGER_LINE_REJECTED_IDS_SQL = f"""
SELECT line_id, file_name, line_no FROM ({LEDGER_CLASSIFIED_SQL}) WHERE kind = 'rejected'
"""
