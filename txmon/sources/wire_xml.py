"""XML wire-message batches: parse, validate, upsert and export.

A batch document looks like::

    <WireTransferBatch bank=".." date="yyyy-MM-dd" total_messages="N">
      <WireTransfer id="WT-000001">
        <Timestamp>2024/01/01 09:30</Timestamp> ... 11 children ...
      </WireTransfer>
    </WireTransferBatch>

Input documents are rows (``doc_id``, ``file_name``, ``received_at``,
``xml``): the stored ``wire_batches`` table, or files read with
:func:`read_wire_files`. One document is one row, so documents parse in
parallel and each is bounded by its file size.

- Well-formedness is checked per document with expat in a vectorised UDF; a
  document that is not well-formed is rejected whole, including the messages
  before the fault.
- Fields are extracted with Spark's ``from_xml``: each child is read as an
  ``array<string>`` so a missing element (null), an empty one (``''``) and a
  repeated one (the first counts) are told apart, with white space and case
  kept exactly.
- Validation is column expressions; accepted and rejected messages are two
  filters of one classified frame.
- The upsert keeps, per ``wire_id``, the last accepted message by arrival
  order (``doc_id``, then position), else the stored row. It is an
  aggregation (``max_by``), so a frequently revised id never lands whole in
  one task.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txmon.functions.workers import pickle_package_by_value
from txmon.functions.positions import with_positions
from txmon.functions.time import parse_minute_time
from txmon.schema import WIRE_ELEMENTS, WIRE_STORE_COLUMNS

pickle_package_by_value()

ROOT_TAG = "WireTransferBatch"
ROW_TAG = "WireTransfer"

_MESSAGE_SCHEMA = (
    "struct<_id:string," + ",".join(f"{element}:array<string>" for element, _ in WIRE_ELEMENTS) + ">"
)
_DOCUMENT_SCHEMA = (
    f"struct<_bank:string,_date:string,_total_messages:string,{ROW_TAG}:array<{_MESSAGE_SCHEMA}>,"
    "_corrupt_record:string>"
)
# Read text exactly as written: keep surrounding white space, and never turn a
# value into null (the marker below cannot occur in a document).
_XML_OPTIONS = {
    "ignoreSurroundingSpaces": "false",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    "nullValue": "\u0000",
}

NUMBER_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


@F.pandas_udf(T.StructType([T.StructField("error", T.StringType()), T.StructField("root", T.StringType())]))
def xml_check(docs: pd.Series) -> pd.DataFrame:
    """The parser's message for a document that isn't well-formed (for example
    ``mismatched tag: line 46, column 16``), and the name of the root element."""
    from xml.parsers import expat

    def check(doc: str | None) -> tuple[str | None, str | None]:
        if doc is None:
            return "empty document", None
        names: list[str] = []

        def first(name: str, _: dict) -> None:
            names.append(name)
            parser.StartElementHandler = None

        parser = expat.ParserCreate()
        parser.StartElementHandler = first
        try:
            parser.Parse(doc, True)
        except expat.ExpatError as err:
            return str(err), None
        return None, names[0]

    return pd.DataFrame([check(d) for d in docs], columns=["error", "root"], dtype=object)


def _trimmed(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def check_documents(batches: DataFrame) -> DataFrame:
    """Adds ``error``: null for a well-formed document, else the fault, and
    ``root``, the root element's name. The other functions accept checked
    documents and then do not check again."""
    if {"error", "root"} <= set(batches.columns):
        return batches
    return batches.select("*", xml_check(F.col("xml")).alias("_checked")).select(*batches.columns, "_checked.*")


_documents = check_documents


def wire_batch_errors(batches: DataFrame) -> DataFrame:
    """Documents that are not well-formed XML: ``doc_id``, ``file_name``,
    ``received_at`` and the parser's description of the fault."""
    return _documents(batches).where(F.col("error").isNotNull()).select("doc_id", "file_name", "received_at", "error")


def parse_wire_batches(batches: DataFrame) -> DataFrame:
    """One row per ``WireTransfer`` child of a well-formed batch: ``doc_id``,
    1-based ``position``, the ``id`` attribute as ``wire_id``, the root's
    attributes and the text of the first child of each of the 11 names (null
    if missing, '' if empty)."""
    ok = _documents(batches).where(F.col("error").isNull() & (F.col("root") == ROOT_TAG))
    root = ok.select("doc_id", F.from_xml("xml", _DOCUMENT_SCHEMA, _XML_OPTIONS).alias("_d"))
    messages = root.select(
        "doc_id",
        F.col("_d._bank").alias("batch_bank"),
        F.col("_d._date").alias("batch_date"),
        F.col("_d._total_messages").alias("stated_total"),
        F.posexplode(F.col(f"_d.{ROW_TAG}")).alias("_pos", "_m"),
    )
    return messages.select(
        "doc_id",
        (F.col("_pos") + 1).cast("int").alias("position"),
        F.col("_m._id").alias("wire_id"),
        "batch_bank",
        "batch_date",
        "stated_total",
        *[F.get(F.col(f"_m.{element}"), 0).alias(column) for element, column in WIRE_ELEMENTS],
    )


def _finite(text: Column) -> Column:
    """Whether a text is a decimal number that a double can hold."""
    return text.rlike(NUMBER_PATTERN) & (F.abs(text.try_cast("double")) < F.lit(float("inf")))


def _classified(parsed: DataFrame) -> DataFrame:
    """Adds ``reason`` (null when accepted) and typed values."""
    paid, received, label = (_trimmed(F.col(c)) for c in ("amount_paid", "amount_received", "is_laundering"))
    staged = parsed.select(
        "*",
        paid.alias("_paid"),
        received.alias("_received"),
        label.alias("_label"),
        parse_minute_time("timestamp").alias("_ts"),
    )
    checks: list[tuple[Column, Column]] = [(F.col("wire_id").isNull(), F.lit("missing id attribute"))]
    for element, column in WIRE_ELEMENTS:
        checks.append((F.col(column).isNull(), F.lit(f"missing {element} element")))
    checks += [
        (~_finite(F.col("_paid")), F.lit("AmountPaid is not a number")),
        (~_finite(F.col("_received")), F.lit("AmountReceived is not a number")),
        (~F.col("_label").rlike(INTEGER_PATTERN) | F.col("_label").try_cast("int").isNull(),
         F.lit("IsLaundering is not an integer")),
        ((F.col("timestamp") != "") & F.col("_ts").isNull(), F.lit("Timestamp is not a yyyy/MM/dd HH:mm time")),
    ]
    reason = F.lit(None).cast("string")
    for bad, why in reversed(checks):
        reason = F.when(bad, why).otherwise(reason)
    # One generated row per message keeps filters on ``reason`` above the
    # checks, so they are evaluated once per message.
    verdict = F.struct(reason.alias("reason"))
    return staged.select("*", F.inline(F.array(verdict)))


def validate_wire_messages(parsed: DataFrame) -> DataFrame:
    """Accepted messages with typed values, repeated ids included: amounts as
    doubles (surrounding white space ignored), the label as an int, empty
    texts and an empty timestamp as null, banks kept as written."""
    ok = _classified(parsed).where(F.col("reason").isNull())

    def text(c: str) -> Column:
        return F.nullif(F.col(c), F.lit("")).alias(c)

    return ok.select(
        "doc_id",
        "position",
        "wire_id",
        F.col("_ts").alias("timestamp"),
        text("from_bank"),
        text("from_account"),
        text("to_bank"),
        text("to_account"),
        F.col("_paid").cast("double").alias("amount_paid"),
        text("payment_currency"),
        F.col("_received").cast("double").alias("amount_received"),
        text("receiving_currency"),
        text("payment_format"),
        F.col("_label").cast("int").alias("is_laundering"),
    )


def wire_message_rejections(parsed: DataFrame) -> DataFrame:
    """Messages of well-formed documents that fail validation, with the first
    failed check as ``reason``."""
    return _classified(parsed).where(F.col("reason").isNotNull()).select("doc_id", "position", "wire_id", "reason")


def wire_ingest_summary(batches: DataFrame) -> DataFrame:
    """One row: accepted messages, fraud among them, rejected messages of
    well-formed documents and documents that are not well-formed, all
    counted before deduplication."""
    batches = check_documents(batches)
    classified = _classified(parse_wire_batches(batches)).select(
        F.col("reason").isNull().alias("_accepted"),
        (F.col("reason").isNull() & (F.col("_label").try_cast("int") == 1)).alias("_fraud"),
        F.lit(False).alias("_bad_doc"),
    )
    bad = wire_batch_errors(batches).select(
        F.lit(False).alias("_accepted"), F.lit(False).alias("_fraud"), F.lit(True).alias("_bad_doc")
    )
    # Messages of well-formed documents are either accepted or rejected;
    # the extra rows stand for the documents rejected whole.
    events = classified.withColumn("_message", F.lit(True)).unionByName(bad.withColumn("_message", F.lit(False)))
    return events.agg(
        F.count_if("_accepted").alias("messages_parsed"),
        F.count_if("_fraud").alias("fraud_found"),
        F.count_if(F.col("_message") & ~F.col("_accepted")).alias("parse_errors"),
        F.count_if("_bad_doc").alias("bad_documents"),
    )


def upsert_wire_messages(store: DataFrame, accepted: DataFrame, parsed_at: Column | None = None) -> DataFrame:
    """Insert or replace by ``wire_id``: the last accepted message of an id
    (by ``doc_id``, then position) replaces the stored row; ids with no new
    message keep their stored row. New and replaced rows get ``parsed_at``
    (the current time by default)."""
    parsed_at = F.current_timestamp() if parsed_at is None else parsed_at
    stored = store.select(
        *WIRE_STORE_COLUMNS,
        F.lit(0).alias("_source"),
        F.lit(None).cast("bigint").alias("_doc"),
        F.lit(None).cast("int").alias("_pos"),
    )
    incoming = accepted.select(
        "wire_id",
        *WIRE_FIELDS_IN_STORE_ORDER,
        parsed_at.cast("timestamp").alias("parsed_at"),
        F.lit(1).alias("_source"),
        F.col("doc_id").alias("_doc"),
        F.col("position").alias("_pos"),
    )
    both = stored.unionByName(incoming)
    payload = F.struct(*[F.col(c) for c in WIRE_STORE_COLUMNS if c != "wire_id"])
    latest = both.groupBy("wire_id").agg(F.max_by(payload, F.struct("_source", "_doc", "_pos")).alias("_row"))
    return latest.select("wire_id", *[F.col(f"_row.{c}").alias(c) for c in WIRE_STORE_COLUMNS if c != "wire_id"])


WIRE_FIELDS_IN_STORE_ORDER = [c for c in WIRE_STORE_COLUMNS if c not in ("wire_id", "parsed_at")]


def wire_message_history(store: DataFrame, accepted: DataFrame, batches: DataFrame) -> DataFrame:
    """Every version of each stored or accepted message: when it held, and which
    fields differ from the version before. A message that repeats the state
    before it is no version of its own."""
    fields = [c for c in WIRE_STORE_COLUMNS if c not in ("wire_id", "parsed_at")]
    state = F.struct(*fields)
    held = store.select("wire_id", F.lit(None).cast("long").alias("doc_id"), F.lit(0).alias("position"), F.col("parsed_at").alias("valid_from"), state.alias("now"))
    arrived = batches.select("doc_id", F.col("received_at").alias("valid_from"))
    sent = accepted.join(arrived, "doc_id").select("wire_id", "doc_id", "position", "valid_from", state.alias("now"))
    in_order = Window.partitionBy("wire_id").orderBy(F.col("doc_id").asc_nulls_first(), "position")
    rows = held.unionByName(sent).withColumn("before", F.lag("now").over(in_order))
    differing = [F.when(~F.col(f"now.{c}").eqNullSafe(F.col(f"before.{c}")), F.lit(c)) for c in fields]
    changed = F.when(F.col("before").isNull(), "").otherwise(F.concat_ws(",", *differing))
    versions = rows.withColumn("changed", changed).where("before IS NULL OR changed <> ''")
    return versions.select(
        "wire_id", F.row_number().over(in_order).cast("long").alias("version_no"), "doc_id", "valid_from",
        F.lead("valid_from").over(in_order).alias("valid_to"), "changed", "now.*")


def wire_format_summary(store: DataFrame) -> DataFrame:
    """Stored messages and their fraud count per payment format (null its
    own row); each id counts once, in its final version."""
    return store.groupBy("payment_format").agg(
        F.count(F.lit(1)).alias("count"), F.sum("is_laundering").cast("long").alias("fraud_count")
    )


# ---------------------------------------------------------------------------
# Export: payments to wire messages and XML documents.


def _amount_text(c: Column) -> Column:
    """Decimal text that reads back to the same double: the shortest
    round-trip digits, written without an exponent."""
    shortest = c.cast("string")
    part = lambda i: F.regexp_extract(shortest, r"^(-?)([0-9])[.]([0-9]+)E(-?[0-9]+)$", i)
    digits, power = F.concat(part(2), part(3)), part(4).try_cast("int")
    # The decimal point moves by the exponent, over added zeros if need be.
    whole = F.substr(F.rpad(digits, F.greatest(power + 2, F.length(digits)), F.lit("0")), F.lit(1), power + 1)
    large = F.concat(part(1), whole, F.lit("."), F.rpad(F.substr(digits, power + 2), F.greatest(F.length(digits) - power - 1, F.lit(1)), F.lit("0")))
    small = F.concat(part(1), F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    return F.when(~shortest.contains("E"), shortest).when(power < 0, small).otherwise(large)


def payments_to_wire_messages(tx: DataFrame) -> DataFrame:
    """One text message per payment: ``wire_id`` is ``WT-`` and the payment's
    1-based rank by ``txn_id``, zero-padded to at least six digits; times as
    ``yyyy/MM/dd HH:mm``, banks and label as plain integers, amounts as
    decimal text, other fields as stored; nulls stay null."""
    ranked = with_positions(tx, "txn_id", "_rank", start=1)
    return ranked.select(
        F.format_string("WT-%06d", F.col("_rank")).alias("wire_id"),
        "txn_id",
        F.replace(F.substring(F.col("timestamp").cast("string"), 1, 16), F.lit("-"), F.lit("/")).alias("timestamp"),
        F.col("from_bank").cast("string").alias("from_bank"),
        "from_account",
        F.col("to_bank").cast("string").alias("to_bank"),
        "to_account",
        _amount_text(F.col("amount_paid")).alias("amount_paid"),
        "payment_currency",
        _amount_text(F.col("amount_received")).alias("amount_received"),
        "receiving_currency",
        "payment_format",
        F.col("is_laundering").cast("string").alias("is_laundering"),
    )


def xml_escape(c: Column) -> Column:
    """Text escaped for XML content or a double-quoted attribute."""
    escaped = c
    for raw, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;")):
        escaped = F.replace(escaped, F.lit(raw), F.lit(entity))
    return escaped


_xml_attribute = xml_escape


def message_xml(messages: DataFrame) -> Column:
    """The ``<WireTransfer>`` element of a message row, indented for a batch
    document; a null field is written as an empty element. Built with string
    expressions, so it stays inside generated code."""
    lines = [F.concat(F.lit('  <WireTransfer id="'), xml_escape(F.col("wire_id")), F.lit('">'))]
    for element, column in WIRE_ELEMENTS:
        lines.append(
            F.when(F.col(column).isNull(), F.lit(f"    <{element}/>")).otherwise(
                F.concat(F.lit(f"    <{element}>"), xml_escape(F.col(column)), F.lit(f"</{element}>"))
            )
        )
    lines.append(F.lit("  </WireTransfer>"))
    return F.concat_ws("\n", *lines)


def wire_batch_documents(messages: DataFrame, bank: str, date: str, batch_size: int = 10_000) -> DataFrame:
    """Group messages into documents of at most ``batch_size`` messages, in
    the order of their rank-based ids (``WT-`` and the 1-based rank, as
    :func:`payments_to_wire_messages` writes them): ``batch_no`` and ``xml``,
    whose root carries ``bank``, ``date`` and the document's true message
    count."""
    rank = F.regexp_extract("wire_id", r"^WT-([0-9]+)$", 1).cast("long") - F.lit(1)
    ranked = messages.withColumn("_rank", rank).withColumn("batch_no", F.floor(rank / F.lit(batch_size)).cast("long"))
    # Rows travel as columns: their elements are several times as long.
    ranked = ranked.repartition("batch_no")
    keyed = ranked.select(
        "batch_no",
        F.col("_rank"),
        message_xml(ranked).alias("_element"),
    )
    grouped = keyed.groupBy("batch_no").agg(
        F.array_sort(F.collect_list(F.struct("_rank", "_element"))).alias("_items")
    )
    header = F.concat(
        F.lit('<?xml version="1.0" encoding="UTF-8"?>\n<' + ROOT_TAG + ' bank="'),
        _xml_attribute(F.lit(bank)),
        F.lit('" date="'),
        _xml_attribute(F.lit(date)),
        F.lit('" total_messages="'),
        F.size("_items").cast("string"),
        F.lit('">\n'),
    )
    body = F.array_join(F.transform("_items", lambda x: x["_element"]), "\n")
    return grouped.select("batch_no", F.concat(header, body, F.lit("\n</" + ROOT_TAG + ">\n")).alias("xml"))


def write_wire_xml(documents: DataFrame, path: str, compression: str = "none") -> None:
    """Write each document as its own UTF-8 file, all in one folder, as it is or
    compressed (``gzip``). :func:`read_wire_files` reads both."""
    documents.select("xml").write.mode("overwrite").option("maxRecordsPerFile", 1).text(path, compression=compression)


def read_wire_files(spark: SparkSession, path: str) -> DataFrame:
    """Read XML documents, one per file, as batch rows: ``doc_id`` numbers
    files by path, ``received_at`` is the file's modification time."""
    raw = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    docs = raw.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.col("value").alias("xml"),
    )
    # The file listing is small (one row per file), so numbering it in one
    # window is cheap; the documents themselves stay distributed.
    files = docs.select("file_name").withColumn(
        "doc_id", (F.row_number().over(Window.orderBy("file_name")) - 1).cast("long")
    )
    return docs.join(files, "file_name").select("doc_id", "file_name", "received_at", "xml")


__all__ = [
    "check_documents",
    "parse_wire_batches",
    "validate_wire_messages",
    "wire_message_rejections",
    "wire_batch_errors",
    "wire_ingest_summary",
    "upsert_wire_messages",
    "wire_message_history",
    "wire_format_summary",
    "payments_to_wire_messages",
    "wire_batch_documents",
    "write_wire_xml",
    "read_wire_files",
]
