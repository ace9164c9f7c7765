"""XML wire batches: parsing, validation, upsert and the export round trip."""

import datetime as dt
import glob

from pyspark.sql import functions as F

from tests.helpers import data_dir
from txmon.plans import export, ingest
from txmon.sources import wire_xml
from txmon.sources.tables import read_table

FIELDS = ["Timestamp", "FromBank", "FromAccount", "ToBank", "ToAccount", "AmountPaid", "PaymentCurrency",
          "AmountReceived", "ReceivingCurrency", "PaymentFormat", "IsLaundering"]
GOOD = ["2024/01/01 09:30", "3", "80000002A", "8", "80000004F", "9250.00", "US Dollar", "9250.00", "US Dollar",
        "ACH", "0"]


def message(wire_id=None, **changes):
    values = dict(zip(FIELDS, GOOD))
    values.update(changes)
    attr = f' id="{wire_id}"' if wire_id else ""
    extra = values.pop("_raw", "")
    children = "".join(f"<{k}>{v}</{k}>" for k, v in values.items() if v is not None) + extra
    return f"<WireTransfer{attr}>{children}</WireTransfer>"


def document(*messages, bank="Example Bank"):
    return (f'<?xml version="1.0"?><WireTransferBatch bank="{bank}" date="2024-01-01" '
            f'total_messages="{len(messages)}">' + "".join(messages) + "</WireTransferBatch>")


def batches(spark, docs):
    at = dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc)
    rows = [(i, f"inbound/{i}.xml", at, x) for i, x in enumerate(docs)]
    return spark.createDataFrame(rows, "doc_id long, file_name string, received_at timestamp, xml string")


def test_validation_rules(spark):
    # Made-up messages for the test; most are deliberately invalid.
    docs = [document(
        message("WT-000001"),
        message("WT-000002", ToBank=None),
        message("WT-000003", AmountPaid="abc"),
        message("WT-000004", AmountReceived=""),
        message("WT-000005", IsLaundering="1.0"),
        message("WT-000006", PaymentFormat=""),
        message(None),
        message("WT-000007", AmountPaid=" 12.5\n"),
        message("WT-000008", Timestamp="2024/02/30 10:00"),
        message("WT-000009", Timestamp=""),
        message("WT-000010", AmountPaid="nan"),
        message("WT-000011", FromAccount="A &amp; B"),
    )]
    b = batches(spark, docs)
    parsed = wire_xml.parse_wire_batches(b)
    ok = {r.wire_id: r for r in wire_xml.validate_wire_messages(parsed).collect()}
    bad = {r.position: r.reason for r in wire_xml.wire_message_rejections(parsed).collect()}
    assert sorted(ok) == ["WT-000001", "WT-000006", "WT-000007", "WT-000009", "WT-000011"]
    assert ok["WT-000006"].payment_format is None
    assert ok["WT-000007"].amount_paid == 12.5
    assert ok["WT-000009"].timestamp is None
    assert ok["WT-000011"].from_account == "A & B"
    assert ok["WT-000001"].from_bank == "3" and ok["WT-000001"].is_laundering == 0
    assert set(bad) == {2, 3, 4, 5, 7, 9, 11}
    assert bad[2] == "missing ToBank element" and bad[7] == "missing id attribute"
    summary = wire_xml.wire_ingest_summary(b).collect()[0]
    assert (summary.messages_parsed, summary.parse_errors, summary.bad_documents) == (5, 7, 0)


def test_first_repeated_child_counts_and_bad_documents(spark):
    repeated = message("WT-1", _raw="<FromBank>99</FromBank>")
    docs = [
        document(repeated),
        document(message("WT-2")).replace("</WireTransfer>", "</WireTransfr>"),
        document(message("WT-3")) + "trailing text",
    ]
    b = batches(spark, docs)
    errors = {r.doc_id for r in wire_xml.wire_batch_errors(b).collect()}
    assert errors == {1, 2}
    parsed = wire_xml.parse_wire_batches(b).collect()
    assert [(r.doc_id, r.from_bank) for r in parsed] == [(0, "3")]


def test_upsert_last_message_wins(spark):
    b = batches(spark, [document(message("WT-1", AmountPaid="1"), message("WT-2")),
                        document(message("WT-1", AmountPaid="2"))])
    store = read_table(spark, data_dir("sf0.001"), "wire_store").limit(0)
    accepted = wire_xml.validate_wire_messages(wire_xml.parse_wire_batches(b))
    first = wire_xml.upsert_wire_messages(store, accepted)
    rows = {r.wire_id: r.amount_paid for r in first.collect()}
    assert rows == {"WT-1": 2.0, "WT-2": 9250.0}
    again = wire_xml.upsert_wire_messages(first, accepted).drop("parsed_at")
    assert sorted(again.collect()) == sorted(first.drop("parsed_at").collect())


def test_ingest_keeps_every_stored_id(spark):
    d = data_dir("sf0.01")
    store = read_table(spark, d, "wire_store")
    new = ingest.ingest_wire_xml(spark, d)
    assert new.select("wire_id").distinct().count() == new.count()
    assert store.join(new, "wire_id", "left_anti").count() == 0


def test_export_round_trip(spark, tmp_path):
    d = data_dir("odd")
    messages = export.export_wire_xml(spark, d, 200, str(tmp_path / "xml"))
    files = glob.glob(str(tmp_path / "xml" / "**" / "*.txt"), recursive=True)
    assert len(files) == 1
    text = open(files[0], encoding="utf-8").read()
    assert text.startswith('<?xml version="1.0" encoding="UTF-8"?>\n<WireTransferBatch bank="Example Bank"')
    assert 'total_messages="200"' in text
    back = wire_xml.parse_wire_batches(wire_xml.read_wire_files(spark, str(tmp_path / "xml")))
    got = {r.wire_id: r for r in back.collect()}
    sent = {r.wire_id: r for r in messages.collect()}
    assert set(got) == set(sent)
    for k, m in sent.items():
        for field in ["timestamp", "from_bank", "from_account", "payment_format", "is_laundering"]:
            assert (got[k][field] or None) == m[field]
        for field in ["amount_paid", "amount_received"]:
            assert (float(got[k][field]) if got[k][field] else None) == (float(m[field]) if m[field] else None)


def test_wire_ids_are_ranks(spark):
    rows = [(5,), (999_999_999,), (7,)]
    tx = spark.createDataFrame(rows, "txn_id long")
    for c, t in [("timestamp", "timestamp_ntz"), ("from_bank", "bigint"), ("from_account", "string"),
                 ("to_bank", "bigint"), ("to_account", "string"), ("amount_received", "double"),
                 ("receiving_currency", "string"), ("amount_paid", "double"), ("payment_currency", "string"),
                 ("payment_format", "string"), ("is_laundering", "int")]:
        from pyspark.sql import functions as F
        tx = tx.withColumn(c, F.lit(None).cast(t))
    ids = {r.txn_id: r.wire_id for r in wire_xml.payments_to_wire_messages(tx).collect()}
    assert ids == {5: "WT-000001", 7: "WT-000002", 999_999_999: "WT-000003"}


def test_root_is_that_of_the_document(spark):
    """Tags in comments before the root are no elements (made-up documents)."""
    plain = document(message("WT-1"))
    docs = [plain.replace("?><", "?><!-- made by <tool> v1 --><"), plain.replace("WireTransferBatch", "Other"), "<!-- <WireTransferBatch> --><Other/>"]
    assert [(r.doc_id, r.wire_id) for r in wire_xml.parse_wire_batches(batches(spark, docs)).collect()] == [(0, "WT-1")]


def test_amounts_beyond_a_double_are_rejected(spark):
    b = batches(spark, [document(message("WT-1", AmountPaid="9" * 400), message("WT-2", AmountReceived="-" + "9" * 400), message("WT-3", AmountPaid="9" * 300))])
    parsed = wire_xml.parse_wire_batches(b)
    assert [r.wire_id for r in wire_xml.validate_wire_messages(parsed).collect()] == ["WT-3"]
    assert wire_xml.wire_message_rejections(parsed).count() == 2


def test_amount_text_reads_back(spark):
    amounts = [0.0, -0.5, 9250.0, 1e7, 12345678.25, -98765432.1, 1e30, 1.7976931348623157e308, 1.2345678901234566e-25, 5e-324, 1e-3, -2.5e-7, None]
    texts = spark.createDataFrame([(a,) for a in amounts], "a double").select(wire_xml._amount_text(F.col("a"))).collect()
    assert [None if t is None else float(t) for t, in texts] == amounts
    assert not any("E" in (t or "") for t, in texts)


def test_format_summary_counts_stored_messages(spark):
    rows = [("WT-1", "ACH", 1), ("WT-2", "ACH", 0), ("WT-3", None, 1), ("WT-4", "Wire", None), ("WT-5", "ACH", 1)]
    store = spark.createDataFrame(rows, "wire_id string, payment_format string, is_laundering int")
    got = {r.payment_format: (r["count"], r.fraud_count) for r in wire_xml.wire_format_summary(store).collect()}
    assert got == {"ACH": (3, 2), None: (1, 1), "Wire": (1, None)}


def test_history_holds_every_change(spark):
    """Three states of one message, one of them sent twice (made-up values)."""
    sent = [document(message("WT-1", AmountPaid="1"), message("WT-1", AmountPaid="1.0")), document(message("WT-1", AmountPaid="2", PaymentFormat="")), document(message("WT-1", AmountPaid="1"), message("WT-2"))]
    b = batches(spark, sent)
    store = read_table(spark, data_dir("sf0.001"), "wire_store").limit(0)
    accepted = wire_xml.validate_wire_messages(wire_xml.parse_wire_batches(b))
    rows = sorted(wire_xml.wire_message_history(store, accepted, b).collect(), key=lambda r: (r.wire_id, r.version_no))
    assert [(r.wire_id, r.version_no, r.doc_id, r.changed, r.amount_paid) for r in rows] == [
        ("WT-1", 1, 0, "", 1.0), ("WT-1", 2, 1, "amount_paid,payment_format", 2.0), ("WT-1", 3, 2, "amount_paid,payment_format", 1.0), ("WT-2", 1, 2, "", 9250.0)]
    assert rows[0].valid_to == rows[1].valid_from and rows[2].valid_to is None


def test_latest_versions_are_the_store(spark):
    d = data_dir("sf0.01")
    history = ingest.wire_message_history(spark, d).where("valid_to IS NULL")
    store = ingest.ingest_wire_xml(spark, d).drop("parsed_at")
    assert sorted(map(str, history.select(store.columns).collect())) == sorted(map(str, store.collect()))


def test_all_payments_are_written_compressed(spark, tmp_path):
    """Documents of all payments are gzipped and hold every message."""
    messages = export.payments_to_wire_messages(spark, data_dir("odd"), str(tmp_path), batch_size=300)
    files = glob.glob(str(tmp_path / "xml" / "*.gz"))
    assert len(files) == -(-messages.count() // 300)
    back = wire_xml.parse_wire_batches(wire_xml.read_wire_files(spark, str(tmp_path / "xml")))
    assert sorted(r.wire_id for r in back.select("wire_id").collect()) == sorted(r.wire_id for r in messages.select("wire_id").collect())
