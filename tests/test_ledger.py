"""CSV ledger ingest: reference SQL and hand-written edge cases."""

import pytest

from tests.helpers import assert_frames_match, data_dir, duck
from txmon.operators import summaries
from txmon.plans import ingest
from txmon.sources import ledger


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ingest_matches_reference_sql(spark, scale):
    d = data_dir(scale)
    assert_frames_match(ingest.ledger_loaded_payments(spark, d).toPandas(), duck(d, ledger.INGEST_LEDGER_CSV_SQL))
    rejected = ingest.ledger_line_rejections(spark, d).toPandas()
    assert_frames_match(rejected[["line_id", "file_name", "line_no"]], duck(d, ledger.LEDGER_LINE_REJECTED_IDS_SQL))
    assert rejected["reason"].str.len().min() > 0
    expected = duck(d, summaries.LOAD_SUMMARY_SQL_TEMPLATE.format(source=f"({ledger.INGEST_LEDGER_CSV_SQL})"))
    assert_frames_match(ingest.ledger_load_summary(spark, d).toPandas(), expected)


HEADER = (
    "Timestamp,From Bank,Account,To Bank,Account,Amount Received,Receiving Currency,"
    "Amount Paid,Payment Currency,Payment Format,Is Laundering"
)


def _lines(spark, texts):
    rows = [(i, "f.csv", i + 1, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "line_id long, file_name string, line_no long, line string")


def test_edge_lines(spark):
    # Made-up ledger lines for the test; several are deliberately malformed.
    texts = [
        "﻿" + HEADER + "\r",
        '2022/09/01 00:20,010,"80012E345",10,100428660,9466.45,"US Dollar",9466.45,"US Dollar","Reinvestment",0\r',
        "",
        HEADER,
        '2022/09/01 00:21,1,"a,b",2,x,1.5,"Yen",1.500000,"Yen","Wire",1',
        "2022/09/01 00:21,1,a,2,x,1.5,Yen,1.5,Yen,Wire",
        "2022/09/01 00:21,1,a,2,x,1.5,Yen,1.5,Yen,Wire,0,0",
        "2022/09/01 00:21,1,a,2,x,n/a,Yen,1.5,Yen,Wire,0",
        "2022/02/30 00:21,1,a,2,x,1.5,Yen,1.5,Yen,Wire,0",
        ",,,,,,,,,,",
        "2022/09/01 00:21,1.0,a,2,x,1.5,Yen,1.5,Yen,Wire,0",
    ]
    lines = _lines(spark, texts)
    kinds = [r.kind for r in ledger.classify_ledger_lines(lines).orderBy("line_id").collect()]
    assert kinds == ["header", "accepted", "blank", "header", "accepted", "rejected", "rejected", "rejected",
                     "rejected", "accepted", "rejected"]
    loaded = ledger.ingest_ledger_lines(lines).orderBy("txn_id").collect()
    assert [r.txn_id for r in loaded] == [0, 1, 2]
    first = loaded[0]
    assert first.from_bank == 10 and first.from_account == "80012E345" and first.to_account == "100428660"
    assert first.amount_received == 9466.45 and first.payment_format == "Reinvestment"
    assert loaded[1].from_account == "a,b" and loaded[1].is_laundering == 1
    assert all(v is None for k, v in loaded[2].asDict().items() if k != "txn_id")
    reasons = {r.line_id: r.reason for r in ledger.ledger_line_rejections(lines).collect()}
    assert reasons == {5: "field count 10", 6: "field count 12", 7: "number amount_received", 8: "time",
                       10: "integer from_bank"}


def test_csv_files_round_trip_in_order(spark, tmp_path):
    # Made-up export file for the test.
    body = [HEADER, "2022/09/01 00:20,10,80012E345,10,100428660,1.00,US Dollar,1.00,US Dollar,ACH,0",
            HEADER, "2022/09/01 00:21,11,B,12,C,2.00,Yen,2.00,Yen,Wire,1"]
    (tmp_path / "a.csv").write_text("\n".join(body) + "\n")
    out = ledger.read_transactions_csv(spark, str(tmp_path / "a.csv")).orderBy("txn_id").collect()
    assert [(r.txn_id, r.from_account, r.to_bank) for r in out] == [(0, "80012E345", 10), (1, "B", 12)]


def test_files_are_numbered_by_path_not_by_size(spark, tmp_path):
    from txmon.sources.ledger import read_ledger_files

    (tmp_path / "a.csv").write_text("a1\na2\n")
    (tmp_path / "b.csv").write_text("".join(f"b{i}\n" for i in range(1, 500)))
    rows = read_ledger_files(spark, str(tmp_path)).orderBy("line_id").collect()
    assert [r.line for r in rows[:4]] == ["a1", "a2", "b1", "b2"]
    assert [r.line_no for r in rows[:4]] == [1, 2, 1, 2] and len(rows) == 501


def test_no_line_stops_the_load(spark):
    """Deliberately absurd lines are quarantined like any other bad line."""
    lines = ['"a",' * 3_000, '"' * 100_000, 'x"' * 100_001, '"a"' * 50_000 + ",b"]
    df = spark.createDataFrame([(i, "f.csv", i + 1, t) for i, t in enumerate(lines)], "line_id long, file_name string, line_no long, line string")
    assert {r.kind for r in ledger.classify_ledger_lines(df).select("kind").collect()} == {"rejected"}
