"""Bank files printed again: the same lines as the run wrote, repairs, and dates that get no file."""

import datetime as dt

from pyspark.sql import functions as F

from faresettle import jobs, schemas
from faresettle.plans import daily, reissue
from faresettle.sources.tables import Tables

from helpers import canon


def test_a_run_s_file_is_printed_again(spark, small_dir, tmp_path):
    tables = daily.SettledTables(Tables(spark, small_dir), daily.SettlementStore(spark, str(tmp_path / "store")))
    jobs.daily_settlement(spark, tables, "2025-12-31")
    again = jobs.reissue_bank_files(spark, tables, folder=str(tmp_path / "files")).filter("file_name = 'DS_31122025_AWP.dat'")
    written = jobs.bank_file(spark, tables, "2025-12-31")
    assert written.count() > 3 and canon(again.collect()) == canon(written.collect())
    assert (tmp_path / "files" / "DS_31122025_AWP.dat").exists()


def test_past_days_without_their_faults(spark, small_dir, tmp_path):
    lines = jobs.reissue_bank_files(spark, small_dir, folder=str(tmp_path)).collect()
    assert lines and all(len(r.line) == 120 for r in lines)
    left_out = {line[:10] for line in (tmp_path / "without_bank_file.txt").read_text().splitlines()[1:]}
    days = {str(r[0]) for r in Tables(spark, small_dir).settlements.select(F.to_date("created_ts")).distinct().collect()}
    printed = {f"{n[7:11]}-{n[5:7]}-{n[3:5]}" for n in {r.file_name for r in lines}}
    assert printed | left_out == days and not printed & left_out


# Records made up for the test: date, code, cents, flag, number.
RECORDS = [
    (1, 50, 70, " F ", "a1"), (1, None, None, " F ", "a2"), (1, 13, 70, " N ", "a3"), (1, None, 30, " N ", "a4"),
    (2, 50, 5, " F ", "b1"),
    (3, 50, None, " F ", "c1"), (3, 13, 5, " N ", "c2"),
    (4, 50, 5, " F ", "d1"), (4, 13, 6, " N ", "d2"),
    (5, 50, 5, " F ", "e1 too long a number"), (5, 13, 5, " N ", "e2"),
]


def test_repairs_and_reasons(spark):
    rows = [(1, "062001", "1", code, cents, 1, nr, flag, nr, "t", "r", "g", dt.datetime(2025, 11, day, 23, 59)) for day, code, cents, flag, nr in RECORDS]
    ledger = spark.createDataFrame([("a2", 10), ("a2", 20), ("a2", None), ("c1", None), ("a1", 1)], "lodgement_nr string, amount_cents long")
    records = reissue.repaired_records(spark.createDataFrame(rows, schemas.SETTLEMENTS), ledger)
    assert {(r.lodgement_nr, r.tran_code, r.settle_cents) for r in records.filter("day(run_date) = 1").collect()} == {
        ("a1", 50, 70), ("a2", 50, 30), ("a3", 13, 70), ("a4", 13, 30)
    }
    dates = reissue.file_dates(records)
    assert {r.run_date.day: r.reason for r in dates.collect()} == {
        1: None, 2: "no debit", 3: "lost amount", 4: "credits and debits differ", 5: "a record does not fit its line"
    }
    settings = {"REELSEQUENCE": "01", "FICODE": "ABC", "HEADERDESCRIPTION": "x", "FILLER": "y"}
    lines = [r.line for r in reissue.reissued_files(records, dates, settings).orderBy("line_no").collect()]
    assert len(lines) == 6 and "a3" in lines[0] and [line[65:67] for line in lines[1:5]] == ["a1", "a2", "a3", "a4"]
    assert lines[5][20:50] == "0000000000" + "0000000100" * 2 and lines[5][74:80] == "000004"
