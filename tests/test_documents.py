"""Writing documents and reading them back, including bank files."""

import os

import pytest

from pyspark.sql import functions as F

from faresettle import jobs
from faresettle.plans import documents
from faresettle.sources import documents as docio

# The month's last day has a zero minimum, so even the smallest tables have payments.
MONTH_END = "2025-12-31"


def test_round_trip_whatever_the_partitioning(spark, small_dir, tmp_path):
    day = MONTH_END
    docs = jobs.bank_header(spark, small_dir, day).unionByName(jobs.bank_details(spark, small_dir, day)).unionByName(
        jobs.bank_footer(spark, small_dir, day)
    )
    shuffled = docs.repartition(7, F.rand(seed=3))
    expected = sorted(tuple(r) for r in docs.collect())
    written = docio.write_documents(shuffled, str(tmp_path))
    assert [os.path.basename(p) for p in written] == ["DS_31122025_AWP.dat"]
    back = sorted(tuple(r) for r in docio.read_documents(spark, written).collect())
    assert back == expected
    with open(written[0].replace("file:", ""), encoding="utf-8") as fh:
        raw = fh.read()
    assert raw.endswith("\n") and raw.count("\n") == len(expected)
    assert all(len(line) == 120 for line in raw.splitlines())


def test_writing_again_replaces_the_file(spark, tmp_path):
    first = spark.createDataFrame([("a.txt", 1, "old"), ("a.txt", 2, "old two")], "file_name string, line_no bigint, line string")
    second = spark.createDataFrame([("a.txt", 1, "new")], "file_name string, line_no bigint, line string")
    docio.write_documents(first, str(tmp_path))
    written = docio.write_documents(second, str(tmp_path))
    assert [tuple(r) for r in docio.read_documents(spark, written).collect()] == [("a.txt", 1, "new")]
    assert sorted(n for n in os.listdir(tmp_path) if not n.startswith(".")) == ["a.txt"]


def test_read_bank_files_parses_detail_records(spark, small_dir, tmp_path):
    plan = jobs.RunPlan(spark, small_dir, MONTH_END)
    docs = documents.bank_file(plan.filed_batch(), plan.settings.variables, plan.settings.organisation)
    written = docio.write_documents(docs, str(tmp_path))
    details = docio.read_bank_files(spark, written).collect()
    batch = {r.lodgement_nr: r for r in plan.batch.collect()}
    assert len(details) == len(batch)
    for d in details:
        b = batch[d.lodgement_nr]
        assert (d.bsb, d.tran_code, d.settle_cents, d.bank_flag) == (b.bsb, b.tran_code, b.settle_cents, b.bank_flag)
        assert d.account_nr == b.account_nr.rjust(9, "0")
        assert d.account_title == (b.account_title or "").upper()[:32].rstrip()
        assert d.line_no == b.seq + 1


def test_unparseable_numbers_read_as_null(spark, tmp_path):
    # A made-up damaged detail record whose amount field is not a number.
    line = "1062-001012345678 50XXXXXXXXXXALPHA CAFE".ljust(62) + " F 202401150000001" + " " * 40
    docs = spark.createDataFrame([("bad.dat", 1, line)], "file_name string, line_no bigint, line string")
    written = docio.write_documents(docs, str(tmp_path))
    row = docio.read_bank_files(spark, written).first()
    assert row.settle_cents is None and row.tran_code == 50 and row.account_title == "ALPHA CAFE"


def test_summary_lists_credits_and_debits(spark, small_dir):
    records = jobs.settlements_on_date(spark, small_dir).orderBy("line_order").collect()
    banner, heading, *lines, trailer = [r.line for r in jobs.banking_summary(spark, small_dir).orderBy("line_no").collect()]
    assert records and len(lines) == len(records) + 1 and banner == "banking_summary 2025-11-14" and trailer.startswith("bank_file ")
    end = {side: heading.index(side) + len(side) for side in ("debit_cents", "credit_cents")}
    dollars = lambda cents: "" if cents is None else f"{cents / 100:.2f}"
    sides = [(line[end["debit_cents"] - 11 : end["debit_cents"]].strip(), line[end["debit_cents"] :].strip()) for line in lines]
    for record, printed in zip(records, sides):
        assert printed == (("", dollars(record.settle_cents)) if record.tran_code == 50 else (dollars(record.settle_cents), ""))
    assert sides[-1] == tuple(dollars(sum(r.settle_cents or 0 for r in records if (r.tran_code == 50) == credit)) for credit in (False, True))


@pytest.mark.parametrize("parts", [1, 3])
def test_fraud_report_shows_every_row_of_the_trail(spark, small_dir, parts):
    files = {}
    for r in sorted(jobs.fraud_report(spark, small_dir, parts=parts).collect(), key=lambda r: r.line_no):
        files.setdefault(r.file_name, []).append((r.line_no, r.line))
    assert sorted(files) == documents.fraud_part_names("2025-12-02", parts)
    shown = []
    for lines in files.values():
        assert [n for n, _ in lines] == list(range(1, len(lines) + 1))
        table = [line.split()[:4] for _, line in lines[2:-1]]
        assert lines[-1][1] == f"{len(table)} rows of {len({r[0] for r in table})} cards"
        assert table == sorted(table, key=lambda r: (r[0], int(r[2])))
        shown += table
    trail = jobs.fraud_trail(spark, small_dir).collect()
    assert sorted(shown) == sorted([r.card_id, str(r.txn_nr), str(r.position), r.label] for r in trail)
