"""Monthly statements, report files, replayed summaries and the check before a run."""

import datetime as dt

from faresettle import jobs
from faresettle.operators.blockers import payment_blockers
from faresettle.sources import documents as docio


def test_statements_follow_balances_and_payments(spark, small_dir):
    rows = jobs.merchant_statements(spark, small_dir).collect()
    pending = {r.merchant_id: r.pending_cents for r in jobs.merchant_pending_balances(spark, small_dir).collect()}
    december, january = ({r.merchant_id: r for r in rows if r.month.month == m} for m in (12, 1))
    assert len(rows) == 2 * len(pending)
    assert {m: r.opening_cents for m, r in december.items()} == pending
    for merchant, r in january.items():
        assert r.opening_cents == december[merchant].closing_cents
    for r in rows:
        assert r.closing_cents == r.opening_cents + r.new_cents - r.paid_cents <= 0
    paid = {}
    for p in jobs.settlement_replay(spark, small_dir).collect():
        count, cents = paid.get((p.merchant_id, p.run_date.replace(day=1)), (0, 0))
        paid[p.merchant_id, p.run_date.replace(day=1)] = count + 1, cents + p.settle_cents
    assert {(r.merchant_id, r.month): (r.payments, r.paid_cents) for r in rows if r.payments} == paid


def test_report_files_hold_what_the_list_says(spark, small_dir, tmp_path):
    listed = jobs.report_files(spark, small_dir, folder=str(tmp_path)).collect()
    files = {p.name: p.read_text().splitlines() for p in tmp_path.iterdir() if p.suffix == ".txt"}
    assert len(files) == len(listed)
    totals = {r.report_date: r for r in jobs.summary_totals(spark, small_dir).collect()}
    for r in listed:
        stamp = r.report_date.strftime("%d%m%Y")
        if r.kind == "fraud":
            assert len(files[f"FraudReport_{stamp}.txt"]) == r.record_lines + 3
            assert r.flagged_cards == jobs.first_break_per_card(spark, small_dir).count()
            continue
        lines = files[f"BankingSummary_{stamp}.txt"]
        assert len(lines) == r.record_lines + 4
        printed = [round(float(x) * 100) for x in lines[-2].split()[-2:]]
        day = totals[r.report_date]
        assert printed == [r.debit_cents, r.credit_cents] == [day.debit_cents, day.credit_cents]


def test_a_fraud_report_grows_and_shrinks_in_place(spark, small_dir, tmp_path, monkeypatch):
    trail = sorted(r.txn_nr for r in jobs.fraud_trail(spark, small_dir).collect())
    for rows in (10**6, len(trail) // 3, len(trail) // 2, 10**6):
        monkeypatch.setattr(jobs, "FRAUD_FILE_ROWS", rows)
        jobs.report_files(spark, small_dir, folder=str(tmp_path))
        tables = [p.read_text().splitlines() for p in tmp_path.glob("FraudReport_*.txt")]
        assert sorted(int(line.split()[1]) for lines in tables for line in lines[2:-1]) == trail
    assert len(tables) > 3


def test_every_replayed_date_has_a_summary(spark, small_dir, tmp_path):
    rows = jobs.settlement_replay_documents(spark, small_dir, folder=str(tmp_path)).collect()
    dates = {r.report_date for r in rows}
    assert len(dates) == 62 == len(list(tmp_path.glob("BankingSummary_*.txt")))
    paid = jobs.settlement_replay(spark, small_dir).collect()
    assert len(list(tmp_path.glob("DS_*.dat"))) == len({p.run_date for p in paid})
    credits = sorted((r.report_date, r.merchant_id, r.credit_cents) for r in rows if r.line_kind == "credit")
    assert credits == sorted((p.run_date, p.merchant_id, p.settle_cents) for p in paid)
    for date in dates:
        day = sorted((r for r in rows if r.report_date == date), key=lambda r: r.line_order)
        assert [r.line_order for r in day] == list(range(1, len(day) + 1))
        assert day[-1].line_kind == "total" and day[-1].debit_cents == day[-1].credit_cents
    written = docio.read_documents(spark, [str(p) for p in tmp_path.glob("DS_*.dat")])
    assert written.exceptAll(jobs.replay_bank_files(spark, small_dir)).isEmpty()


# Merchants, settings and organisations below are made up for the test.
DUE_SCHEMA = "merchant_id bigint, total_cents bigint, bsb string, account_nr string"
SETTINGS_SCHEMA = "kind string, code string, value string, description string, active string, audit_ts timestamp"
WIDTHS = {"REELSEQUENCE": 2, "FICODE": 3, "HEADERDESCRIPTION": 12, "FILLER": 7, "TRACE": 16, "REMITTER": 16, "GST": 8}


def blockers(spark, due, values, organisations):
    rows = [("VARIABLE", code, value, None, "Y", dt.datetime(2025, 1, 1)) for code, value in values]
    found = payment_blockers(
        spark.createDataFrame(due, DUE_SCHEMA),
        spark.createDataFrame(rows, SETTINGS_SCHEMA),
        spark.createDataFrame(organisations, "org_id string, bsb string, account_nr string, account_title string"),
    )
    return sorted(tuple(r) for r in found.collect())


def test_faults_before_a_run(spark):
    fitting = [(code, "x" * width) for code, width in WIDTHS.items()] + [("ORGID", "700042")]
    payer = [("700042", "062001", "123456", "Payer")]
    good = (1, 500, "062001", "123456789")
    assert blockers(spark, [good], fitting, payer) == []

    big = 9_999_999_999
    due = [good, (2, 600, "06200", ""), (3, big + 1, None, "1234567890"), (4, big, "062-01", "1")]
    wide = [(code, value + "x") for code, value in fitting if code not in ("GST", "ORGID")]
    assert blockers(spark, due, wide + [("ORGID", "9"), ("TRACE", "y")], payer) == [
        ("account", "2", 600),
        ("account", "3", big + 1),
        ("amount", "3", big + 1),
        ("bsb", "2", 600),
        ("bsb", "3", big + 1),
        ("organisation", "9", None),
        *[("setting", code, None) for code in sorted(WIDTHS)],
        ("total", "debit", None),
    ]
    assert blockers(spark, [], wide, payer) == []
    assert blockers(spark, [good], fitting, [("700042", "06200", "1", None)]) == [("organisation", "700042", None)]
