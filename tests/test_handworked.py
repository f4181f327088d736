"""A seven-row ledger worked by hand: three daily runs, the bank file, refusal and fraud.

All names, accounts and amounts below are made up for the test.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from faresettle import schemas
from faresettle.operators import cards
from faresettle.plans import daily, replay
from faresettle.operators.config import resolve_run_settings
from faresettle.sources.tables import Tables

UTC = dt.timezone.utc


def at(day, hh, mm=0):
    return dt.datetime(2024, 1, day, hh, mm, tzinfo=UTC)


FEED_ROWS = [
    (1, at(15, 9, 5), "T1", "A", at(15, 9), 10000, 1500, 8500, "A", None),
    (2, at(15, 10, 5), "T2", "A", at(15, 10), 8500, 600, 7900, "A", None),
    (3, at(15, 11, 5), "T3", "A", at(15, 11), 9000, 2000, 7000, "A", None),
    (4, at(15, 12, 5), "T4", "A", at(15, 12), 7500, 50, 7450, "A", None),
    (5, at(15, 9, 5), "T5", "B", at(15, 9), 500, -300, 800, "A", None),
    (6, at(15, 10, 5), "TX", "B", at(15, 10), 800, 700, None, "E", "TERMINAL_FAULT"),
    (7, at(15, 11, 5), "T4", "B", at(15, 11), 100, 25, 75, "A", None),
]
# Settings of a made-up scheme; FICODE OLD is retired and must be ignored.
SETTINGS_ROWS = [
    ("VARIABLE", "ORGID", "900001"),
    ("VARIABLE", "REELSEQUENCE", "01"),
    ("VARIABLE", "FICODE", "BNK"),
    ("VARIABLE", "HEADERDESCRIPTION", "SETTLEMENT"),
    ("VARIABLE", "FILLER", "999-999"),
    ("VARIABLE", "TRACE", "062-000123456789"),
    ("VARIABLE", "REMITTER", "CARD SETTLEMENTS"),
    ("VARIABLE", "GST", "00000000"),
    ("DIRECTORY", "OUTPUT_DIRECTORY", "/unused"),
]

BANK_FILE_15_JAN = [
    "0                 01BNK       Card Scheme Ltd           062000SETTLEMENT  150124                                        ",
    "1062-001012345678 500000002100ALPHA CAFE                       F 202401150000001062-000123456789CARD SETTLEMENTS00000000",
    "1062-000123456789 130000002100CARD SCHEME LTD                  N 202401150000002062-000123456789CARD SETTLEMENTS00000000",
    "7999-999            000000000000000021000000002100                        000002                                        ",
]


@pytest.fixture(scope="module")
def tables_dir(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("handworked"))
    audit_ts = at(1, 0)
    data = {
        "card_feed": (FEED_ROWS, schemas.FEED),
        "txn_ledger": ([], schemas.LEDGER),
        "terminal_map": ([("T1", 1), ("T2", 1), ("T3", 2), ("T4", 3), ("T5", 4)], schemas.TERMINALS),
        "merchant_accounts": (
            [(1, "Alpha Cafe", "062001", "12345678"), (2, "Beta Books", "062002", "22222222"),
             (3, "Gamma Gym", "062003", "333333333"), (4, "Delta Deli", "062004", "444444")],
            schemas.MERCHANTS,
        ),
        "organisations": ([("900001", "062000", "123456789", "Card Scheme Ltd")], schemas.ORGANISATIONS),
        "settings": (
            [(k, c, v, "test setting", "Y", audit_ts) for k, c, v in SETTINGS_ROWS]
            + [("VARIABLE", "FICODE", "OLD", "retired", "N", audit_ts)],
            schemas.SETTINGS,
        ),
        "reference_values": ([("DMIN", "20.00"), ("CURRENCY", "AUD")], schemas.REFERENCE_VALUES),
        "settlement_history": ([], schemas.SETTLEMENTS),
        "run_log": ([], schemas.RUN_EVENTS),
    }
    for name, (rows, schema) in data.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.fixture(scope="module")
def runs(spark, tables_dir, tmp_path_factory):
    store = daily.SettlementStore(spark, str(tmp_path_factory.mktemp("store")))
    tables = Tables(spark, tables_dir)
    out = {}
    out["15"] = [r.asDict() for r in daily.daily_settlement(tables, store, "2024-01-15").collect()]
    out["15_docs"] = store.documents(daily.last_run_id(store)).collect()
    out["15_again"] = daily.daily_settlement(tables, store, "2024-01-15").collect()
    out["16"] = daily.daily_settlement(tables, store, "2024-01-16").collect()
    out["16_docs"] = store.documents(daily.last_run_id(store)).collect()
    out["31"] = [r.asDict() for r in daily.daily_settlement(tables, store, "2024-01-31").collect()]
    out["ledger"] = {r.txn_nr: r.lodgement_nr for r in store.ledger(tables.ledger).collect()}
    out["events"] = store.events()
    return out


def test_first_run_pays_merchant_one(runs):
    batch = sorted(runs["15"], key=lambda r: r["lodgement_nr"])
    assert [(r["merchant_id"], r["settle_cents"], r["lodgement_nr"], r["tran_code"]) for r in batch] == [
        (1, 2100, "202401150000001", 50),
        (900001, 2100, "202401150000002", 13),
    ]
    assert batch[0]["account_title"] == "Alpha Cafe" and batch[0]["bank_flag"] == " F "
    assert batch[1]["bank_flag"] == " N " and batch[1]["account_title"] == "Card Scheme Ltd"
    assert batch[0]["created_ts"].replace(tzinfo=None) == dt.datetime(2024, 1, 15, 2, 0)


def test_bank_file_is_byte_exact(runs):
    lines = sorted((r for r in runs["15_docs"] if r.file_name == "DS_15012024_AWP.dat"), key=lambda r: r.line_no)
    assert [r.line for r in lines] == BANK_FILE_15_JAN
    assert [r.line_no for r in lines] == [1, 2, 3, 4]


def test_second_attempt_same_day_is_refused(runs):
    assert runs["15_again"] == []
    history = runs["events"].groupBy("run_id").agg(F.max_by("remarks", "remarks").alias("r")).collect()
    assert any(r.r == "Run has already been run today" for r in history)


def test_day_without_dues_writes_only_a_zero_summary(runs):
    assert runs["16"] == []
    names = {r.file_name for r in runs["16_docs"]}
    assert names == {"BankingSummary_16012024.txt"}
    lines = [r.line.split() for r in sorted(runs["16_docs"], key=lambda r: r.line_no)]
    assert lines[0] == ["banking_summary", "2024-01-16"] and lines[2] == ["1", "total", "0.00", "0.00"] and len(lines) == 4


def test_month_end_flushes_small_positive_totals(runs):
    batch = sorted(runs["31"], key=lambda r: r["lodgement_nr"])
    assert [(r["merchant_id"], r["settle_cents"], r["lodgement_nr"]) for r in batch] == [
        (2, 2000, "202401310000003"),
        (3, 75, "202401310000004"),
        (900001, 2075, "202401310000005"),
    ]


def test_negative_and_unknown_rows_stay_pending(runs):
    stamps = runs["ledger"]
    assert stamps[1] == stamps[2] == "202401150000001"
    assert stamps[3] == "202401310000003"
    assert stamps[4] == stamps[7] == "202401310000004"
    assert stamps[5] is None and stamps[6] is None


def test_fraud_labels(spark, tables_dir):
    ledger = Tables(spark, tables_dir).feed.withColumn("lodgement_nr", F.lit(None).cast("string"))
    trail = {r.txn_nr: r.label for r in cards.fraud_trail(ledger).collect()}
    assert trail == {1: "before", 2: "before", 3: "break", 4: "after"}


def test_replay_equals_the_daily_runs(spark, tables_dir):
    tables = Tables(spark, tables_dir)
    dmin = resolve_run_settings(tables, need_organisation=False).dmin_cents
    paid = replay.settlement_replay(tables.feed, tables.ledger, tables.terminals, tables.merchants, dmin, "2024-01-15", "2024-01-31")
    got = sorted((str(r.run_date), r.merchant_id, r.settle_cents, r.txn_count) for r in paid.collect())
    assert got == [("2024-01-15", 1, 2100, 2), ("2024-01-31", 2, 2000, 1), ("2024-01-31", 3, 75, 2)]
