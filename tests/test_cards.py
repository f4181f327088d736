"""Card order on small rows built here, and with one card that holds most rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from faresettle import schemas
from faresettle.operators import cards

from conftest import duck
from helpers import canon

UTC = dt.timezone.utc


def ts(h, m=0, s=0):
    return dt.datetime(2025, 11, 3, h, m, s, tzinfo=UTC)


# Made-up ledger rows: a same-second pair ordered by txn_nr, a NULL time sorted last, a NULL
# balance that is not a break, a NULL card that is skipped, and card ids that differ only in
# leading zeros.
ROWS = [
    (10, ts(1), "T1", "0001", ts(9), 1000, 100, 900, "A", None, None),
    (12, ts(1), "T1", "0001", ts(9, 30), 900, 100, 800, "A", None, None),
    (11, ts(1), "T1", "0001", ts(9, 30), 800, 100, 700, "A", None, "202511030000001"),
    (13, ts(1), "T1", "0001", None, 650, 50, 600, "A", None, None),
    (14, ts(1), "T1", "0001", ts(10), 700, 10, None, "A", None, None),
    (20, ts(1), "T2", "001", ts(8), 500, 0, 500, "A", None, None),
    (21, ts(1), "T2", "001", ts(8), 400, 0, 400, "E", "X", None),
    (30, ts(1), "T2", None, ts(8), 1, 1, 0, "A", None, None),
    (40, ts(1), "T2", "1", ts(7), 5, 5, 0, "A", None, None),
]


@pytest.fixture(scope="module")
def ledger(spark):
    return spark.createDataFrame(ROWS, schemas.LEDGER)


def test_positions_and_breaks(ledger):
    got = {r.txn_nr: (r.position, r.prev_new_cents, r.is_break) for r in cards.card_order(ledger).collect()}
    assert got == {
        10: (1, None, False),
        11: (2, 900, True),
        12: (3, 700, True),
        14: (4, 800, True),
        13: (5, None, False),
        20: (1, None, False),
        21: (2, 500, True),
        40: (1, None, False),
    }


def test_untimed_rows_of_one_card_span_groups(spark, monkeypatch):
    monkeypatch.setattr(cards, "UNTIMED_SPAN", 3)
    # Made-up rows without a time: each opens with the balance that the last one closed with, but for number 7.
    rows = [(n, ts(1), "T1", "0001", None, 100 - n + (n == 7), 1, 99 - n, "A", None, None) for n in range(20)]
    got = cards.card_order(spark.createDataFrame(rows, schemas.LEDGER)).orderBy("position").collect()
    assert [(r.txn_nr, r.position) for r in got] == [(n, n + 1) for n in range(20)]
    assert [r.txn_nr for r in got if r.is_break] == [7]


def test_fraud_trail_labels(ledger):
    got = {r.txn_nr: r.label for r in cards.fraud_trail(ledger).collect()}
    assert got == {10: "before", 11: "break", 12: "after", 14: "after", 13: "after", 20: "before", 21: "break"}


def test_one_hot_card_spans_many_days(spark, small_dir):
    # Most rows are moved onto one made-up card so its days fill many partitions.
    ledger = spark.read.parquet(f"{small_dir}/txn_ledger.parquet")
    hot = ledger.withColumn(
        "card_id", F.when(F.col("card_id") < "63901000000000140", F.lit("00000000000000001")).otherwise(F.col("card_id"))
    )
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "23")
    try:
        got = [tuple(r) for r in cards.card_order(hot).filter("is_break").select(
            "card_id", "txn_nr", "position", "old_cents", "prev_new_cents").collect()]
        history = [tuple(r) for r in cards.card_order(hot).select("card_id", "txn_nr", "txn_ts", "position").collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    con = duck(small_dir)
    con.execute("""CREATE VIEW hot AS SELECT * REPLACE (CASE WHEN card_id < '63901000000000140'
                   THEN '00000000000000001' ELSE card_id END AS card_id) FROM txn_ledger""")
    assert canon(got) == canon(con.execute(cards.BALANCE_BREAKS_SQL.replace("txn_ledger", "hot")).fetchall())
    assert canon(history) == canon(con.execute(cards.CARD_HISTORY_SQL.replace("txn_ledger", "hot")).fetchall())
