"""Column expressions on small rows built here, odd values included."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from faresettle.functions import dates, money, text
from faresettle.operators.config import minimum_cents_for


def one_col(spark, values, ddl):
    return spark.createDataFrame([(v,) for v in values], f"v {ddl}")


def test_cents_to_dollars(spark):
    df = one_col(spark, [0, 50, -150, 123456, 1, -1, 999999999999, None], "bigint")
    got = [r[0] for r in df.select(money.cents_to_dollars(F.col("v"))).collect()]
    assert got == ["0.00", "0.50", "-1.50", "1234.56", "0.01", "-0.01", "9999999999.99", None]


def test_cents_to_dollars_legacy(spark):
    df = one_col(spark, [0, 50, -150, 123456, None], "bigint")
    got = [r[0] for r in df.select(money.cents_to_dollars_legacy(F.col("v"))).collect()]
    assert got == ["00.00", ".50", "00-1.50", "1234.56", None]


def test_date_labels(spark):
    from faresettle.operators.runs import date_labels

    history = spark.createDataFrame([(dt.date(2025, 11, 14),), (dt.date(2025, 11, 14),)], "run_date date")
    row = date_labels(history).first()
    assert (row.date_text, row.dispatch_text, row.header_date, row.lodgement_prefix) == ("14-NOV-2025", "14 Nov 2025", "141125", "20251114")
    assert (row.bank_file_name, row.summary_file_name, row.fraud_file_name) == (
        "DS_14112025_AWP.dat", "BankingSummary_14112025.txt", "FraudReport_14112025.txt")


def test_dollars_to_cents(spark):
    df = one_col(spark, ["200.00", "0.75", "19.99", "AUD", "", " 5 ", "1e3", "-3.5", None], "string")
    got = [r[0] for r in df.select(money.dollars_to_cents(F.col("v"))).collect()]
    assert got == [Decimal("20000.0000"), Decimal("75.0000"), Decimal("1999.0000"), None, None, Decimal("500.0000"), None, Decimal("-350.0000"), None]
    assert money.dollars_text_to_cents("200.00") == 20000
    with pytest.raises(ValueError):
        money.dollars_text_to_cents("0.001")


def test_format_bsb_and_fields(spark):
    df = spark.createDataFrame(
        [("062001", "12345678", "Alpha Cafe"), ("731004", "1234567890", "straße"), (None, None, None), ("000123", "007", "  lead")],
        "bsb string, acct string, title string",
    )
    rows = df.select(
        text.format_bsb(F.col("bsb")).alias("b"),
        text.zero_pad_text(F.col("acct"), 9).alias("a"),
        text.fit_left(F.col("title"), 32, upper=True).alias("t"),
    ).collect()
    assert [r.b for r in rows] == ["062-001", "731-004", None, "000-123"]
    assert [r.a for r in rows] == ["012345678", None, None, "000000007"]
    assert [r.t for r in rows] == ["ALPHA CAFE".ljust(32), "STRASSE".ljust(32), " " * 32, "  LEAD".ljust(32)]


def test_zero_pad_number_fails_on_overflow(spark):
    ok = one_col(spark, [2100], "bigint").select(text.zero_pad_number(F.col("v"), 10, "cents")).first()[0]
    assert ok == "0000002100"
    for bad in [12345678901, -5]:
        with pytest.raises(Exception, match="bank file field"):
            one_col(spark, [bad], "bigint").select(text.zero_pad_number(F.col("v"), 10, "cents")).collect()


def test_dates_are_utc(spark):
    ts = dt.datetime(2025, 12, 1, 23, 59, 59, 999000, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,), (None,)], "t timestamp")
    rows = df.select(dates.utc_date(F.col("t")).alias("d"), dates.epoch_seconds(F.col("t")).alias("e")).collect()
    assert rows[0].d == dt.date(2025, 12, 1)
    assert rows[0].e == 1764633599
    assert rows[1].d is None and rows[1].e is None


def test_minimum_is_zero_on_month_end():
    assert minimum_cents_for("2024-02-28", 20000) == 20000
    assert minimum_cents_for("2024-02-29", 20000) == 0
    assert minimum_cents_for("2026-02-28", 20000) == 0
    assert minimum_cents_for("2025-12-31", 20000) == 0
    assert minimum_cents_for("2025-12-02", 20000) == 20000
