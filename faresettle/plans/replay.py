"""Backfill of daily settlement over a range of run dates in one job.

Running the daily settlement once per date is a fold per merchant: pending cents carry
forward until their running total is strictly above the day's minimum (zero on a month's
last day), then the whole carried total is paid and the carry resets. No window frame
expresses a running sum that resets on payment, so the fold runs as a higher-order
``aggregate`` over the run dates, per merchant, over daily sums. Its state is one total per
merchant and its input one entry per merchant and active day: it grows with days, not with
transactions, and a merchant with a large share of all rows is collapsed by the partial
aggregations that build the daily sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faresettle.functions.dates import as_date, utc_date
from faresettle.operators.attribution import pending_transactions, terminal_owners
from faresettle.operators.ingest import _fail_on_conflicts, unknown_to
from faresettle.operators.settle import (
    CREDIT_CODE,
    CREDIT_FLAG,
    DEBIT_CODE,
    DEBIT_FLAG,
    MAX_COUNTER,
    MAX_RECORDS,
    RECORD_TYPE,
    RUN_HOUR,
)
from faresettle.plans.documents import bank_file_name_col
from faresettle.schemas import FEED_COLUMNS


def arrivals(feed: DataFrame, ledger: DataFrame, start, end) -> DataFrame:
    """``(terminal_id, amount_cents, arrival, ingested)`` of every row that is pending on some run date.

    Pending ledger rows are there from the first run date. A feed row the ledger lacks joins
    at the first run date on or after its download day; copies collapse, and copies of one
    transaction that disagree within the run that would ingest them fail the job. ``ingested``
    tells feed rows from ledger rows.
    """
    start, end = as_date(start), as_date(end)
    base = pending_transactions(ledger).select("terminal_id", "amount_cents", F.lit(start).alias("arrival"), F.lit(False).alias("ingested"))
    versions = unknown_to(feed, ledger)
    arrival = F.greatest(utc_date(F.col("download_ts")), F.lit(start))
    versions = versions.withColumn("arrival", arrival).filter(F.col("arrival") <= F.lit(end))
    first = F.min("arrival").over(Window.partitionBy("txn_nr"))
    first_versions = versions.withColumn("_first", first).filter(F.col("arrival") == F.col("_first")).drop("_first")
    new = _fail_on_conflicts(first_versions).select("terminal_id", "amount_cents", "arrival", F.lit(True).alias("ingested"))
    return base.unionByName(new)


def daily_merchant_sums(feed: DataFrame, ledger: DataFrame, terminals: DataFrame, merchants: DataFrame, start, end) -> DataFrame:
    """Newly pending rows and cents per merchant and run date.

    ``cents`` and ``rows`` count all of them, ``new_cents`` and ``new_rows`` those from the feed.
    """
    ingested = F.col("ingested")
    per_terminal = (
        arrivals(feed, ledger, start, end)
        .groupBy("terminal_id", "arrival")
        .agg(
            F.sum("amount_cents").alias("_c"),
            F.count(F.lit(1)).alias("_n"),
            F.sum(F.when(ingested, F.col("amount_cents"))).alias("_new_c"),
            F.count(F.when(ingested, 1)).alias("_new_n"),
        )
    )
    return (
        per_terminal.join(terminal_owners(terminals, merchants), "terminal_id")
        .groupBy("merchant_id", "arrival")
        .agg(
            F.sum("_c").alias("cents"),
            F.sum("_n").alias("rows"),
            F.sum("_new_c").alias("new_cents"),
            F.sum("_new_n").alias("new_rows"),
        )
    )


def settlement_replay(feed: DataFrame, ledger: DataFrame, terminals: DataFrame, merchants: DataFrame, dmin_cents: int, start, end) -> DataFrame:
    """``(run_date, merchant_id, settle_cents, txn_count)`` for every payment of the range.

    Equals running the daily settlement on each date from ``start`` to ``end`` in order with
    no refusals.
    """
    return payments_of(daily_merchant_sums(feed, ledger, terminals, merchants, start, end), dmin_cents, start, end)


def payments_of(daily: DataFrame, dmin_cents: int, start, end) -> DataFrame:
    """The payments that follow from the sums of :func:`daily_merchant_sums`."""
    start, end = as_date(start), as_date(end)
    per_merchant = daily.groupBy("merchant_id").agg(
        F.map_from_entries(F.collect_list(F.struct("arrival", F.struct("cents", "rows")))).alias("by_day")
    )
    days = F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))
    init = F.struct(
        F.lit(0).cast("long").alias("total"),
        F.lit(0).cast("long").alias("rows"),
        F.array().cast("array<struct<run_date:date,settle_cents:bigint,txn_count:bigint>>").alias("paid"),
    )

    def step(acc, day):
        entry = F.element_at(F.col("by_day"), day)
        total = acc["total"] + F.coalesce(entry["cents"], F.lit(0)).cast("long")
        rows = acc["rows"] + F.coalesce(entry["rows"], F.lit(0)).cast("long")
        minimum = F.when(day == F.last_day(day), F.lit(0)).otherwise(F.lit(dmin_cents)).cast("long")
        payment = F.array(F.struct(day.alias("run_date"), total.alias("settle_cents"), rows.alias("txn_count")))
        return F.when(
            total > minimum,
            F.struct(F.lit(0).cast("long").alias("total"), F.lit(0).cast("long").alias("rows"), F.concat(acc["paid"], payment).alias("paid")),
        ).otherwise(F.struct(total.alias("total"), rows.alias("rows"), acc["paid"].alias("paid")))

    folded = per_merchant.select("merchant_id", F.aggregate(days, init, step)["paid"].alias("paid"))
    return folded.select("merchant_id", F.explode("paid").alias("p")).select(
        F.col("p.run_date").alias("run_date"),
        "merchant_id",
        F.col("p.settle_cents").alias("settle_cents"),
        F.col("p.txn_count").alias("txn_count"),
    )


def replay_batches(payments: DataFrame, merchants: DataFrame, settings, offset: int) -> DataFrame:
    """Every date's settlement batch, numbered across dates in date order from ``offset``.

    Within a date, credits in merchant order, then the debit. Returns the settlement columns
    plus ``seq``, ``run_date`` and ``file_name``.
    """
    org = settings.organisation
    variables = settings.variables
    per_date = payments.groupBy("run_date").agg(F.count(F.lit(1)).alias("_m"), F.sum("settle_cents").alias("_total"))
    fits = F.when(F.col("_m") >= MAX_RECORDS, F.raise_error(F.lit("bank file exceeds 999999 records"))).otherwise(F.lit(True))
    per_date = per_date.filter(fits)
    # One row per run date: a bounded window over the range.
    earlier = Window.orderBy("run_date").rowsBetween(Window.unboundedPreceding, -1)
    bases = per_date.select(
        "run_date", "_m", "_total", (F.lit(offset) + F.coalesce(F.sum(F.col("_m") + 1).over(earlier), F.lit(0))).alias("_base")
    )
    seq = F.row_number().over(Window.partitionBy("run_date").orderBy("merchant_id")).cast("long")
    credits = payments.join(merchants, "merchant_id").join(F.broadcast(bases), "run_date").withColumn("seq", seq)
    created = F.timestamp_seconds(F.unix_date(F.col("run_date")).cast("long") * 86400 + RUN_HOUR * 3600)

    def number(counter):
        checked = F.when(counter > MAX_COUNTER, F.raise_error(F.lit("lodgement counter exceeds 7 digits"))).otherwise(counter)
        return F.concat(F.date_format("run_date", "yyyyMMdd"), F.lpad(checked.cast("string"), 7, "0"))

    credit_rows = credits.select(
        F.lit(RECORD_TYPE).cast("int").alias("record_type"),
        "bsb",
        "account_nr",
        F.lit(CREDIT_CODE).cast("int").alias("tran_code"),
        F.col("settle_cents").cast("long").alias("settle_cents"),
        "merchant_id",
        F.substring("account_title", 1, 32).alias("account_title"),
        F.lit(CREDIT_FLAG).alias("bank_flag"),
        number(F.col("_base") + F.col("seq")).alias("lodgement_nr"),
        F.lit(variables["TRACE"]).alias("trace"),
        F.lit(variables["REMITTER"]).alias("remitter"),
        F.lit(variables["GST"]).alias("gst"),
        created.alias("created_ts"),
        "seq",
        "run_date",
    )
    debit_rows = bases.select(
        F.lit(RECORD_TYPE).cast("int").alias("record_type"),
        F.lit(org.bsb).alias("bsb"),
        F.lit(org.account_nr).alias("account_nr"),
        F.lit(DEBIT_CODE).cast("int").alias("tran_code"),
        F.col("_total").cast("long").alias("settle_cents"),
        F.lit(int(org.org_id)).cast("long").alias("merchant_id"),
        F.lit(org.account_title[:32] if org.account_title else None).cast("string").alias("account_title"),
        F.lit(DEBIT_FLAG).alias("bank_flag"),
        number(F.col("_base") + F.col("_m") + 1).alias("lodgement_nr"),
        F.lit(variables["TRACE"]).alias("trace"),
        F.lit(variables["REMITTER"]).alias("remitter"),
        F.lit(variables["GST"]).alias("gst"),
        created.alias("created_ts"),
        (F.col("_m") + 1).cast("long").alias("seq"),
        "run_date",
    )
    batch = credit_rows.unionByName(debit_rows)
    return batch.withColumn("file_name", bank_file_name_col(F.col("run_date")))
