"""Audit views over the feed, the ledger and the settlement history.

Every view aggregates before it joins where it can: per-terminal or per-day partial sums are
small, so the joins that follow move little data and a hot terminal or merchant costs one
partial row per task rather than one row per transaction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faresettle.functions.dates import as_date, dates_between, utc_date, utc_instant
from faresettle.functions.text import format_bsb
from faresettle.operators.attribution import lacking, pending_transactions, terminal_owners
from faresettle.operators.ingest import in_key_range
from faresettle.operators.settle import CREDIT_CODE, CREDIT_FLAG, DEBIT_CODE
from faresettle.session import checkpointed

import datetime as dt


def _day(c: str) -> F.Column:
    return utc_date(F.col(c))


def feed_quality(feed: DataFrame, ledger: DataFrame, terminals: DataFrame) -> DataFrame:
    """Per UTC download day: volume, copies, known keys, unknown terminals, gaps, lateness, errors."""
    f = feed.withColumn("download_date", _day("download_ts"))
    late = F.col("txn_ts").isNotNull() & (F.datediff(F.col("download_date"), _day("txn_ts")) >= 2)
    rows = f.groupBy("download_date").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count(F.when(F.col("card_id").isNull(), 1)).alias("null_card"),
        F.count(F.when(F.col("txn_ts").isNull(), 1)).alias("null_txn_ts"),
        F.count(F.when(F.col("amount_cents").isNull(), 1)).alias("null_amount"),
        F.count(F.when(late, 1)).alias("late_rows"),
        F.count(F.when(~F.col("status").eqNullSafe(F.lit("A")), 1)).alias("error_rows"),
    )
    per_terminal = f.groupBy("download_date", "terminal_id").agg(F.count(F.lit(1)).alias("_n"))
    unknown = (
        lacking(per_terminal, terminals, "terminal_id")
        .groupBy("download_date")
        .agg(F.sum("_n").alias("unknown_terminal"))
    )
    keys = f.select("download_date", "txn_nr").distinct()
    known_keys = in_key_range(ledger.select("txn_nr"), feed).withColumn("_known", F.lit(1))
    txns = keys.join(known_keys, "txn_nr", "left").groupBy("download_date").agg(
        F.count(F.lit(1)).alias("distinct_txn"), F.count("_known").alias("known_txn")
    )
    out = rows.join(txns, "download_date", "left").join(unknown, "download_date", "left")
    return out.select(
        "download_date",
        "row_count",
        "distinct_txn",
        (F.col("row_count") - F.col("distinct_txn")).alias("copy_rows"),
        "known_txn",
        F.coalesce(F.col("unknown_terminal"), F.lit(0)).cast("long").alias("unknown_terminal"),
        "null_card",
        "null_txn_ts",
        "null_amount",
        "late_rows",
        "error_rows",
    )


FEED_QUALITY_SQL = """
WITH f AS (SELECT *, CAST(timezone('UTC', download_ts) AS DATE) AS download_date FROM card_feed)
SELECT download_date,
       count(*) AS row_count,
       count(DISTINCT txn_nr) AS distinct_txn,
       count(*) - count(DISTINCT txn_nr) AS copy_rows,
       count(DISTINCT CASE WHEN txn_nr IN (SELECT txn_nr FROM txn_ledger) THEN txn_nr END) AS known_txn,
       count(*) FILTER (WHERE terminal_id NOT IN (SELECT terminal_id FROM terminal_map)) AS unknown_terminal,
       count(*) FILTER (WHERE card_id IS NULL) AS null_card,
       count(*) FILTER (WHERE txn_ts IS NULL) AS null_txn_ts,
       count(*) FILTER (WHERE amount_cents IS NULL) AS null_amount,
       count(*) FILTER (WHERE txn_ts IS NOT NULL
                        AND download_date - CAST(timezone('UTC', txn_ts) AS DATE) >= 2) AS late_rows,
       count(*) FILTER (WHERE status IS DISTINCT FROM 'A') AS error_rows
FROM f GROUP BY download_date
"""


def late_downloads(feed: DataFrame) -> DataFrame:
    """Transactions and cents by whole UTC days between use and download, copies collapsed."""
    txns = feed.select("txn_nr", "download_ts", "txn_ts", "amount_cents").dropDuplicates()
    return (
        txns.filter(F.col("txn_ts").isNotNull())
        .groupBy(F.datediff(_day("download_ts"), _day("txn_ts")).alias("lag_days"))
        .agg(
            F.count(F.lit(1)).alias("txn_count"),
            F.coalesce(F.sum("amount_cents"), F.lit(0)).cast("long").alias("amount_cents"),
        )
    )


LATE_DOWNLOADS_SQL = """
WITH t AS (SELECT DISTINCT txn_nr, download_ts, txn_ts, amount_cents FROM card_feed WHERE txn_ts IS NOT NULL)
SELECT CAST(CAST(timezone('UTC', download_ts) AS DATE) - CAST(timezone('UTC', txn_ts) AS DATE) AS INTEGER) AS lag_days,
       count(*) AS txn_count, CAST(coalesce(sum(amount_cents), 0) AS BIGINT) AS amount_cents
FROM t GROUP BY 1
"""


def cents_conservation(ledger: DataFrame, terminals: DataFrame, merchants: DataFrame, settlements: DataFrame) -> DataFrame:
    """One row: ledger cents split into settled and pending, unattributable cents, money credited."""
    settled = F.col("lodgement_nr").isNotNull()
    ledger_part = ledger.agg(
        F.sum("amount_cents").alias("ledger_cents"),
        F.sum(F.when(settled, F.col("amount_cents"))).alias("settled_cents"),
        F.sum(F.when(~settled, F.col("amount_cents"))).alias("pending_cents"),
    )
    per_terminal = pending_transactions(ledger).groupBy("terminal_id").agg(F.sum("amount_cents").alias("_c"))
    unattributed_part = lacking(per_terminal, terminal_owners(terminals, merchants), "terminal_id").agg(
        F.sum("_c").alias("unattributed_cents")
    )
    history_part = settlements.agg(
        F.sum(F.when(F.col("tran_code") == CREDIT_CODE, F.col("settle_cents"))).alias("credited_cents"),
        F.sum(F.when(F.col("tran_code") == DEBIT_CODE, F.col("settle_cents"))).alias("debited_cents"),
    )
    parts = ledger_part.unionByName(unattributed_part, allowMissingColumns=True).unionByName(history_part, allowMissingColumns=True)
    names = ["ledger_cents", "settled_cents", "pending_cents", "unattributed_cents", "credited_cents", "debited_cents"]
    return parts.agg(*[F.coalesce(F.max(n), F.lit(0)).cast("long").alias(n) for n in names])


CENTS_CONSERVATION_SQL = """
SELECT
  CAST(coalesce((SELECT sum(amount_cents) FROM txn_ledger), 0) AS BIGINT) AS ledger_cents,
  CAST(coalesce((SELECT sum(amount_cents) FROM txn_ledger WHERE lodgement_nr IS NOT NULL), 0) AS BIGINT) AS settled_cents,
  CAST(coalesce((SELECT sum(amount_cents) FROM txn_ledger WHERE lodgement_nr IS NULL), 0) AS BIGINT) AS pending_cents,
  CAST(coalesce((SELECT sum(l.amount_cents) FROM txn_ledger l
                 WHERE l.lodgement_nr IS NULL AND NOT EXISTS (
                   SELECT 1 FROM terminal_map t JOIN merchant_accounts m ON t.merchant_id = m.merchant_id
                   WHERE t.terminal_id = l.terminal_id)), 0) AS BIGINT) AS unattributed_cents,
  CAST(coalesce((SELECT sum(settle_cents) FROM settlement_history WHERE tran_code = 50), 0) AS BIGINT) AS credited_cents,
  CAST(coalesce((SELECT sum(settle_cents) FROM settlement_history WHERE tran_code = 13), 0) AS BIGINT) AS debited_cents
"""


def _credits(settlements: DataFrame) -> DataFrame:
    return settlements.filter(F.col("bank_flag") == CREDIT_FLAG)


def lodgement_reconciliation(ledger: DataFrame, settlements: DataFrame) -> DataFrame:
    """Each lodgement number's stamped rows against its credit record."""
    stamped = (
        ledger.filter(F.col("lodgement_nr").isNotNull())
        .groupBy("lodgement_nr")
        .agg(F.count(F.lit(1)).alias("stamped_rows"), F.sum("amount_cents").alias("stamped_cents"))
    )
    credits = _credits(settlements).select("lodgement_nr", F.col("settle_cents").alias("credit_cents"), F.lit(True).alias("_credit"))
    joined = stamped.join(credits, "lodgement_nr", "full")
    status = (
        F.when(F.col("_credit").isNull(), F.lit("no_credit"))
        .when(F.col("stamped_rows").isNull(), F.lit("no_rows"))
        .when(F.col("stamped_cents") == F.col("credit_cents"), F.lit("match"))
        .otherwise(F.lit("mismatch"))
    )
    return joined.select(
        "lodgement_nr",
        F.coalesce(F.col("stamped_rows"), F.lit(0)).cast("long").alias("stamped_rows"),
        "stamped_cents",
        "credit_cents",
        status.alias("status"),
    )


LODGEMENT_RECONCILIATION_SQL = """
WITH s AS (SELECT lodgement_nr, count(*) AS stamped_rows, CAST(sum(amount_cents) AS BIGINT) AS stamped_cents
           FROM txn_ledger WHERE lodgement_nr IS NOT NULL GROUP BY lodgement_nr),
c AS (SELECT lodgement_nr, settle_cents AS credit_cents FROM settlement_history WHERE bank_flag = ' F ')
SELECT coalesce(s.lodgement_nr, c.lodgement_nr) AS lodgement_nr,
       coalesce(s.stamped_rows, 0) AS stamped_rows, s.stamped_cents, c.credit_cents,
       CASE WHEN c.lodgement_nr IS NULL THEN 'no_credit'
            WHEN s.lodgement_nr IS NULL THEN 'no_rows'
            WHEN s.stamped_cents = c.credit_cents THEN 'match' ELSE 'mismatch' END AS status
FROM s FULL OUTER JOIN c ON s.lodgement_nr = c.lodgement_nr
"""


def lodgement_transactions(ledger: DataFrame, settlements: DataFrame) -> DataFrame:
    """Remittance detail: each stamped ledger row with the credit that paid it."""
    credits = _credits(settlements).select(
        "lodgement_nr",
        F.col("merchant_id").alias("credit_merchant_id"),
        F.col("settle_cents").alias("credit_cents"),
        _day("created_ts").alias("credit_date"),
    )
    return (
        ledger.filter(F.col("lodgement_nr").isNotNull())
        .select("txn_nr", "lodgement_nr", "txn_ts", "terminal_id", "card_id", "amount_cents")
        .join(credits, "lodgement_nr", "left")
        .select("txn_nr", "lodgement_nr", "txn_ts", "terminal_id", "card_id", "amount_cents", "credit_merchant_id", "credit_cents", "credit_date")
    )


LODGEMENT_TRANSACTIONS_SQL = """
SELECT l.txn_nr, l.lodgement_nr, l.txn_ts, l.terminal_id, l.card_id, l.amount_cents,
       c.merchant_id AS credit_merchant_id, c.settle_cents AS credit_cents,
       CAST(timezone('UTC', c.created_ts) AS DATE) AS credit_date
FROM txn_ledger l
LEFT JOIN (SELECT * FROM settlement_history WHERE bank_flag = ' F ') c ON l.lodgement_nr = c.lodgement_nr
WHERE l.lodgement_nr IS NOT NULL
"""


def settlement_balance_check(settlements: DataFrame) -> DataFrame:
    """Per UTC day of the settlement history: credits against debits."""
    code = F.col("tran_code")
    out = settlements.groupBy(_day("created_ts").alias("created_date")).agg(
        F.coalesce(F.sum(F.when(code == CREDIT_CODE, F.col("settle_cents"))), F.lit(0)).cast("long").alias("credit_cents"),
        F.coalesce(F.sum(F.when(code == DEBIT_CODE, F.col("settle_cents"))), F.lit(0)).cast("long").alias("debit_cents"),
        F.count(F.when(code == CREDIT_CODE, 1)).alias("credit_rows"),
        F.count(F.when(code == DEBIT_CODE, 1)).alias("debit_rows"),
        F.count(F.when(code.isNull(), 1)).alias("uncoded_rows"),
        F.count(F.when(F.col("settle_cents").isNull(), 1)).alias("null_amount_rows"),
    )
    return out.withColumn("balanced", F.col("credit_cents") == F.col("debit_cents"))


SETTLEMENT_BALANCE_CHECK_SQL = """
SELECT CAST(timezone('UTC', created_ts) AS DATE) AS created_date,
       CAST(coalesce(sum(settle_cents) FILTER (WHERE tran_code = 50), 0) AS BIGINT) AS credit_cents,
       CAST(coalesce(sum(settle_cents) FILTER (WHERE tran_code = 13), 0) AS BIGINT) AS debit_cents,
       count(*) FILTER (WHERE tran_code = 50) AS credit_rows,
       count(*) FILTER (WHERE tran_code = 13) AS debit_rows,
       count(*) FILTER (WHERE tran_code IS NULL) AS uncoded_rows,
       count(*) FILTER (WHERE settle_cents IS NULL) AS null_amount_rows,
       coalesce(sum(settle_cents) FILTER (WHERE tran_code = 50), 0) = coalesce(sum(settle_cents) FILTER (WHERE tran_code = 13), 0) AS balanced
FROM settlement_history GROUP BY 1
"""


def merchant_pending_balances(ledger: DataFrame, terminals: DataFrame, merchants: DataFrame, minimum_cents: int) -> DataFrame:
    """Every merchant's unsettled carry-forward balance, and whether it is due."""
    per_terminal = (
        pending_transactions(ledger)
        .groupBy("terminal_id")
        .agg(F.sum("amount_cents").alias("_c"), F.count(F.lit(1)).alias("_n"), F.min("download_ts").alias("_d"))
    )
    per_merchant = (
        per_terminal.join(terminal_owners(terminals, merchants), "terminal_id")
        .groupBy("merchant_id")
        .agg(F.sum("_c").alias("_c"), F.sum("_n").alias("_n"), F.min("_d").alias("oldest_download_ts"))
    )
    pending = F.coalesce(F.col("_c"), F.lit(0)).cast("long")
    return merchants.select("merchant_id").join(per_merchant, "merchant_id", "left").select(
        "merchant_id",
        pending.alias("pending_cents"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("pending_rows"),
        "oldest_download_ts",
        (pending > F.lit(minimum_cents)).alias("due"),
    )


MERCHANT_PENDING_BALANCES_SQL = """
WITH p AS (
  SELECT t.merchant_id, sum(l.amount_cents) AS c, count(*) AS n, min(l.download_ts) AS d
  FROM txn_ledger l JOIN terminal_map t ON l.terminal_id = t.terminal_id
  WHERE l.lodgement_nr IS NULL GROUP BY t.merchant_id
)
SELECT m.merchant_id, CAST(coalesce(p.c, 0) AS BIGINT) AS pending_cents, coalesce(p.n, 0) AS pending_rows,
       p.d AS oldest_download_ts, coalesce(p.c, 0) > 20000 AS due
FROM merchant_accounts m LEFT JOIN p ON m.merchant_id = p.merchant_id
"""


def merchant_payment_history(settlements: DataFrame) -> DataFrame:
    """What each merchant was credited per UTC calendar month."""
    return (
        _credits(settlements)
        .groupBy("merchant_id", F.trunc(_day("created_ts"), "month").alias("pay_month"))
        .agg(
            F.count(F.lit(1)).alias("credits"),
            F.coalesce(F.sum("settle_cents"), F.lit(0)).cast("long").alias("paid_cents"),
            F.min("created_ts").alias("first_paid_ts"),
            F.max("created_ts").alias("last_paid_ts"),
        )
    )


MERCHANT_PAYMENT_HISTORY_SQL = """
SELECT merchant_id, CAST(date_trunc('month', CAST(timezone('UTC', created_ts) AS DATE)) AS DATE) AS pay_month,
       count(*) AS credits, CAST(coalesce(sum(settle_cents), 0) AS BIGINT) AS paid_cents,
       min(created_ts) AS first_paid_ts, max(created_ts) AS last_paid_ts
FROM settlement_history WHERE bank_flag = ' F '
GROUP BY 1, 2
"""


def terminal_merchant_integrity(terminals: DataFrame, merchants: DataFrame, ledger: DataFrame, feed: DataFrame) -> DataFrame:
    """Orphan terminals, idle merchants and unknown terminals named by transactions."""
    orphans = terminals.join(merchants.select("merchant_id"), "merchant_id", "left_anti").select(
        F.lit("orphan_terminal").alias("kind"), F.col("terminal_id").alias("item"), F.lit(0).cast("long").alias("txn_count")
    )
    idle = merchants.join(terminals.select("merchant_id"), "merchant_id", "left_anti").select(
        F.lit("idle_merchant").alias("kind"), F.col("merchant_id").cast("string").alias("item"), F.lit(0).cast("long").alias("txn_count")
    )
    named = (
        ledger.groupBy("terminal_id").agg(F.count(F.lit(1)).alias("_n"))
        .unionByName(feed.groupBy("terminal_id").agg(F.count(F.lit(1)).alias("_n")))
        .groupBy("terminal_id")
        .agg(F.sum("_n").alias("_n"))
    )
    unknown = lacking(named, terminals, "terminal_id").select(
        F.lit("unknown_terminal").alias("kind"), F.col("terminal_id").alias("item"), F.col("_n").cast("long").alias("txn_count")
    )
    return orphans.unionByName(idle).unionByName(unknown)


TERMINAL_MERCHANT_INTEGRITY_SQL = """
SELECT 'orphan_terminal' AS kind, terminal_id AS item, CAST(0 AS BIGINT) AS txn_count
FROM terminal_map WHERE merchant_id NOT IN (SELECT merchant_id FROM merchant_accounts)
UNION ALL
SELECT 'idle_merchant', CAST(merchant_id AS VARCHAR), 0
FROM merchant_accounts WHERE merchant_id NOT IN (SELECT merchant_id FROM terminal_map)
UNION ALL
SELECT 'unknown_terminal', terminal_id, count(*)
FROM (SELECT terminal_id FROM txn_ledger UNION ALL SELECT terminal_id FROM card_feed) n
WHERE terminal_id NOT IN (SELECT terminal_id FROM terminal_map)
GROUP BY terminal_id
"""


def created_between(settlements: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Settlement records created on the UTC days from ``start`` to ``end``."""
    created = F.col("created_ts")
    return settlements.filter((created >= utc_instant(start)) & (created < utc_instant(end + dt.timedelta(days=1))))


def ranked_by_day(settlements: DataFrame) -> DataFrame:
    """Settlement records with ``report_date``, their UTC day, and ``line_order``, their rank in it by lodgement number.

    Each range of lodgement numbers is ranked on its own and starts after the day's records in the ranges
    before it, so no task gets a whole day. Records without a time belong to no day and are left out.
    """
    dated = settlements.withColumn("report_date", _day("created_ts")).repartitionByRange("report_date", "lodgement_nr")
    rows = checkpointed(dated.withColumn("_range", F.spark_partition_id()))
    earlier = Window.partitionBy("report_date").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # Ranges follow the days, so there are at most as many rows as partitions and days together.
    starts = rows.groupBy("report_date", "_range").agg(F.count(F.lit(1)).alias("_n")).select(
        "report_date", "_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start")
    )
    rank = F.row_number().over(Window.partitionBy("report_date", "_range").orderBy("lodgement_nr"))
    return rows.withColumn("_rank", rank).join(F.broadcast(starts), ["report_date", "_range"]).select(
        "report_date",
        "lodgement_nr",
        "merchant_id",
        "tran_code",
        "settle_cents",
        "bsb",
        "account_nr",
        F.substring("account_title", 1, 29).alias("account_title"),
        (F.col("_start") + F.col("_rank")).cast("long").alias("line_order"),
    )


def settlements_on_date(settlements: DataFrame, report_date) -> DataFrame:
    """Settlement records created on one UTC day, ranked by lodgement number."""
    day = as_date(report_date)
    return ranked_by_day(created_between(settlements, day, day)).drop("report_date")


def summary_lines(ranked: DataFrame, days: DataFrame) -> DataFrame:
    """What the banking summary of every date in ``days`` shows: its records in order, then its totals.

    ``ranked`` comes from :func:`ranked_by_day` and holds no other dates. Code 50 is a credit; any other
    code, NULL included, is a debit. A date without records has just its totals, both 0.
    """
    credit = F.col("tran_code").eqNullSafe(F.lit(CREDIT_CODE))
    records = ranked.select(
        "report_date",
        "line_order",
        F.when(credit, "credit").otherwise("debit").alias("line_kind"),
        F.when(credit, F.col("merchant_id")).alias("merchant_id"),
        "account_title",
        F.concat_ws("", format_bsb(F.col("bsb")), F.col("account_nr")).alias("account"),
        F.when(~credit, F.col("settle_cents")).alias("debit_cents"),
        F.when(credit, F.col("settle_cents")).alias("credit_cents"),
    )
    sums = records.groupBy("report_date").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("debit_cents").alias("_debit"), F.sum("credit_cents").alias("_credit")
    )
    totals = days.join(sums, "report_date", "left").select(
        "report_date",
        (F.coalesce(F.col("_n"), F.lit(0)) + 1).cast("long").alias("line_order"),
        F.lit("total").alias("line_kind"),
        F.lit(None).cast("long").alias("merchant_id"),
        F.lit(None).cast("string").alias("account_title"),
        F.lit(None).cast("string").alias("account"),
        F.coalesce(F.col("_debit"), F.lit(0)).cast("long").alias("debit_cents"),
        F.coalesce(F.col("_credit"), F.lit(0)).cast("long").alias("credit_cents"),
    )
    return records.unionByName(totals)


SETTLEMENTS_ON_DATE_SQL = """
SELECT lodgement_nr, merchant_id, tran_code, settle_cents, bsb, account_nr,
       substr(account_title, 1, 29) AS account_title,
       row_number() OVER (ORDER BY lodgement_nr) AS line_order
FROM settlement_history
WHERE created_ts >= TIMESTAMPTZ '2025-11-14 00:00:00+00' AND created_ts < TIMESTAMPTZ '2025-11-15 00:00:00+00'
"""


def summary_totals(spark: SparkSession, settlements: DataFrame, start, end) -> DataFrame:
    """Per date: debit and credit totals as the banking summary prints them, and record count."""
    start, end = as_date(start), as_date(end)
    days = dates_between(spark, start, end, "report_date")
    credit = F.col("tran_code") == CREDIT_CODE
    per_day = created_between(settlements, start, end).groupBy(_day("created_ts").alias("report_date")).agg(
        F.sum(F.when(credit, F.col("settle_cents"))).alias("_credit"),
        F.sum(F.when(~credit | F.col("tran_code").isNull(), F.col("settle_cents"))).alias("_debit"),
        F.count(F.lit(1)).alias("_records"),
    )
    return days.join(per_day, "report_date", "left").select(
        "report_date",
        F.coalesce(F.col("_debit"), F.lit(0)).cast("long").alias("debit_cents"),
        F.coalesce(F.col("_credit"), F.lit(0)).cast("long").alias("credit_cents"),
        F.coalesce(F.col("_records"), F.lit(0)).cast("long").alias("records"),
    )


SUMMARY_TOTALS_SQL = """
WITH d AS (SELECT CAST(x AS DATE) AS report_date FROM range(TIMESTAMP '2025-11-01', TIMESTAMP '2025-12-01', INTERVAL 1 DAY) t(x)),
s AS (SELECT CAST(timezone('UTC', created_ts) AS DATE) AS report_date,
             sum(settle_cents) FILTER (WHERE tran_code = 50) AS credit,
             sum(settle_cents) FILTER (WHERE tran_code IS DISTINCT FROM 50) AS debit,
             count(*) AS records
      FROM settlement_history GROUP BY 1)
SELECT d.report_date, CAST(coalesce(s.debit, 0) AS BIGINT) AS debit_cents,
       CAST(coalesce(s.credit, 0) AS BIGINT) AS credit_cents, coalesce(s.records, 0) AS records
FROM d LEFT JOIN s ON d.report_date = s.report_date
"""


def amount_mismatches(ledger: DataFrame) -> DataFrame:
    """Ledger rows whose new balance is not the old balance minus the amount.

    The balance-chain check compares a row only with its neighbour; this one checks each row
    on its own. Rows with a NULL balance or amount cannot be checked and are left out.
    """
    expected = F.col("old_cents") - F.col("amount_cents")
    return (
        ledger.filter(F.col("old_cents").isNotNull() & F.col("amount_cents").isNotNull() & F.col("new_cents").isNotNull())
        .filter(F.col("new_cents") != expected)
        .select(
            "txn_nr",
            "card_id",
            "txn_ts",
            "terminal_id",
            "old_cents",
            "amount_cents",
            "new_cents",
            expected.alias("expected_new_cents"),
            (F.col("new_cents") - expected).alias("difference_cents"),
            "lodgement_nr",
        )
    )


AMOUNT_MISMATCHES_SQL = """
SELECT txn_nr, card_id, txn_ts, terminal_id, old_cents, amount_cents, new_cents,
       old_cents - amount_cents AS expected_new_cents,
       new_cents - (old_cents - amount_cents) AS difference_cents, lodgement_nr
FROM txn_ledger
WHERE old_cents IS NOT NULL AND amount_cents IS NOT NULL AND new_cents IS NOT NULL
  AND new_cents <> old_cents - amount_cents
"""
