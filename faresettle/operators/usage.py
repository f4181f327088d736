"""What the scheme's cards and terminals did day by day: money held on cards, and terminals that fell silent."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faresettle.functions.dates import utc_date
from faresettle.operators.ingest import FULL_LEDGER_SQL

#: A silence is reported if this many transactions would normally have fallen into it.
EXPECTED_TXN = 8


def card_float(ledger: DataFrame) -> DataFrame:
    """Per UTC date: cards used so far, the money they hold at its end, and what changed it.

    A day's change is summed from the cards used on it, each with its closing balance of that day and of its
    last one before; cards that rest keep theirs. So the work follows the rows and not cards times days.
    """
    rows = ledger.filter(F.col("card_id").isNotNull() & F.col("txn_ts").isNotNull() & F.col("new_cents").isNotNull())
    order = F.struct("txn_ts", "txn_nr")
    amount = F.col("amount_cents")
    days = rows.groupBy("card_id", utc_date(F.col("txn_ts")).alias("day")).agg(
        F.max_by("new_cents", order).alias("_close"),
        F.min_by(F.struct(F.coalesce("old_cents", F.lit(0)).alias("old")), order)["old"].alias("_open"),
        F.sum(F.greatest(-amount, F.lit(0))).alias("_loaded"),
        F.sum(F.greatest(amount, F.lit(0))).alias("_spent"),
    )
    before = F.lag("_close").over(Window.partitionBy("card_id").orderBy("day"))
    days = days.withColumn("_before", before)
    new, held = F.col("_before").isNull(), F.coalesce("_before", F.lit(0))
    total = lambda value: F.coalesce(F.sum(value), F.lit(0)).cast("long")
    changes = days.groupBy("day").agg(
        F.count(F.when(new, 1)).alias("_cards"),
        total(F.col("_close") - held).alias("_change"),
        total(F.least("_close", F.lit(0)) - F.least(held, F.lit(0))).alias("_overdrawn"),
        total(F.when(new, F.col("_open"))).alias("opening_cents"),
        total("_loaded").alias("loaded_cents"),
        total("_spent").alias("spent_cents"),
    )
    # One row per date.
    so_far = lambda name: F.sum(name).over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0))
    return changes.select(
        "day",
        so_far("_cards").alias("cards"),
        so_far("_change").alias("float_cents"),
        so_far("_overdrawn").alias("overdrawn_cents"),
        "opening_cents",
        "loaded_cents",
        "spent_cents",
        (F.col("_change") - F.col("opening_cents") - F.col("loaded_cents") + F.col("spent_cents")).alias("unexplained_cents"),
    )


CARD_FLOAT_SQL = f"""
WITH r AS (SELECT *, CAST(txn_ts AS DATE) AS day FROM ({FULL_LEDGER_SQL}) f WHERE card_id IS NOT NULL AND txn_ts IS NOT NULL AND new_cents IS NOT NULL),
d AS (SELECT DISTINCT day FROM r),
held AS (
  SELECT d.day, r.card_id, arg_max(r.new_cents, (r.txn_ts, r.txn_nr)) AS balance
  FROM d JOIN r ON r.day <= d.day GROUP BY ALL
), f AS (SELECT day, count(*) AS cards, sum(balance) AS float_cents, sum(least(balance, 0)) AS overdrawn FROM held GROUP BY day),
firsts AS (SELECT day, coalesce(old_cents, 0) AS old FROM r QUALIFY row_number() OVER (PARTITION BY card_id ORDER BY txn_ts, txn_nr) = 1),
o AS (SELECT day, sum(old) AS opening FROM firsts GROUP BY day),
m AS (SELECT day, coalesce(sum(-amount_cents) FILTER (amount_cents < 0), 0) AS loaded, coalesce(sum(amount_cents) FILTER (amount_cents > 0), 0) AS spent FROM r GROUP BY day)
SELECT day, cards, CAST(float_cents AS BIGINT), CAST(overdrawn AS BIGINT), CAST(coalesce(opening, 0) AS BIGINT), CAST(loaded AS BIGINT), CAST(spent AS BIGINT),
       CAST(float_cents - coalesce(lag(float_cents) OVER (ORDER BY day), 0) - coalesce(opening, 0) - loaded + spent AS BIGINT)
FROM f JOIN m USING (day) LEFT JOIN o USING (day)
"""


def terminal_outages(ledger: DataFrame, terminals: DataFrame) -> DataFrame:
    """Silences of terminals in which ``EXPECTED_TXN`` or more of their transactions would normally have fallen.

    What is normal follows from all terminals: a silence is expected to miss the terminal's share of all rows
    inside it, so nights count for little. Rows before each second are counted once for the whole scheme, a
    day at a time, and a silence takes the difference of two such counts. A terminal's row before its first
    use doesn't exist, so that time is no silence; the last silence lasts to the end of the data.
    """
    owners = terminals.groupBy("terminal_id").agg(F.min("merchant_id").alias("merchant_id"))
    # One row for each terminal and second, however busy both are.
    used = ledger.filter(F.col("txn_ts").isNotNull()).groupBy("terminal_id", "txn_ts").agg(F.count(F.lit(1)).alias("_n")).join(owners, "terminal_id")
    seconds = used.groupBy("txn_ts").agg(F.sum("_n").alias("_n")).withColumn("_day", utc_date(F.col("txn_ts")))
    up_to = lambda w: w.rowsBetween(Window.unboundedPreceding, 0)
    days = seconds.groupBy("_day").agg(F.sum("_n").alias("_in_day")).select(
        "_day", (F.sum("_in_day").over(up_to(Window.orderBy("_day"))) - F.col("_in_day")).alias("_earlier"), F.sum("_in_day").over(Window.partitionBy()).alias("_all")
    )
    counted = seconds.withColumn("_so_far", F.sum("_n").over(up_to(Window.partitionBy("_day").orderBy("txn_ts")))).join(days, "_day").select(
        "txn_ts", (F.col("_earlier") + F.col("_so_far")).alias("_through"), (F.col("_earlier") + F.col("_so_far") - F.col("_n")).alias("_before"), "_all"
    )
    own = used.groupBy("terminal_id").agg(F.sum("_n").alias("_own"))
    following = Window.partitionBy("terminal_id").orderBy("txn_ts")
    silences = used.drop("_n").join(counted, "txn_ts").select(
        "*", F.lead("txn_ts").over(following).alias("silent_to"), F.lead("_before").over(following).alias("_until")
    )
    inside = F.coalesce("_until", "_all") - F.col("_through")
    missed = F.col("_own").cast("decimal(19,0)") * inside.cast("decimal(19,0)")
    return silences.join(own, "terminal_id").filter(missed >= EXPECTED_TXN * F.col("_all")).select(
        "terminal_id", F.col("txn_ts").alias("silent_from"), "silent_to", "merchant_id", (missed.cast("double") / F.col("_all")).alias("expected_txn")
    )


TERMINAL_OUTAGES_SQL = f"""
WITH r AS (SELECT f.terminal_id, f.txn_ts, t.merchant_id FROM ({FULL_LEDGER_SQL}) f JOIN terminal_map t ON t.terminal_id = f.terminal_id WHERE f.txn_ts IS NOT NULL),
s AS (
  SELECT terminal_id, merchant_id, txn_ts, lead(txn_ts) OVER (PARTITION BY terminal_id ORDER BY txn_ts) AS until
  FROM (SELECT DISTINCT * FROM r) d
), u AS (SELECT txn_ts, sum(count(*)) OVER (ORDER BY txn_ts) AS through, count(*) AS n FROM r GROUP BY txn_ts),
own AS (SELECT terminal_id, count(*) AS own FROM r GROUP BY 1), total AS (SELECT count(*) AS total FROM r),
x AS (
  SELECT s.*, own * (coalesce(e.through - e.n, total) - b.through) AS missed, total
  FROM s JOIN u b ON b.txn_ts = s.txn_ts LEFT JOIN u e ON e.txn_ts = s.until JOIN own USING (terminal_id), total
)
SELECT terminal_id, txn_ts AS silent_from, until AS silent_to, merchant_id, CAST(missed AS DOUBLE) / total AS expected_txn FROM x WHERE missed >= 8 * total
"""


def correction_adjustments(feed: DataFrame, ledger: DataFrame, owners: DataFrame) -> DataFrame:
    """Per merchant: what ignored corrections of its ledger rows would have changed in payments.

    ``owners`` names the merchant of each terminal. Rows that were paid tell what the merchant is owed, or
    has had too much; pending ones what its next payment will be off by.
    """
    versions = feed.select("txn_nr", F.col("amount_cents").alias("_amount"), F.col("status").alias("_status")).distinct()
    known = ledger.select("txn_nr", "terminal_id", "amount_cents", "status", F.col("lodgement_nr").isNotNull().alias("_paid"))
    corrected = known.join(versions, "txn_nr").filter(
        ~F.col("amount_cents").eqNullSafe(F.col("_amount")) | ~F.col("status").eqNullSafe(F.col("_status"))
    )
    cents = F.coalesce("amount_cents", F.lit(0))
    difference = F.coalesce("_amount", F.lit(0)) - cents
    withdrawn = F.col("_paid") & (F.col("status") == "A") & (F.col("_status") != "A")
    measures = {
        "paid": (F.col("_paid"), difference),
        "pending": (~F.col("_paid"), difference),
        "withdrawn": (withdrawn, cents),
    }
    # Per terminal first, so that a busy one reaches the join as a few rows.
    sums = [x for name, (which, value) in measures.items() for x in (F.count(F.when(which, 1)).alias(f"{name}_rows"), F.sum(F.when(which, value)).alias(f"{name}_cents"))]
    per_terminal = corrected.groupBy("terminal_id").agg(*sums)
    per_merchant = per_terminal.join(owners, "terminal_id").groupBy("merchant_id").agg(
        *[F.coalesce(F.sum(f"{name}_{unit}"), F.lit(0)).cast("long").alias(f"{name}_{unit}") for name in measures for unit in ("rows", "cents")]
    )
    return per_merchant.withColumnsRenamed({"paid_cents": "adjust_cents", "pending_cents": "pending_adjust_cents"})


CORRECTION_ADJUSTMENTS_SQL = """
WITH c AS (
  SELECT t.merchant_id, l.lodgement_nr IS NOT NULL AS paid, coalesce(f.amount_cents, 0) - coalesce(l.amount_cents, 0) AS diff,
         coalesce(l.amount_cents, 0) AS cents, l.status = 'A' AND f.status <> 'A' AS gone
  FROM (SELECT DISTINCT txn_nr, amount_cents, status FROM card_feed) f JOIN txn_ledger l USING (txn_nr)
  JOIN terminal_map t ON t.terminal_id = l.terminal_id JOIN merchant_accounts m ON m.merchant_id = t.merchant_id
  WHERE f.amount_cents IS DISTINCT FROM l.amount_cents OR f.status IS DISTINCT FROM l.status
)
SELECT merchant_id, count(*) FILTER (paid) AS paid_rows, CAST(coalesce(sum(diff) FILTER (paid), 0) AS BIGINT) AS adjust_cents,
       count(*) FILTER (NOT paid) AS pending_rows, CAST(coalesce(sum(diff) FILTER (NOT paid), 0) AS BIGINT) AS pending_adjust_cents,
       count(*) FILTER (paid AND gone) AS withdrawn_rows, CAST(coalesce(sum(cents) FILTER (paid AND gone), 0) AS BIGINT) AS withdrawn_cents
FROM c GROUP BY merchant_id
"""
