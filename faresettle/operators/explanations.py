"""What is behind a balance break: late rows, rows that could not be read properly, or missing money.

A card's chain breaks where a row opens with another balance than the row before it closed with. Often
the transactions in between just have not reached the ledger yet, or came without their card or time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faresettle.operators.alerts import CARD_ALERTS_SQL, card_alerts
from faresettle.operators.cards import CARD_BALANCES_SQL, card_balances, card_order
from faresettle.operators.ingest import FULL_LEDGER_SQL

CHAIN = ["card_id", "txn_nr", "txn_ts", "old_cents", "new_cents"]


def break_explanations(ledger: DataFrame, new_rows: DataFrame | None = None) -> DataFrame:
    """One row per balance break of ``ledger`` with its ``cause`` and the cents that remain unexplained.

    ``new_rows`` are those the ledger still lacks. They count as late for a break if they stand between it
    and the card's previous ledger row. Ledger and new rows are put in card order together with running
    totals of the new ones, so what lies between two ledger rows is a difference of totals, however many
    rows and breaks a card has.
    """
    return explained_breaks(ledger, new_rows).select("txn_nr", "card_id", "gap_cents", "late_rows", "late_cents", "cause", "open_cents")


def explained_breaks(ledger: DataFrame, new_rows: DataFrame | None = None) -> DataFrame:
    """The breaks of :func:`break_explanations` with the time and balances of their rows."""
    late = F.coalesce(F.col("amount_cents"), F.lit(0))
    zero = F.lit(0).cast("long")
    every = ledger.select(*CHAIN, zero.alias("late_rows"), zero.alias("late_cents"), F.lit(False).alias("_new"))
    if new_rows is not None:
        every = every.unionByName(new_rows.select(*CHAIN, F.lit(1).cast("long").alias("late_rows"), late.alias("late_cents"), F.lit(True).alias("_new")))
        placed = card_order(every, running=("late_rows", "late_cents")).filter(~F.col("_new"))
    else:
        placed = every.filter(F.col("card_id").isNotNull())
    totals = ["late_rows", "late_cents"]
    ordered = card_order(placed.select(*CHAIN, *totals), previous=("new_cents", "txn_nr", *totals))
    breaks = ordered.filter("is_break").select(
        "txn_nr",
        "card_id",
        "txn_ts",
        "old_cents",
        "prev_new_cents",
        (F.col("prev_new_cents") - F.col("old_cents")).alias("gap_cents"),
        *[(F.col(c) - F.col(f"prev_{c}")).alias(c) for c in totals],
        F.least("txn_nr", "prev_txn_nr").alias("_low"),
        F.greatest("txn_nr", "prev_txn_nr").alias("_high"),
    )
    return _with_cause(breaks, every)


def _with_cause(breaks: DataFrame, every: DataFrame) -> DataFrame:
    """``breaks`` with ``cause`` and ``open_cents``.

    A row without card or time that leads from one balance of a break to the other, with a number between
    those of its rows, fills the gap: it belongs there but could not be placed.
    """
    loose = every.filter(F.col("card_id").isNull() | F.col("txn_ts").isNull()).select(
        F.col("txn_nr").alias("_nr"), F.col("card_id").alias("_card"), F.col("old_cents").alias("_from"), F.col("new_cents").alias("_to")
    )
    fits = (
        (F.col("_from") == F.col("prev_new_cents"))
        & (F.col("_to") == F.col("old_cents"))
        & (F.col("_nr") > F.col("_low"))
        & (F.col("_nr") < F.col("_high"))
        & (F.col("_card").isNull() | (F.col("_card") == F.col("card_id")))
    )
    unread = breaks.join(loose, fits, "left_semi").select("txn_nr", F.lit(True).alias("_unread"))
    cause = (
        F.when(F.col("txn_ts").isNull(), "undated")
        .when((F.col("late_rows") > 0) & (F.col("late_cents") == F.col("gap_cents")), "late")
        .when(F.col("_unread"), "unread")
        .otherwise("open")
    )
    named = breaks.join(unread, "txn_nr", "left").withColumn("cause", cause)
    return named.withColumn("open_cents", F.when(F.col("cause") == "open", F.col("gap_cents") - F.col("late_cents")).otherwise(F.lit(0)))


def _explanations_sql(ledger: str, new_rows: str) -> str:
    return f"""
WITH led AS ({ledger}), new_rows AS ({new_rows}), every AS (SELECT * FROM led UNION ALL SELECT * FROM new_rows),
o AS (
  SELECT *, lag(txn_nr) OVER w AS p_nr, lag(txn_ts) OVER w AS p_ts, lag(new_cents) OVER w AS p_new
  FROM led WHERE card_id IS NOT NULL WINDOW w AS (PARTITION BY card_id ORDER BY txn_ts ASC NULLS LAST, txn_nr)
), b AS (SELECT * FROM o WHERE p_nr IS NOT NULL AND old_cents <> p_new),
between_rows AS (
  SELECT b.txn_nr, count(*) AS n, sum(coalesce(n.amount_cents, 0)) AS cents
  FROM b JOIN new_rows n ON n.card_id = b.card_id
   AND (n.txn_ts IS NULL, coalesce(n.txn_ts, TIMESTAMPTZ 'epoch'), n.txn_nr) > (b.p_ts IS NULL, coalesce(b.p_ts, TIMESTAMPTZ 'epoch'), b.p_nr)
   AND (n.txn_ts IS NULL, coalesce(n.txn_ts, TIMESTAMPTZ 'epoch'), n.txn_nr) < (b.txn_ts IS NULL, coalesce(b.txn_ts, TIMESTAMPTZ 'epoch'), b.txn_nr)
  GROUP BY 1
), c AS (
  SELECT b.txn_nr, b.card_id, b.txn_ts, b.old_cents, b.p_new, b.p_new - b.old_cents AS gap_cents,
         coalesce(r.n, 0) AS late_rows, CAST(coalesce(r.cents, 0) AS BIGINT) AS late_cents,
         CASE WHEN b.txn_ts IS NULL THEN 'undated'
              WHEN r.n > 0 AND r.cents = b.p_new - b.old_cents THEN 'late'
              WHEN EXISTS (SELECT 1 FROM every e WHERE (e.card_id IS NULL OR (e.card_id = b.card_id AND e.txn_ts IS NULL))
                           AND e.txn_nr > least(b.txn_nr, b.p_nr) AND e.txn_nr < greatest(b.txn_nr, b.p_nr)
                           AND e.old_cents = b.p_new AND e.new_cents = b.old_cents) THEN 'unread'
              ELSE 'open' END AS cause
  FROM b LEFT JOIN between_rows r ON r.txn_nr = b.txn_nr
)
"""


BREAK_EXPLANATIONS_SQL = _explanations_sql("SELECT * FROM txn_ledger", f"SELECT * FROM ({FULL_LEDGER_SQL}) f WHERE txn_nr NOT IN (SELECT txn_nr FROM txn_ledger)") + """
SELECT txn_nr, card_id, gap_cents, late_rows, late_cents, cause, CASE cause WHEN 'open' THEN gap_cents - late_cents ELSE 0 END AS open_cents
FROM c
"""


def suspicious_rows(full_ledger: DataFrame) -> DataFrame:
    """(card_id, txn_nr, txn_ts, kind, jump_cents): breaks that nothing explains (``break``) and card alerts (``alert``).

    ``jump_cents`` is how much higher the card opened than it had closed.
    """
    slim = full_ledger.select(*CHAIN, "amount_cents")
    breaks = explained_breaks(slim).filter("cause = 'open'").select(
        "card_id", "txn_nr", "txn_ts", F.lit("break").alias("kind"), (-F.col("gap_cents")).alias("jump_cents")
    )
    alerts = card_alerts(full_ledger).select("card_id", "txn_nr", "txn_ts", F.lit("alert").alias("kind"), F.lit(None).cast("long").alias("jump_cents"))
    return breaks.unionByName(alerts)


def fraud_cases(full_ledger: DataFrame, suspicious: DataFrame) -> DataFrame:
    """One row per card with :func:`suspicious_rows`: how many of each kind, the cents gained and lost, and its balance."""
    up = lambda sign: F.coalesce(F.sum(F.greatest(sign * F.col("jump_cents"), F.lit(0))), F.lit(0)).cast("long")
    cases = suspicious.groupBy("card_id").agg(
        F.count(F.when(F.col("kind") == "break", 1)).alias("breaks"),
        F.count(F.when(F.col("kind") == "alert", 1)).alias("alerts"),
        up(1).alias("gained_cents"),
        up(-1).alias("lost_cents"),
        F.min("txn_ts").alias("first_ts"),
    )
    return cases.join(card_balances(full_ledger).select("card_id", "balance_cents"), "card_id")


def case_histories(full_ledger: DataFrame, suspicious: DataFrame) -> DataFrame:
    """Every row of each card with suspicious ones, with its position in card order and its ``marks``."""
    marks = suspicious.groupBy("card_id", "txn_nr").agg(F.array_join(F.array_sort(F.collect_set("kind")), ",").alias("marks"))
    flagged = full_ledger.join(suspicious.select("card_id").distinct(), "card_id", "left_semi")
    return card_order(flagged).drop("prev_new_cents", "is_break").join(marks, ["card_id", "txn_nr"], "left")


FRAUD_CASES_SQL = _explanations_sql(FULL_LEDGER_SQL, "SELECT * FROM txn_ledger WHERE false") + f""",
a AS ({CARD_ALERTS_SQL}),
s AS (
  SELECT card_id, txn_ts, 1 AS b, 0 AS a, old_cents - p_new AS jump FROM c WHERE cause = 'open'
  UNION ALL SELECT card_id, txn_ts, 0, 1, 0 FROM a
)
SELECT s.card_id, CAST(sum(b) AS BIGINT) AS breaks, CAST(sum(a) AS BIGINT) AS alerts, CAST(sum(greatest(jump, 0)) AS BIGINT) AS gained_cents,
       CAST(sum(greatest(-jump, 0)) AS BIGINT) AS lost_cents, min(txn_ts) AS first_ts, any_value(x.balance_cents) AS balance_cents
FROM s JOIN ({CARD_BALANCES_SQL.replace("FROM txn_ledger", "FROM led")}) x ON x.card_id = s.card_id
GROUP BY s.card_id
"""
