"""Card balance chains: card order, balance breaks, the fraud trail and card balances.

Card order is every ledger row with a card id, grouped by card id as exact text, ordered by
transaction time with NULL times last, then by transaction number. A row breaks the chain
when its opening balance differs from the previous row's closing balance; a card's first
row never breaks and a comparison with NULL is not a break. Only balances are compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faresettle.functions.dates import utc_date

# Rows without a time come last on their card, in groups of this many transaction numbers.
UNTIMED_SPAN = 1 << 20
UNTIMED_DAY = 1 << 30


def card_order(ledger: DataFrame, previous: tuple = ("new_cents",), running: tuple = ()) -> DataFrame:
    """Ledger rows with a card id, plus ``position`` in card order, ``prev_new_cents`` and ``is_break``.

    Rows are ordered within each card and UTC day. The last row of a day tells how many rows the day has and
    with what balance it closes, and a second window over one row per card and day carries both from day to
    day. So a card with a large share of all rows is spread over as many tasks as it has days, at every size
    of the ledger. A ledger without balances only gets positions.

    ``previous`` names the columns to take from the card's previous row, as ``prev_`` columns; those in
    ``running`` become sums over the card's rows up to the row itself.
    """
    timed = F.col("txn_ts").isNotNull()
    balanced = "new_cents" in ledger.columns
    rows = ledger.filter(F.col("card_id").isNotNull()).select(
        *ledger.columns,
        # Never NULL, also by type: a test for NULL on one side of the join would keep both sides from sharing the shuffle.
        F.coalesce(F.unix_date(utc_date(F.col("txn_ts"))), F.lit(UNTIMED_DAY)).alias("_day"),
        F.coalesce(F.when(~timed, F.floor(F.col("txn_nr") / UNTIMED_SPAN)), F.lit(0)).cast("long").alias("_span"),
    )
    group = ["card_id", "_day", "_span"]
    within = Window.partitionBy(*group).orderBy("txn_ts", "txn_nr")
    closing = F.struct(*previous) if balanced else F.lit(None).cast("long")
    ordered = rows.withColumn("_position", F.row_number().over(within)).withColumn("_previous", F.lag(closing).over(within))
    for name in running:
        ordered = ordered.withColumn(f"_{name}", F.sum(name).over(within.rowsBetween(Window.unboundedPreceding, 0)))
    # Looking at the whole next row makes both uses need the same columns, so the ledger is read and shuffled once.
    last = ordered.withColumn("_next", F.lead(F.struct(*ledger.columns)).over(within)).where("_next IS NULL")
    by_day = Window.partitionBy("card_id").orderBy("_day", "_span")
    so_far = lambda total: F.coalesce(F.sum(total).over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    carried = last.select(
        *group,
        so_far("_position").alias("_before"),
        F.lag(closing).over(by_day).alias("_carried"),
        *[so_far(f"_{name}").alias(f"_before_{name}") for name in running],
    )
    found = ordered.join(carried, group).withColumn("position", (F.col("_before") + F.col("_position")).cast("long"))
    if not balanced:
        return found.select(*ledger.columns, "position")
    before = F.when(F.col("_position") == 1, F.col("_carried")).otherwise(F.col("_previous"))
    return found.select(
        *[c for c in ledger.columns if c not in running],
        "position",
        *[before[name].alias(f"prev_{name}") for name in previous],
        ((F.col("position") > 1) & F.coalesce(F.col("old_cents") != before["new_cents"], F.lit(False))).alias("is_break"),
        *[(F.col(f"_before_{name}") + F.coalesce(F.col(f"_{name}"), F.lit(0))).alias(name) for name in running],
    )


def card_history(ledger: DataFrame) -> DataFrame:
    """Each card's rows with their 1-based position in card order."""
    return card_order(ledger.select("card_id", "txn_nr", "txn_ts"))


CARD_HISTORY_SQL = """
SELECT card_id, txn_nr, txn_ts,
       row_number() OVER (PARTITION BY card_id ORDER BY txn_ts ASC NULLS LAST, txn_nr) AS position
FROM txn_ledger WHERE card_id IS NOT NULL
"""


def balance_breaks(ledger: DataFrame) -> DataFrame:
    """Rows whose opening balance differs from the card's previous closing balance."""
    slim = ledger.select("card_id", "txn_nr", "txn_ts", "old_cents", "new_cents")
    return card_order(slim).filter("is_break").select("card_id", "txn_nr", "position", "old_cents", "prev_new_cents")


BALANCE_BREAKS_SQL = """
WITH o AS (
  SELECT card_id, txn_nr, old_cents,
         row_number() OVER w AS position,
         lag(new_cents) OVER w AS prev_new_cents
  FROM txn_ledger WHERE card_id IS NOT NULL
  WINDOW w AS (PARTITION BY card_id ORDER BY txn_ts ASC NULLS LAST, txn_nr)
)
SELECT card_id, txn_nr, position, old_cents, prev_new_cents
FROM o WHERE position > 1 AND old_cents <> prev_new_cents
"""


def terminal_breaks(ledger: DataFrame, terminals: DataFrame) -> DataFrame:
    """Per terminal with balance breaks: its owner, rows, breaks, cards, and cents gained and lost.

    A break belongs to the terminal of its own row. Cents are gained where a card opens higher than
    it had closed, and lost where it opens lower.
    """
    slim = ledger.select("card_id", "txn_nr", "txn_ts", "old_cents", "new_cents", "terminal_id")
    jump = F.col("old_cents") - F.col("prev_new_cents")
    per_card = card_order(slim).filter("is_break").groupBy("terminal_id", "card_id").agg(
        F.count(F.lit(1)).alias("_breaks"), F.sum(F.greatest(jump, F.lit(0))).alias("_gained"), F.sum(F.greatest(-jump, F.lit(0))).alias("_lost")
    )
    broken = per_card.groupBy("terminal_id").agg(
        F.sum("_breaks").alias("breaks"), F.count(F.lit(1)).alias("cards"), F.sum("_gained").alias("gained_cents"), F.sum("_lost").alias("lost_cents")
    )
    used = ledger.groupBy("terminal_id").agg(F.count(F.lit(1)).alias("txn_count"))
    owners = terminals.groupBy("terminal_id").agg(F.min("merchant_id").alias("merchant_id"))
    same_terminal = broken["terminal_id"].eqNullSafe(used["terminal_id"])
    return broken.join(used, same_terminal).drop(used["terminal_id"]).join(owners, "terminal_id", "left").select(
        "terminal_id", "merchant_id", "txn_count", "breaks", "cards", "gained_cents", "lost_cents"
    )


TERMINAL_BREAKS_SQL = f"""
SELECT l.terminal_id, (SELECT min(t.merchant_id) FROM terminal_map t WHERE t.terminal_id = l.terminal_id) AS merchant_id,
       (SELECT count(*) FROM txn_ledger a WHERE a.terminal_id IS NOT DISTINCT FROM l.terminal_id) AS txn_count,
       count(*) AS breaks, count(DISTINCT b.card_id) AS cards,
       CAST(sum(greatest(b.old_cents - b.prev_new_cents, 0)) AS BIGINT) AS gained_cents,
       CAST(sum(greatest(b.prev_new_cents - b.old_cents, 0)) AS BIGINT) AS lost_cents
FROM ({BALANCE_BREAKS_SQL}) b JOIN txn_ledger l ON l.txn_nr = b.txn_nr
GROUP BY l.terminal_id
"""


def first_break_per_card(ledger: DataFrame) -> DataFrame:
    """Each card's earliest break and its number of breaks."""
    breaks = balance_breaks(ledger)
    return breaks.groupBy("card_id").agg(
        F.min_by("txn_nr", "position").alias("txn_nr"),
        F.min("position").alias("position"),
        F.count(F.lit(1)).alias("break_count"),
    )


FIRST_BREAK_PER_CARD_SQL = f"""
SELECT card_id, arg_min(txn_nr, position) AS txn_nr, min(position) AS position, count(*) AS break_count
FROM ({BALANCE_BREAKS_SQL}) b
GROUP BY card_id
"""


def flagged_card_history(ledger: DataFrame) -> DataFrame:
    """The whole history, settled or not, of every card with at least one break."""
    flagged = balance_breaks(ledger).select("card_id").distinct()
    return ledger.join(flagged, "card_id", "left_semi").select(*ledger.columns)


FLAGGED_CARD_HISTORY_SQL = f"""
SELECT * FROM txn_ledger
WHERE card_id IN (SELECT card_id FROM ({BALANCE_BREAKS_SQL}) b)
"""


def fraud_trail(ledger: DataFrame) -> DataFrame:
    """Every row of each flagged card labelled before, break or after its first break."""
    shown = ["download_ts", "terminal_id", "txn_ts", "old_cents", "amount_cents", "new_cents", "lodgement_nr"]
    ordered = card_order(ledger.select("card_id", "txn_nr", *shown))
    # The first breaks are taken as whole rows, so that finding them shares the ordered rows' shuffle.
    first = F.min(F.struct("position", "txn_nr", *shown))["position"]
    firsts = ordered.filter("is_break").groupBy("card_id").agg(first.alias("_first"))
    label = (
        F.when(F.col("position") < F.col("_first"), F.lit("before"))
        .when(F.col("position") == F.col("_first"), F.lit("break"))
        .otherwise(F.lit("after"))
    )
    return ordered.join(firsts, "card_id").select("card_id", "txn_nr", "position", label.alias("label"), *shown)


FRAUD_TRAIL_SQL = """
WITH o AS (
  SELECT *, row_number() OVER w AS position, lag(new_cents) OVER w AS prev_new_cents
  FROM txn_ledger WHERE card_id IS NOT NULL
  WINDOW w AS (PARTITION BY card_id ORDER BY txn_ts ASC NULLS LAST, txn_nr)
), f AS (
  SELECT card_id, min(position) AS first_break
  FROM o WHERE position > 1 AND old_cents <> prev_new_cents GROUP BY card_id
)
SELECT o.card_id, o.txn_nr, o.position,
       CASE WHEN o.position < f.first_break THEN 'before'
            WHEN o.position = f.first_break THEN 'break' ELSE 'after' END AS label,
       o.download_ts, o.terminal_id, o.txn_ts, o.old_cents, o.amount_cents, o.new_cents, o.lodgement_nr
FROM o JOIN f ON o.card_id = f.card_id
"""


def card_balances(ledger: DataFrame) -> DataFrame:
    """Each card's latest known balance: the new balance of its last row in card order."""
    # NULL times sort last, so they are the greatest keys.
    order_key = F.struct(F.col("txn_ts").isNull().alias("n"), F.col("txn_ts").alias("t"), F.col("txn_nr").alias("k"))
    last = F.max_by(F.struct("new_cents", "txn_nr", "txn_ts"), order_key)
    return (
        ledger.filter(F.col("card_id").isNotNull())
        .groupBy("card_id")
        .agg(last.alias("_last"), F.count(F.lit(1)).alias("txn_count"))
        .select(
            "card_id",
            F.col("_last.new_cents").alias("balance_cents"),
            F.col("_last.txn_nr").alias("last_txn_nr"),
            F.col("_last.txn_ts").alias("last_txn_ts"),
            "txn_count",
        )
    )


CARD_BALANCES_SQL = """
WITH o AS (
  SELECT *, row_number() OVER (PARTITION BY card_id ORDER BY txn_ts DESC NULLS FIRST, txn_nr DESC) AS r,
         count(*) OVER (PARTITION BY card_id) AS txn_count
  FROM txn_ledger WHERE card_id IS NOT NULL
)
SELECT card_id, new_cents AS balance_cents, txn_nr AS last_txn_nr, txn_ts AS last_txn_ts, txn_count
FROM o WHERE r = 1
"""


def distinct_cards(ledger: DataFrame) -> DataFrame:
    """Every distinct card id of the ledger with its number of rows."""
    return ledger.filter(F.col("card_id").isNotNull()).groupBy("card_id").agg(F.count(F.lit(1)).alias("txn_count"))


DISTINCT_CARDS_SQL = """
SELECT card_id, count(*) AS txn_count FROM txn_ledger WHERE card_id IS NOT NULL GROUP BY card_id
"""


def approx_distinct_cards(feed: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct cards per UTC download day (HyperLogLog++), with exact row counts."""
    return (
        feed.groupBy(utc_date(F.col("download_ts")).alias("download_date"))
        .agg(
            F.approx_count_distinct("card_id", rsd=relative_error).cast("double").alias("cards_estimate"),
            F.count(F.lit(1)).alias("row_count"),
        )
    )
