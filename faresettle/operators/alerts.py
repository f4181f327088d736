"""Alerts for cards that are used at too many terminals within a few minutes, as copied cards are."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faresettle.operators.ingest import FULL_LEDGER_SQL

ALERT_SECONDS = 600
ALERT_TERMINALS = 3
# Six hours: long enough that few rows lie near the end of a slot, and a busy card still has many slots.
SLOT_SECONDS = 6 * 3600


def time_slot(ts: F.Column, later: int = 0) -> F.Column:
    """The number of the ``SLOT_SECONDS`` that a time, or one so many seconds ``later``, falls into."""
    return F.floor((F.unix_seconds(ts) + later) / SLOT_SECONDS)


def in_slots(used: DataFrame) -> DataFrame:
    """Rows with their time slot ``_own`` and each ``_slot`` whose windows reach them: mostly their own alone."""
    own, reaching = time_slot(F.col("txn_ts")), time_slot(F.col("txn_ts"), ALERT_SECONDS)
    return used.select("*", own.alias("_own"), F.explode(F.array_distinct(F.array(own, reaching))).alias("_slot"))


def card_alerts(rows: DataFrame) -> DataFrame:
    """Rows whose card was used at ``ALERT_TERMINALS`` or more terminals in the ``ALERT_SECONDS`` up to them.

    A row's own terminal counts, and so do all rows of the same second. Each row is looked at with those of
    its own time slot and the last ``ALERT_SECONDS`` of the previous one, so a busy card is spread over time. Rows
    without card or time are left out.
    """
    used = rows.filter(F.col("card_id").isNotNull() & F.col("txn_ts").isNotNull())
    seen = in_slots(used.select("txn_nr", "card_id", "txn_ts", "terminal_id"))
    window = Window.partitionBy("card_id", "_slot").orderBy(F.unix_seconds("txn_ts")).rangeBetween(-ALERT_SECONDS, 0)
    counted = seen.select(
        "*", F.size(F.collect_set("terminal_id").over(window)).cast("long").alias("terminals"), F.count(F.lit(1)).over(window).alias("txn_count")
    )
    return counted.filter((F.col("_slot") == F.col("_own")) & (F.col("terminals") >= ALERT_TERMINALS)).select(
        "txn_nr", "card_id", "txn_ts", "terminals", "txn_count"
    )


CARD_ALERTS_SQL = f"""
SELECT r.txn_nr, r.card_id, r.txn_ts, count(DISTINCT w.terminal_id) AS terminals, count(*) AS txn_count
FROM ({FULL_LEDGER_SQL}) r JOIN ({FULL_LEDGER_SQL}) w
  ON w.card_id = r.card_id AND w.txn_ts BETWEEN r.txn_ts - INTERVAL 10 MINUTE AND r.txn_ts
GROUP BY ALL HAVING count(DISTINCT w.terminal_id) >= 3
"""
