"""Ingest of the terminal feed into the ledger, and the feed's own data-quality views.

Re-sent rows are exact copies, so every operator first collapses copies with a grouping on
all columns; its map-side partial aggregation absorbs a transaction sent many times before
anything is shuffled. A feed row whose transaction number the ledger already holds is never
applied, even when its values differ (corrections are reported, not ingested).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faresettle.functions.dates import as_date, utc_instant
from faresettle.schemas import FEED_COLUMNS, LEDGER_COLUMNS

import datetime as dt


def downloaded_by(feed: DataFrame, as_of) -> DataFrame:
    """Feed rows downloaded before the end of ``as_of`` (UTC); all rows when ``as_of`` is None."""
    if as_of is None:
        return feed
    cutoff = as_date(as_of) + dt.timedelta(days=1)
    return feed.filter(F.col("download_ts") < utc_instant(cutoff))


def _fail_on_conflicts(rows: DataFrame) -> DataFrame:
    """Keeps ``rows`` (one per distinct feed row) and fails if a key is NULL or has two versions."""
    versions = F.count(F.lit(1)).over(Window.partitionBy("txn_nr"))
    check = (
        F.when(F.col("txn_nr").isNull(), F.raise_error(F.lit("feed row without a transaction number")))
        .when(
            F.col("_versions") > 1,
            F.raise_error(F.concat(F.lit("conflicting copies of feed transaction "), F.col("txn_nr").cast("string"))),
        )
        .otherwise(F.lit(True))
    )
    return rows.withColumn("_versions", versions).filter(check).drop("_versions")


def ingest_new(feed: DataFrame, ledger: DataFrame, as_of=None) -> DataFrame:
    """Feed rows whose txn_nr the ledger lacks, copies collapsed, as unsettled ledger rows.

    Fails (raising while the result is computed, so nothing is appended) when copies of a new
    transaction disagree or a transaction number is NULL.
    """
    return _fail_on_conflicts(unknown_to(downloaded_by(feed, as_of), ledger)).select(*FEED_COLUMNS, F.lit(None).cast("string").alias("lodgement_nr"))


def in_key_range(ledger: DataFrame, feed: DataFrame) -> DataFrame:
    """Ledger rows between the lowest and the highest transaction number of ``feed``."""
    low, high = feed.agg(F.min("txn_nr"), F.max("txn_nr")).first()
    if low is None:
        return ledger.filter(F.lit(False))
    return ledger.filter(F.col("txn_nr").between(F.lit(low), F.lit(high)))


def unknown_to(feed: DataFrame, ledger: DataFrame) -> DataFrame:
    """Distinct rows of ``feed`` whose txn_nr the ledger lacks.

    Written as an outer join and a NULL test rather than an anti join, so the optimizer keeps
    the copy-collapsing aggregate (and its map-side partial aggregation) below the join:
    many copies of one transaction are collapsed before they are shuffled by key.

    The ledger side is first cut to the feed's range of transaction numbers (one small
    aggregate over the feed's key column, copies included, so nothing is shuffled for it). The
    bounds are literals, so they reach the Parquet scan, and row groups of old, unrelated
    transactions are skipped instead of shuffled.
    """
    versions = feed.select(*FEED_COLUMNS).dropDuplicates()
    known = in_key_range(ledger.select("txn_nr"), feed).withColumn("_known", F.lit(True))
    return versions.join(known, "txn_nr", "left").filter(F.col("_known").isNull()).drop("_known")


INGEST_NEW_SQL = """
SELECT DISTINCT f.*, CAST(NULL AS VARCHAR) AS lodgement_nr
FROM card_feed f
WHERE f.download_ts < TIMESTAMPTZ '2025-12-03 00:00:00+00'
  AND NOT EXISTS (SELECT 1 FROM txn_ledger l WHERE l.txn_nr = f.txn_nr)
"""


def with_ingested(ledger: DataFrame, ingested: DataFrame) -> DataFrame:
    """The ledger after appending ingested rows."""
    return ledger.select(*LEDGER_COLUMNS).unionByName(ingested.select(*LEDGER_COLUMNS))


#: The ledger with everything the feed holds beyond it, for other statements to start from.
FULL_LEDGER_SQL = """
SELECT * FROM txn_ledger
UNION ALL
SELECT DISTINCT f.*, CAST(NULL AS VARCHAR) FROM card_feed f WHERE NOT EXISTS (SELECT 1 FROM txn_ledger l WHERE l.txn_nr = f.txn_nr)
"""


def full_ledger(feed: DataFrame, ledger: DataFrame) -> DataFrame:
    """The ledger as it would be with every feed row ingested, whatever its download date."""
    return with_ingested(ledger, ingest_new(feed, ledger))


def feed_duplicates(feed: DataFrame) -> DataFrame:
    """Transaction numbers delivered more than once, and whether all copies agree."""
    versions = feed.groupBy(*FEED_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    return (
        versions.groupBy("txn_nr")
        .agg(
            F.sum("_n").alias("copies"),
            F.count(F.lit(1)).alias("_versions"),
            F.min("download_ts").alias("first_download_ts"),
        )
        .filter(F.col("copies") >= 2)
        .select("txn_nr", "copies", (F.col("_versions") == 1).alias("identical"), "first_download_ts")
    )


FEED_DUPLICATES_SQL = """
SELECT txn_nr, sum(n) AS copies, count(*) = 1 AS identical, min(download_ts) AS first_download_ts
FROM (SELECT txn_nr, download_ts, terminal_id, card_id, txn_ts, old_cents, amount_cents, new_cents,
             status, error_code, count(*) AS n
      FROM card_feed GROUP BY ALL) v
GROUP BY txn_nr
HAVING sum(n) >= 2
"""


def ignored_corrections(feed: DataFrame, ledger: DataFrame) -> DataFrame:
    """Feed rows re-delivering a known transaction with different values, which ingest ignores."""
    versions = feed.select(*FEED_COLUMNS).dropDuplicates()
    f = versions.select(*[F.col(c).alias(f"f_{c}") for c in FEED_COLUMNS])
    known = in_key_range(ledger.select(*FEED_COLUMNS), feed).join(f, F.col("txn_nr") == F.col("f_txn_nr"))
    flags = {c: ~F.col(c).eqNullSafe(F.col(f"f_{c}")) for c in FEED_COLUMNS}
    any_diff = flags[FEED_COLUMNS[0]]
    for c in FEED_COLUMNS[1:]:
        any_diff = any_diff | flags[c]
    differing = known.select("*", *[flags[c].alias(f"d_{c}") for c in FEED_COLUMNS]).filter(any_diff)
    version_key = F.struct(*[F.col(f"f_{c}") for c in FEED_COLUMNS])
    grouped = differing.groupBy("txn_nr").agg(
        *[F.bool_or(f"d_{c}").alias(f"d_{c}") for c in FEED_COLUMNS],
        F.min("amount_cents").alias("ledger_amount"),
        F.min("status").alias("ledger_status"),
        F.min_by(F.struct(F.col("f_amount_cents").alias("a"), F.col("f_status").alias("s")), version_key).alias("_f"),
    )
    changed = F.concat_ws(",", *[F.when(F.col(f"d_{c}"), F.lit(c)) for c in FEED_COLUMNS])
    return grouped.select(
        "txn_nr",
        changed.alias("changed"),
        "ledger_amount",
        F.col("_f.a").alias("feed_amount"),
        "ledger_status",
        F.col("_f.s").alias("feed_status"),
    )


IGNORED_CORRECTIONS_SQL = """
WITH v AS (SELECT DISTINCT * FROM card_feed),
d AS (
  SELECT l.txn_nr,
         l.download_ts IS DISTINCT FROM v.download_ts AS d1,
         l.terminal_id IS DISTINCT FROM v.terminal_id AS d2,
         l.card_id IS DISTINCT FROM v.card_id AS d3,
         l.txn_ts IS DISTINCT FROM v.txn_ts AS d4,
         l.old_cents IS DISTINCT FROM v.old_cents AS d5,
         l.amount_cents IS DISTINCT FROM v.amount_cents AS d6,
         l.new_cents IS DISTINCT FROM v.new_cents AS d7,
         l.status IS DISTINCT FROM v.status AS d8,
         l.error_code IS DISTINCT FROM v.error_code AS d9,
         l.amount_cents AS ledger_amount, v.amount_cents AS feed_amount,
         l.status AS ledger_status, v.status AS feed_status
  FROM txn_ledger l JOIN v ON l.txn_nr = v.txn_nr
)
SELECT txn_nr,
       concat_ws(',',
         CASE WHEN d1 THEN 'download_ts' END, CASE WHEN d2 THEN 'terminal_id' END,
         CASE WHEN d3 THEN 'card_id' END, CASE WHEN d4 THEN 'txn_ts' END,
         CASE WHEN d5 THEN 'old_cents' END, CASE WHEN d6 THEN 'amount_cents' END,
         CASE WHEN d7 THEN 'new_cents' END, CASE WHEN d8 THEN 'status' END,
         CASE WHEN d9 THEN 'error_code' END) AS changed,
       ledger_amount, feed_amount, ledger_status, feed_status
FROM d
WHERE d1 OR d2 OR d3 OR d4 OR d5 OR d6 OR d7 OR d8 OR d9
"""
