"""Faults that would stop a run's bank file, found before the run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faresettle.operators.config import active_parameters

#: Settings that a bank file prints, with the width of their fields; ORGID is looked up and not printed.
SETTING_WIDTHS = {
    "ORGID": None,
    "REELSEQUENCE": 2,
    "FICODE": 3,
    "HEADERDESCRIPTION": 12,
    "FILLER": 7,
    "TRACE": 16,
    "REMITTER": 16,
    "GST": 8,
}
MAX_CENTS = 9_999_999_999


def payment_blockers(due: DataFrame, settings: DataFrame, organisations: DataFrame) -> DataFrame:
    """One row ``(problem, item, blocked_cents)`` per fault; none if no merchant is due.

    ``due`` holds the due merchants with ``total_cents``, ``bsb`` and ``account_nr``. Missing bank details
    count as faulty ones. An ORGID that several organisations carry is a fault of the organisation.
    """
    bad_bsb = F.coalesce(F.length("bsb"), F.lit(0)) != 6
    bad_account = ~F.coalesce(F.length("account_nr"), F.lit(0)).between(1, 9)
    no_cents = F.lit(None).cast("long").alias("blocked_cents")

    faults = F.array_compact(
        F.array(F.when(bad_bsb, "bsb"), F.when(bad_account, "account"), F.when(F.col("total_cents") > MAX_CENTS, "amount"))
    )
    merchant_faults = due.select(
        F.explode(faults).alias("problem"), F.col("merchant_id").cast("string").alias("item"), F.col("total_cents").alias("blocked_cents")
    )
    total_fault = due.agg(F.sum("total_cents").alias("_total")).filter(F.col("_total") > MAX_CENTS).select(
        F.lit("total").alias("problem"), F.lit("debit").alias("item"), no_cents
    )

    active = active_parameters(settings.filter(F.col("kind") == "VARIABLE")).select("code", "value", "active_count")
    widths = settings.sparkSession.createDataFrame(list(SETTING_WIDTHS.items()), "code string, width int")
    single = F.coalesce(F.col("active_count"), F.lit(0)) == 1
    too_long = F.coalesce(F.length("value") > F.col("width"), F.lit(False))
    setting_faults = widths.join(active, "code", "left").filter(~single | too_long).select(
        F.lit("setting").alias("problem"), F.col("code").alias("item"), no_cents
    )

    payer = active.filter((F.col("code") == "ORGID") & (F.col("active_count") == 1)).select(F.col("value").alias("org_id"))
    named = organisations.groupBy("org_id").agg(
        F.count(F.lit(1)).alias("_matches"), F.bool_or(bad_bsb | bad_account).alias("_bad")
    )
    payer_fault = payer.join(named, "org_id", "left").filter(
        F.col("_matches").isNull() | (F.col("_matches") > 1) | F.col("_bad")
    ).select(F.lit("organisation").alias("problem"), F.col("org_id").alias("item"), no_cents)

    found = merchant_faults.unionByName(total_fault)
    return found if due.isEmpty() else found.unionByName(setting_faults).unionByName(payer_fault)


PAYMENT_BLOCKERS_SQL = """
WITH new_rows AS (
  SELECT DISTINCT f.txn_nr, f.terminal_id, f.amount_cents
  FROM card_feed f
  WHERE f.download_ts < TIMESTAMPTZ '2025-12-03 00:00:00+00'
    AND NOT EXISTS (SELECT 1 FROM txn_ledger l WHERE l.txn_nr = f.txn_nr)
), pending AS (
  SELECT terminal_id, amount_cents FROM txn_ledger WHERE lodgement_nr IS NULL
  UNION ALL
  SELECT terminal_id, amount_cents FROM new_rows
), due AS (
  SELECT m.merchant_id, m.bsb, m.account_nr, CAST(sum(p.amount_cents) AS BIGINT) AS cents
  FROM pending p
  JOIN terminal_map t ON p.terminal_id = t.terminal_id
  JOIN merchant_accounts m ON t.merchant_id = m.merchant_id
  GROUP BY ALL
  HAVING sum(p.amount_cents) > (SELECT CAST(value AS DECIMAL(18,4)) * 100 FROM reference_values WHERE reference_id = 'DMIN')
), fields AS (
  SELECT * FROM (VALUES ('ORGID', NULL), ('REELSEQUENCE', 2), ('FICODE', 3), ('HEADERDESCRIPTION', 12),
                        ('FILLER', 7), ('TRACE', 16), ('REMITTER', 16), ('GST', 8)) f(code, width)
), active AS (
  SELECT code, count(*) AS n, min(value) AS value FROM settings WHERE kind = 'VARIABLE' AND active = 'Y' GROUP BY code
), payer AS (
  SELECT value AS org_id FROM active WHERE code = 'ORGID' AND n = 1
)
SELECT 'bsb' AS problem, CAST(merchant_id AS VARCHAR) AS item, cents AS blocked_cents FROM due
WHERE bsb IS NULL OR length(bsb) <> 6
UNION ALL
SELECT 'account', CAST(merchant_id AS VARCHAR), cents FROM due WHERE account_nr IS NULL OR length(account_nr) NOT BETWEEN 1 AND 9
UNION ALL
SELECT 'amount', CAST(merchant_id AS VARCHAR), cents FROM due WHERE cents > 9999999999
UNION ALL
SELECT 'total', 'debit', NULL FROM due HAVING sum(cents) > 9999999999
UNION ALL
SELECT 'setting', f.code, NULL FROM fields f LEFT JOIN active a ON f.code = a.code
WHERE (coalesce(a.n, 0) <> 1 OR length(a.value) > f.width) AND EXISTS (SELECT 1 FROM due)
UNION ALL
SELECT 'organisation', p.org_id, NULL FROM payer p
WHERE (SELECT count(*) FROM organisations o
       WHERE o.org_id = p.org_id AND length(o.bsb) = 6 AND length(o.account_nr) BETWEEN 1 AND 9) <> 1
  AND EXISTS (SELECT 1 FROM due)
"""
