"""Attribution of transactions to merchants through the terminal map.

Terminal ids match exactly (case and blanks matter). A transaction whose terminal is unknown,
or whose terminal points at a merchant missing from ``merchant_accounts``, is never settled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lacking(df: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """Rows of ``df`` whose ``on`` value is absent from ``keys``.

    An outer join and a NULL test instead of an anti join: the optimizer would push an anti
    join below a preceding aggregate, joining raw rows; this keeps the aggregate (and its
    map-side partial aggregation, which absorbs hot keys) below the join.
    """
    marked = keys.select(on, F.lit(True).alias("_present")).distinct()
    return df.join(marked, on, "left").filter(F.col("_present").isNull()).drop("_present")


def terminal_owners(terminals: DataFrame, merchants: DataFrame) -> DataFrame:
    """(terminal_id, merchant_id) for terminals whose merchant exists."""
    return terminals.join(merchants.select("merchant_id"), "merchant_id", "left_semi").select("terminal_id", "merchant_id")


def pending_transactions(ledger: DataFrame) -> DataFrame:
    """Ledger rows without a lodgement number, whatever their status, date or terminal."""
    return ledger.filter(F.col("lodgement_nr").isNull())


PENDING_TRANSACTIONS_SQL = "SELECT * FROM txn_ledger WHERE lodgement_nr IS NULL"


def attribute_transactions(ledger: DataFrame, terminals: DataFrame, merchants: DataFrame) -> DataFrame:
    """Each attributable ledger row with the merchant that owns its terminal."""
    owners = terminal_owners(terminals, merchants)
    return ledger.join(owners, "terminal_id").select("txn_nr", "terminal_id", "merchant_id", "amount_cents", "lodgement_nr")


ATTRIBUTE_TRANSACTIONS_SQL = """
SELECT l.txn_nr, l.terminal_id, t.merchant_id, l.amount_cents, l.lodgement_nr
FROM txn_ledger l
JOIN terminal_map t ON l.terminal_id = t.terminal_id
JOIN merchant_accounts m ON t.merchant_id = m.merchant_id
"""


def unattributed_transactions(ledger: DataFrame, terminals: DataFrame, merchants: DataFrame) -> DataFrame:
    """Ledger rows that can never be settled, with the reason."""
    known = terminals.select("terminal_id", F.col("merchant_id").alias("_owner"))
    present = merchants.select(F.col("merchant_id").alias("_owner"), F.lit(True).alias("_merchant_exists"))
    terminal_status = known.join(present, "_owner", "left")
    return (
        ledger.select("txn_nr", "terminal_id", "amount_cents", "lodgement_nr")
        .join(terminal_status, "terminal_id", "left")
        .filter(F.col("_owner").isNull() | F.col("_merchant_exists").isNull())
        .select(
            "txn_nr",
            "terminal_id",
            "amount_cents",
            "lodgement_nr",
            F.when(F.col("_owner").isNull(), F.lit("unknown_terminal")).otherwise(F.lit("unknown_merchant")).alias("reason"),
        )
    )


UNATTRIBUTED_TRANSACTIONS_SQL = """
SELECT l.txn_nr, l.terminal_id, l.amount_cents, l.lodgement_nr,
       CASE WHEN t.terminal_id IS NULL THEN 'unknown_terminal' ELSE 'unknown_merchant' END AS reason
FROM txn_ledger l
LEFT JOIN terminal_map t ON l.terminal_id = t.terminal_id
LEFT JOIN merchant_accounts m ON t.merchant_id = m.merchant_id
WHERE t.terminal_id IS NULL OR m.merchant_id IS NULL
"""
