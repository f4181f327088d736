"""Monthly merchant statements over a replayed range of run dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faresettle.functions.dates import as_date
from faresettle.plans.replay import payments_of


def merchant_statements(daily: DataFrame, merchants: DataFrame, dmin_cents: int, start, end) -> DataFrame:
    """Balance brought forward, new transactions, payments and balance left, per merchant and month.

    ``daily`` are the sums of ``daily_merchant_sums`` over the same dates. Every merchant has a row for
    every month that the range touches. A month opens with what the one before left; the first one opens
    with the ledger's own pending rows.
    """
    start, end = as_date(start), as_date(end)
    none = F.lit(0).cast("long")
    new_cents = F.coalesce(F.col("new_cents"), none)
    arrived = daily.select(
        "merchant_id",
        F.trunc("arrival", "month").alias("month"),
        (F.coalesce(F.col("cents"), none) - new_cents).alias("brought"),
        new_cents.alias("new_cents"),
        "new_rows",
        none.alias("payments"),
        none.alias("paid_cents"),
    )
    paid = payments_of(daily, dmin_cents, start, end).select(
        "merchant_id",
        F.trunc("run_date", "month").alias("month"),
        none.alias("brought"),
        none.alias("new_cents"),
        none.alias("new_rows"),
        F.lit(1).cast("long").alias("payments"),
        F.col("settle_cents").alias("paid_cents"),
    )
    amounts = ["brought", "new_cents", "new_rows", "payments", "paid_cents"]
    moved = arrived.unionByName(paid).groupBy("merchant_id", "month").agg(*[F.sum(c).alias(c) for c in amounts])
    months = F.sequence(F.lit(start.replace(day=1)), F.lit(end.replace(day=1)), F.expr("INTERVAL 1 MONTH"))
    statements = (
        merchants.select("merchant_id", F.explode(months).alias("month"))
        .join(moved, ["merchant_id", "month"], "left")
        .fillna(0, amounts)
    )
    # One row per month of a merchant.
    so_far = Window.partitionBy("merchant_id").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    closing = F.sum(F.col("brought") + F.col("new_cents") - F.col("paid_cents")).over(so_far)
    return statements.withColumn("closing_cents", closing).select(
        "merchant_id",
        "month",
        (F.col("closing_cents") - F.col("new_cents") + F.col("paid_cents")).alias("opening_cents"),
        "new_cents",
        "new_rows",
        "payments",
        "paid_cents",
        "closing_cents",
    )
