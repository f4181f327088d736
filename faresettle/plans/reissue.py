"""Bank files of past days, printed again from the stored settlement records.

Nothing is settled and no stored record changes. Some old records lost their code or amount; what they
must have been follows from their flag and from the transactions that they paid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faresettle.functions.dates import utc_date
from faresettle.operators.blockers import MAX_CENTS
from faresettle.operators.settle import CREDIT_CODE, CREDIT_FLAG, DEBIT_CODE, DEBIT_FLAG, MAX_RECORDS
from faresettle.plans.documents import bank_file, bank_file_name_col

#: Longest text of the fields that a detail record prints as they are.
FIELD_WIDTHS = {"lodgement_nr": 15, "trace": 16, "remitter": 16, "gst": 8}


def repaired_records(settlements: DataFrame, ledger: DataFrame) -> DataFrame:
    """The records with their UTC date as ``run_date``, and with lost codes and credit amounts filled in."""
    credit = F.col("bank_flag") == CREDIT_FLAG
    lost = settlements.filter(credit & F.col("settle_cents").isNull()).select("lodgement_nr")
    paid = ledger.join(lost, "lodgement_nr", "left_semi").groupBy("lodgement_nr").agg(F.sum("amount_cents").alias("_paid"))
    return settlements.join(paid, "lodgement_nr", "left").withColumns(
        {
            "run_date": utc_date(F.col("created_ts")),
            "tran_code": F.coalesce("tran_code", F.when(credit, CREDIT_CODE).otherwise(DEBIT_CODE)),
            "settle_cents": F.coalesce("settle_cents", "_paid"),
        }
    ).drop("_paid")


def file_dates(records: DataFrame) -> DataFrame:
    """(run_date, reason, payer_title, payer_bsb): ``reason`` tells why a date can have no bank file, else it is NULL."""
    credit, debit = F.col("bank_flag") == CREDIT_FLAG, F.col("bank_flag") == DEBIT_FLAG
    long = F.lit(False)
    for name, width in FIELD_WIDTHS.items():
        long = long | F.coalesce(F.length(name) > width, F.lit(False))
    unfit = (
        (F.coalesce(F.length("bsb"), F.lit(0)) != 6)
        | ~F.coalesce(F.length("account_nr"), F.lit(0)).between(1, 9)
        | ~F.col("tran_code").between(0, 99)
        | ~F.col("settle_cents").between(0, MAX_CENTS)
        | ~(credit | debit)
        | long
    )
    sums = lambda which: F.coalesce(F.sum(F.when(which, F.col("settle_cents"))), F.lit(0))
    days = records.groupBy("run_date").agg(
        F.min_by(F.struct("account_title", "bsb"), F.when(debit, F.col("lodgement_nr"))).alias("_payer"),
        F.count(F.when(debit, 1)).alias("_debits"),
        F.bool_or(F.col("settle_cents").isNull()).alias("_lost"),
        sums(credit).alias("_credit"),
        sums(debit).alias("_debit"),
        F.bool_or(F.coalesce(unfit, F.lit(False))).alias("_unfit"),
        F.count(F.lit(1)).alias("_n"),
    )
    reason = (
        F.when(F.col("_debits") == 0, "no debit")
        .when(F.col("_lost"), "lost amount")
        .when(F.col("_credit") != F.col("_debit"), "credits and debits differ")
        .when(F.col("_unfit"), "a record does not fit its line")
        .when((F.col("_credit") > MAX_CENTS) | (F.col("_n") > MAX_RECORDS), "the totals do not fit their line")
    )
    return days.select("run_date", reason.alias("reason"), F.col("_payer.account_title").alias("payer_title"), F.col("_payer.bsb").alias("payer_bsb"))


def reissued_files(records: DataFrame, dates: DataFrame, variables: dict) -> DataFrame:
    """The bank file of every date without a ``reason``, as document lines.

    A date's records are numbered in one window; a bank file can't hold more than ``MAX_RECORDS``.
    """
    fit = records.join(dates.filter(F.col("reason").isNull()), "run_date")
    batch = fit.withColumn("seq", F.row_number().over(Window.partitionBy("run_date").orderBy("lodgement_nr")))
    return bank_file(batch.withColumn("file_name", bank_file_name_col(F.col("run_date"))), variables)
