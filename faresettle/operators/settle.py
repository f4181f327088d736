"""Daily settlement: merchant totals, lodgement numbers, credits, the balancing debit, stamps.

Totals are computed from pending rows pre-aggregated per terminal before the join to the
terminal map, so a terminal carrying a large share of all rows is collapsed map-side and only
one partial sum per terminal and task crosses the network. Credits, stamps and the debit of a
run are all derived from one immutable snapshot of the ledger, so every stamped row is paid
exactly once and each credit equals the sum of the rows it stamps.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faresettle.functions.dates import as_date, yyyymmdd
from faresettle.operators.attribution import pending_transactions, terminal_owners
from faresettle.schemas import LEDGER_COLUMNS, SETTLEMENT_COLUMNS

CREDIT_CODE = 50
DEBIT_CODE = 13
CREDIT_FLAG = " F "
DEBIT_FLAG = " N "
RECORD_TYPE = 1
# Largest 7-digit lodgement counter and the bank file's record capacity.
MAX_COUNTER = 9_999_999
MAX_RECORDS = 999_999
RUN_HOUR = 2


def run_timestamp(run_date) -> dt.datetime:
    """The instant a run on ``run_date`` is stamped with: 02:00:00 UTC that day."""
    d = as_date(run_date)
    return dt.datetime(d.year, d.month, d.day, RUN_HOUR, 0, 0, tzinfo=dt.timezone.utc)


def pending_by_merchant(ledger: DataFrame, terminals: DataFrame, merchants: DataFrame) -> DataFrame:
    """(merchant_id, total_cents, txn_count) over pending, attributable rows.

    NULL amounts are skipped in the sum but counted as rows. Merchants with no pending rows
    are absent; a merchant whose pending amounts are all NULL has a NULL total.
    """
    per_terminal = (
        pending_transactions(ledger)
        .groupBy("terminal_id")
        .agg(F.sum("amount_cents").alias("_cents"), F.count(F.lit(1)).alias("_rows"))
    )
    return (
        per_terminal.join(terminal_owners(terminals, merchants), "terminal_id")
        .groupBy("merchant_id")
        .agg(F.sum("_cents").alias("total_cents"), F.sum("_rows").alias("txn_count"))
    )


def merchant_totals(ledger: DataFrame, terminals: DataFrame, merchants: DataFrame, minimum_cents: int) -> DataFrame:
    """Merchants whose pending total is strictly above ``minimum_cents``, with bank details."""
    due = pending_by_merchant(ledger, terminals, merchants).filter(F.col("total_cents") > F.lit(minimum_cents))
    return due.join(merchants, "merchant_id").select(
        "merchant_id",
        "total_cents",
        "txn_count",
        "bsb",
        "account_nr",
        F.substring("account_title", 1, 32).alias("account_title"),
    )


MERCHANT_TOTALS_SQL = """
SELECT t.merchant_id, CAST(sum(l.amount_cents) AS BIGINT) AS total_cents, count(*) AS txn_count,
       m.bsb, m.account_nr, substr(m.account_title, 1, 32) AS account_title
FROM txn_ledger l
JOIN terminal_map t ON l.terminal_id = t.terminal_id
JOIN merchant_accounts m ON t.merchant_id = m.merchant_id
WHERE l.lodgement_nr IS NULL
GROUP BY t.merchant_id, m.bsb, m.account_nr, m.account_title
HAVING sum(l.amount_cents) > 20000
"""


def due_merchant_count(totals: DataFrame) -> DataFrame:
    """One row: number of due merchants and their cents, 0 when none."""
    return totals.agg(
        F.count(F.lit(1)).alias("due_count"),
        F.coalesce(F.sum("total_cents"), F.lit(0)).cast("long").alias("due_cents"),
    )


DUE_MERCHANT_COUNT_SQL = f"""
SELECT count(*) AS due_count, CAST(coalesce(sum(total_cents), 0) AS BIGINT) AS due_cents
FROM ({MERCHANT_TOTALS_SQL}) d
"""


def lodgement_counter(lodgement_nr):
    """The 7-digit counter (characters 9-15) of a lodgement number."""
    return F.substring(lodgement_nr, 9, 7).try_cast("long")


class BankFileCapacityError(RuntimeError):
    """A run has more credits than one bank file can hold."""


def check_capacity(due: DataFrame) -> int:
    """Number of due merchants; fails before numbering when one file cannot hold them all."""
    n = due.count()
    if n + 1 > MAX_RECORDS:
        raise BankFileCapacityError(f"{n} credits and a debit exceed the bank file's {MAX_RECORDS} records")
    return n


def lodgement_numbers(due: DataFrame, offset: int, run_date, org_merchant_id: int) -> DataFrame:
    """(merchant_id, counter, lodgement_nr): credits in merchant order, then the debit.

    Numbering is a window over due merchants only (one row each). A bank file holds at most
    999,999 records; runs call :func:`check_capacity` first, so the window never sees more
    rows than one file can hold, and the counter check below fails anything beyond it.
    """
    prefix = yyyymmdd(as_date(run_date))
    ordered = due.select("merchant_id").withColumn(
        "counter", F.lit(offset) + F.row_number().over(Window.orderBy("merchant_id"))
    )
    debit = ordered.agg(F.max("counter").alias("last"), F.count(F.lit(1)).alias("n")).filter(F.col("n") > 0).select(
        F.lit(org_merchant_id).cast("long").alias("merchant_id"),
        (F.col("last") + 1).alias("counter"),
    )
    numbers = ordered.unionByName(debit)
    check = (
        F.when(F.col("counter") > MAX_COUNTER, F.raise_error(F.lit("lodgement counter exceeds 7 digits")))
        .when(F.col("counter") - F.lit(offset) > MAX_RECORDS, F.raise_error(F.lit("bank file exceeds 999999 records")))
        .otherwise(F.lit(True))
    )
    return numbers.filter(check).select(
        "merchant_id",
        F.col("counter").cast("long").alias("counter"),
        F.concat(F.lit(prefix), F.lpad(F.col("counter").cast("string"), 7, "0")).alias("lodgement_nr"),
    )


def settlement_records(due: DataFrame, numbers: DataFrame, variables: dict, run_ts: dt.datetime) -> DataFrame:
    """One credit per due merchant, numbered by ``numbers``."""
    credits = due.join(numbers, "merchant_id")
    return credits.select(
        F.lit(RECORD_TYPE).cast("int").alias("record_type"),
        "bsb",
        "account_nr",
        F.lit(CREDIT_CODE).cast("int").alias("tran_code"),
        F.col("total_cents").cast("long").alias("settle_cents"),
        F.col("merchant_id").cast("long").alias("merchant_id"),
        "account_title",
        F.lit(CREDIT_FLAG).alias("bank_flag"),
        "lodgement_nr",
        F.lit(variables["TRACE"]).alias("trace"),
        F.lit(variables["REMITTER"]).alias("remitter"),
        F.lit(variables["GST"]).alias("gst"),
        F.lit(run_ts).cast("timestamp").alias("created_ts"),
    )


def organisation_debit(credits: DataFrame, organisation, variables: dict, run_ts: dt.datetime) -> DataFrame:
    """The single debit funding all credits of a run; no row when there are none.

    Its lodgement number is the one after the run's last credit, as issued by
    :func:`lodgement_numbers`.
    """
    org_id = int(organisation.org_id)
    prefix = yyyymmdd(run_ts.date())
    total = (
        credits.agg(
            F.sum("settle_cents").alias("settle_cents"),
            F.count(F.lit(1)).alias("n"),
            F.max(lodgement_counter(F.col("lodgement_nr"))).alias("last"),
        )
        .filter(F.col("n") > 0)
    )
    return total.select(
        F.lit(RECORD_TYPE).cast("int").alias("record_type"),
        F.lit(organisation.bsb).alias("bsb"),
        F.lit(organisation.account_nr).alias("account_nr"),
        F.lit(DEBIT_CODE).cast("int").alias("tran_code"),
        F.col("settle_cents").cast("long").alias("settle_cents"),
        F.lit(org_id).cast("long").alias("merchant_id"),
        F.lit(organisation.account_title[:32] if organisation.account_title else None).cast("string").alias("account_title"),
        F.lit(DEBIT_FLAG).alias("bank_flag"),
        F.concat(F.lit(prefix), F.lpad((F.col("last") + 1).cast("string"), 7, "0")).alias("lodgement_nr"),
        F.lit(variables["TRACE"]).alias("trace"),
        F.lit(variables["REMITTER"]).alias("remitter"),
        F.lit(variables["GST"]).alias("gst"),
        F.lit(run_ts).cast("timestamp").alias("created_ts"),
    )


def settlement_batch(credits: DataFrame, debit: DataFrame, offset: int) -> DataFrame:
    """Credits then the debit, with ``seq`` 1..M for credits and M + 1 for the debit."""
    both = credits.unionByName(debit)
    return both.select(*SETTLEMENT_COLUMNS, (lodgement_counter(F.col("lodgement_nr")) - F.lit(offset)).alias("seq"))


def control_totals(batch: DataFrame) -> DataFrame:
    """Net, credit and debit totals and record count of one batch; no row for an empty batch."""
    credit = F.sum(F.when(F.col("tran_code") == CREDIT_CODE, F.col("settle_cents")))
    debit = F.sum(F.when(F.col("tran_code") == DEBIT_CODE, F.col("settle_cents")))
    return (
        batch.agg(
            F.coalesce(credit, F.lit(0)).alias("credit_cents"),
            F.coalesce(debit, F.lit(0)).alias("debit_cents"),
            F.count(F.when(F.col("tran_code") == CREDIT_CODE, 1)).alias("credits"),
            F.count(F.lit(1)).alias("n"),
        )
        .filter(F.col("n") > 0)
        .select(
            (F.col("credit_cents") - F.col("debit_cents")).cast("long").alias("net_cents"),
            F.col("credit_cents").cast("long").alias("credit_cents"),
            F.col("debit_cents").cast("long").alias("debit_cents"),
            (F.col("credits") + 1).cast("long").alias("record_count"),
        )
    )


def terminal_lodgements(credits: DataFrame, terminals: DataFrame, merchants: DataFrame) -> DataFrame:
    """(terminal_id, merchant_id, stamp) for every terminal of a merchant paid in the run."""
    return terminal_owners(terminals, merchants).join(
        credits.select("merchant_id", F.col("lodgement_nr").alias("stamp")), "merchant_id"
    )


def stamp_transactions(ledger: DataFrame, credits: DataFrame, terminals: DataFrame, merchants: DataFrame) -> DataFrame:
    """(txn_nr, merchant_id, amount_cents, lodgement_nr) for every row the run stamps."""
    stamps = terminal_lodgements(credits, terminals, merchants)
    return pending_transactions(ledger).join(stamps, "terminal_id").select(
        "txn_nr", "merchant_id", "amount_cents", F.col("stamp").alias("lodgement_nr")
    )


def unpaid_rows(ledger: DataFrame, credits: DataFrame, terminals: DataFrame, merchants: DataFrame) -> DataFrame:
    """The pending rows a run leaves: those of terminals whose merchant it does not pay."""
    paid = terminal_lodgements(credits, terminals, merchants).select("terminal_id")
    return pending_transactions(ledger).join(paid, "terminal_id", "left_anti").select(*LEDGER_COLUMNS)


def apply_stamps(ledger: DataFrame, credits: DataFrame, terminals: DataFrame, merchants: DataFrame) -> DataFrame:
    """The ledger with the run's stamps: existing lodgement numbers never change."""
    stamps = terminal_lodgements(credits, terminals, merchants).select("terminal_id", "stamp")
    joined = ledger.join(stamps, "terminal_id", "left")
    return joined.select(
        *[c for c in LEDGER_COLUMNS if c != "lodgement_nr"],
        F.coalesce(F.col("lodgement_nr"), F.col("stamp")).alias("lodgement_nr"),
    )


def apply_stamp_links(ledger: DataFrame, links: DataFrame) -> DataFrame:
    """The ledger with stored (txn_nr, lodgement_nr) stamp links applied where still unset."""
    stamp = links.select("txn_nr", F.col("lodgement_nr").alias("_stamp"))
    return ledger.join(stamp, "txn_nr", "left").select(
        *[c for c in LEDGER_COLUMNS if c != "lodgement_nr"],
        F.coalesce(F.col("lodgement_nr"), F.col("_stamp")).alias("lodgement_nr"),
    )
