"""Runnable jobs: each takes a SparkSession and the folder holding the scheme's tables.

Every job reads whole tables from ``tables_dir`` (``<name>.parquet`` each) and returns a
DataFrame. In place of a folder, ``SettledTables`` name a lasting store too: reports then show
what earlier runs published, and a daily run continues from it. Without a store, jobs that publish
output (the daily run and its parts) write it under a fresh folder inside the session's checkpoint
folder and return what they published.
Defaults for run and report dates can be overridden by keyword.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faresettle.functions.dates import as_date, dates_between, epoch_seconds as epoch_seconds_expr
from faresettle.functions.money import cents_to_dollars as cents_to_dollars_expr
from faresettle.functions.money import dollars_to_cents as dollars_to_cents_expr
from faresettle.functions.text import fit_left, format_bsb as format_bsb_expr, zero_pad_text
from faresettle.operators import alerts, attribution, audit, blockers, cards, config, explanations, ingest, runs, settle, usage
from faresettle.plans import daily, documents, reissue, replay, statements
from faresettle.schemas import SETTLEMENT_COLUMNS
from faresettle.session import checkpointed, scratch_path, stored
from faresettle.sources import documents as docio
from faresettle.sources.tables import open_tables

RUN_DATE = dt.date(2025, 12, 2)
MONTH_END_DATE = dt.date(2025, 12, 31)
REPORT_DATE = dt.date(2025, 11, 14)
REPLAY_START = dt.date(2025, 12, 1)
REPLAY_END = dt.date(2026, 1, 31)
MINIMUM_START = dt.date(2025, 11, 1)
MINIMUM_END = dt.date(2026, 2, 28)
HISTORY_START = dt.date(2025, 11, 1)
HISTORY_END = dt.date(2025, 11, 30)
ADMISSION_END = dt.date(2025, 12, 31)
# A day, a second attempt on it, the day after, and two month ends.
SERIES_DATES = (RUN_DATE, RUN_DATE, dt.date(2025, 12, 3), MONTH_END_DATE, dt.date(2026, 1, 31))
# Size of one file of a long fraud report.
FRAUD_FILE_ROWS = 1_000_000


# ---------------------------------------------------------------------------------------
# Sources, settings and scalar expressions
# ---------------------------------------------------------------------------------------
def scan_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw feed, every row and copy, under its declared ten-column schema."""
    return open_tables(spark, tables_dir).feed


def active_parameters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each (kind, code) with active settings rows: how many, and the value when exactly one."""
    return config.active_parameters(open_tables(spark, tables_dir).settings)


def reference_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reference id with its value when exactly one row carries it."""
    return config.reference_lookup(open_tables(spark, tables_dir).references)


def paying_organisation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bank details of the organisation named by the active ORGID setting."""
    t = open_tables(spark, tables_dir)
    return config.paying_organisation(t.organisations, t.settings)


def minimum_settlement(spark: SparkSession, tables_dir: str, start=MINIMUM_START, end=MINIMUM_END) -> DataFrame:
    """The settlement threshold in cents for every run date in a range."""
    return config.minimum_settlement(spark, open_tables(spark, tables_dir).references, start, end)


def format_bsb(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each merchant's bank-branch code printed as 999-999."""
    m = open_tables(spark, tables_dir).merchants
    return m.select("merchant_id", "bsb", format_bsb_expr(F.col("bsb")).alias("bsb_formatted"))


def cents_to_dollars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every settlement amount as two-decimal dollar text."""
    s = open_tables(spark, tables_dir).settlements
    return s.select("lodgement_nr", "settle_cents", cents_to_dollars_expr(F.col("settle_cents")).alias("dollars"))


def cents_to_dollars_legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every settlement amount in the older report money format."""
    s = open_tables(spark, tables_dir).settlements
    from faresettle.functions.money import cents_to_dollars_legacy as legacy

    return s.select("lodgement_nr", "settle_cents", legacy(F.col("settle_cents")).alias("dollars"))


def dollars_to_cents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reference value read as dollars and converted to cents exactly."""
    r = open_tables(spark, tables_dir).references
    return r.select("reference_id", "value", dollars_to_cents_expr(F.col("value")).alias("cents"))


def epoch_seconds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ledger transaction time as whole seconds since 1970-01-01 UTC."""
    led = open_tables(spark, tables_dir).ledger
    return led.select("txn_nr", "txn_ts", epoch_seconds_expr(F.col("txn_ts")).alias("epoch_seconds"))


def fixed_width_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each merchant's BSB, account and title as bank-file detail fields."""
    m = open_tables(spark, tables_dir).merchants
    return m.select(
        "merchant_id",
        fit_left(format_bsb_expr(F.col("bsb")), 7).alias("bsb_field"),
        zero_pad_text(F.col("account_nr"), 9).alias("account_field"),
        fit_left(F.col("account_title"), 32, upper=True).alias("title_field"),
    )


# ---------------------------------------------------------------------------------------
# Attribution, ingest and feed quality
# ---------------------------------------------------------------------------------------
def pending_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger rows not yet settled."""
    return attribution.pending_transactions(open_tables(spark, tables_dir).ledger)


def attribute_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger rows with the merchant owning their terminal; unattributable rows left out."""
    t = open_tables(spark, tables_dir)
    return attribution.attribute_transactions(t.ledger, t.terminals, t.merchants)


def unattributed_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger rows that can never be settled, with the reason."""
    t = open_tables(spark, tables_dir)
    return attribution.unattributed_transactions(t.ledger, t.terminals, t.merchants)


def ingest_new(spark: SparkSession, tables_dir: str, as_of=RUN_DATE) -> DataFrame:
    """Append the feed rows downloaded by ``as_of`` that the ledger lacks, once each, as pending rows.

    Returns the rows that this call appended. In a lasting store all jobs see them, and the next run pays them.
    """
    tables, _ = _with_store(spark, tables_dir)
    known = tables.store.known_transactions(tables.base.ledger)
    return tables.store.add_rows(ingest.ingest_new(tables.feed, known, as_of=as_of))


def feed_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction numbers the feed delivers more than once, and whether the copies agree."""
    return ingest.feed_duplicates(open_tables(spark, tables_dir).feed)


def ignored_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows that change a transaction the ledger already holds (never applied)."""
    t = open_tables(spark, tables_dir)
    return ingest.ignored_corrections(t.feed, t.ledger)


def feed_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per download day: volume, copies, known keys, unknown terminals, gaps, lateness, errors."""
    t = open_tables(spark, tables_dir)
    return audit.feed_quality(t.feed, t.ledger, t.terminals)


def late_downloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions and cents by days between use and download."""
    return audit.late_downloads(open_tables(spark, tables_dir).feed)


def terminal_merchant_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orphan terminals, merchants without terminals and unknown terminals in use."""
    t = open_tables(spark, tables_dir)
    return audit.terminal_merchant_integrity(t.terminals, t.merchants, t.ledger, t.feed)


def approx_distinct_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct cards per download day, with exact row counts."""
    return cards.approx_distinct_cards(open_tables(spark, tables_dir).feed)


# ---------------------------------------------------------------------------------------
# Settlement of one run, computed without publishing
# ---------------------------------------------------------------------------------------
class RunPlan:
    """All DataFrames of one daily run on ``run_date``, lazily, from the input tables."""

    def __init__(self, spark: SparkSession, tables_dir: str, run_date=RUN_DATE):
        self.tables = t = open_tables(spark, tables_dir)
        self.day = as_date(run_date)
        self.run_ts = settle.run_timestamp(self.day)
        sources = [t.settlements.select("lodgement_nr"), t.ledger.select("lodgement_nr")]
        self.settings = config.resolve_run_settings(t, counter_sources=sources)
        self.ingested = ingest.ingest_new(t.feed, t.ledger, as_of=self.day)
        self.ledger = ingest.with_ingested(t.ledger, self.ingested)
        self.offset = self.settings.offset
        self.minimum = self.settings.minimum_for(self.day)
        # One row per due merchant; checkpointed so credits and the debit read one result.
        self.due = checkpointed(settle.merchant_totals(self.ledger, t.terminals, t.merchants, self.minimum))
        settle.check_capacity(self.due)
        self.numbers = settle.lodgement_numbers(self.due, self.offset, self.day, int(self.settings.organisation.org_id))
        self.credits = settle.settlement_records(self.due, self.numbers, self.settings.variables, self.run_ts)
        self.debit = settle.organisation_debit(self.credits, self.settings.organisation, self.settings.variables, self.run_ts)
        self.batch = settle.settlement_batch(self.credits, self.debit, self.offset)

    def filed_batch(self) -> DataFrame:
        return documents.with_file(self.batch, self.day)


def merchant_totals(spark: SparkSession, tables_dir: str, run_date=RUN_DATE) -> DataFrame:
    """Merchants whose pending total in the current ledger is above the run date's minimum."""
    t = open_tables(spark, tables_dir)
    minimum = config.resolve_run_settings(t, need_organisation=False).minimum_for(run_date)
    return settle.merchant_totals(t.ledger, t.terminals, t.merchants, minimum)


def due_merchant_count(spark: SparkSession, tables_dir: str, run_date=RUN_DATE) -> DataFrame:
    """How many merchants are due on the run date, and their cents."""
    return settle.due_merchant_count(merchant_totals(spark, tables_dir, run_date))


def merchant_pending_balances(spark: SparkSession, tables_dir: str, run_date=RUN_DATE) -> DataFrame:
    """Every merchant's pending balance and whether it is due on the run date."""
    t = open_tables(spark, tables_dir)
    minimum = config.resolve_run_settings(t, need_organisation=False).minimum_for(run_date)
    return audit.merchant_pending_balances(t.ledger, t.terminals, t.merchants, minimum)


def lodgement_numbers(spark: SparkSession, tables_dir: str, run_date=RUN_DATE) -> DataFrame:
    """The lodgement numbers a run issues: credits in merchant order, then the debit."""
    return RunPlan(spark, tables_dir, run_date).numbers


def organisation_debit(spark: SparkSession, tables_dir: str, run_date=RUN_DATE) -> DataFrame:
    """The balancing debit a run writes against the paying organisation."""
    return RunPlan(spark, tables_dir, run_date).debit


def settlement_batch(spark: SparkSession, tables_dir: str, run_date=RUN_DATE) -> DataFrame:
    """A run's credits then its debit, as the daily run would publish them."""
    return RunPlan(spark, tables_dir, run_date).batch


def control_totals(spark: SparkSession, tables_dir: str, run_date=RUN_DATE) -> DataFrame:
    """The bank file's net, credit, debit and record-count totals for a run."""
    return settle.control_totals(RunPlan(spark, tables_dir, run_date).batch)


def bank_header(spark: SparkSession, tables_dir: str, run_date=RUN_DATE) -> DataFrame:
    """The bank file's header record for a run."""
    plan = RunPlan(spark, tables_dir, run_date)
    return documents.bank_header(plan.filed_batch(), plan.settings.variables, plan.settings.organisation)


def bank_details(spark: SparkSession, tables_dir: str, run_date=RUN_DATE) -> DataFrame:
    """The bank file's detail records for a run, one per credit and the debit."""
    return documents.bank_details(RunPlan(spark, tables_dir, run_date).filed_batch())


def bank_footer(spark: SparkSession, tables_dir: str, run_date=RUN_DATE) -> DataFrame:
    """The bank file's footer record for a run."""
    plan = RunPlan(spark, tables_dir, run_date)
    return documents.bank_footer(plan.filed_batch(), plan.settings.variables)


def month_end_settlement(spark: SparkSession, tables_dir: str, run_date=MONTH_END_DATE) -> DataFrame:
    """What a month-end run pays: every positive pending total."""
    t = open_tables(spark, tables_dir)
    minimum = config.resolve_run_settings(t, need_organisation=False).minimum_for(run_date)
    ledger = ingest.with_ingested(t.ledger, ingest.ingest_new(t.feed, t.ledger, as_of=run_date))
    totals = settle.pending_by_merchant(ledger, t.terminals, t.merchants)
    return totals.filter(F.col("total_cents") > F.lit(minimum)).select(
        "merchant_id", F.col("total_cents").cast("long").alias("settle_cents"), F.col("txn_count").cast("long").alias("txn_count")
    )


MONTH_END_SETTLEMENT_SQL = """
WITH new_rows AS (
  SELECT DISTINCT f.txn_nr, f.terminal_id, f.amount_cents
  FROM card_feed f
  WHERE f.download_ts < TIMESTAMPTZ '2026-01-01 00:00:00+00'
    AND NOT EXISTS (SELECT 1 FROM txn_ledger l WHERE l.txn_nr = f.txn_nr)
), pending AS (
  SELECT terminal_id, amount_cents FROM txn_ledger WHERE lodgement_nr IS NULL
  UNION ALL
  SELECT terminal_id, amount_cents FROM new_rows
)
SELECT t.merchant_id, CAST(sum(p.amount_cents) AS BIGINT) AS settle_cents, count(*) AS txn_count
FROM pending p
JOIN terminal_map t ON p.terminal_id = t.terminal_id
JOIN merchant_accounts m ON t.merchant_id = m.merchant_id
GROUP BY t.merchant_id
HAVING sum(p.amount_cents) > 0
"""


def payment_blockers(spark: SparkSession, tables_dir: str, run_date=RUN_DATE) -> DataFrame:
    """What would stop the bank file of a run: bank details of due merchants and the payer, and settings."""
    t = open_tables(spark, tables_dir)
    minimum = config.resolve_run_settings(t, need_organisation=False).minimum_for(run_date)
    ledger = ingest.with_ingested(t.ledger, ingest.ingest_new(t.feed, t.ledger, as_of=run_date))
    due = checkpointed(settle.merchant_totals(ledger, t.terminals, t.merchants, minimum))
    return blockers.payment_blockers(due, t.settings, t.organisations)


# ---------------------------------------------------------------------------------------
# The published daily run
# ---------------------------------------------------------------------------------------
def _with_store(spark: SparkSession, tables_dir) -> tuple[daily.SettledTables, bool]:
    """The tables with their store, and whether it is a lasting one."""
    tables = open_tables(spark, tables_dir)
    if isinstance(tables, daily.SettledTables):
        return tables, True
    return daily.SettledTables(tables, daily.SettlementStore(spark, scratch_path(spark, "daily"))), False


def _settled(spark: SparkSession, tables_dir, run_date, check_admission: bool = True) -> tuple[daily.SettledTables, int | None]:
    """The tables after the run of ``run_date``, and that run's id.

    In a lasting store this is the run that was published on that day, or none: looking at a run never
    starts one. Tables without a store have no runs to show, so the day is settled in a fresh one. There,
    jobs that show one part of the run answer what it would be and pass ``check_admission=False``.
    """
    tables, lasting = _with_store(spark, tables_dir)
    if lasting:
        return tables, tables.store.run_on(run_date)
    daily.daily_settlement(tables.base, tables.store, run_date, check_admission=check_admission)
    return tables, daily.last_run_id(tables.store)


def settlement_series(spark: SparkSession, tables_dir: str, run_dates=SERIES_DATES) -> DataFrame:
    """Run the daily settlement for each of ``run_dates`` against one store; one row per run."""
    tables, _ = _with_store(spark, tables_dir)
    return daily.settlement_series(tables.base, tables.store, run_dates)


def daily_settlement(spark: SparkSession, tables_dir: str, run_date=RUN_DATE) -> DataFrame:
    """Run and publish the daily settlement for ``run_date``; returns the published batch."""
    tables, _ = _with_store(spark, tables_dir)
    return daily.daily_settlement(tables.base, tables.store, run_date)


def settlement_records(spark: SparkSession, tables_dir: str, run_date=RUN_DATE) -> DataFrame:
    """The credits that the run of ``run_date`` appended to the settlement table."""
    tables, run_id = _settled(spark, tables_dir, run_date, check_admission=False)
    return tables.store.run_output("settlements", run_id).filter(F.col("tran_code") == settle.CREDIT_CODE).select(*SETTLEMENT_COLUMNS)


def stamp_transactions(spark: SparkSession, tables_dir: str, run_date=RUN_DATE) -> DataFrame:
    """The ledger rows that the run of ``run_date`` stamped, and their numbers."""
    tables, run_id = _settled(spark, tables_dir, run_date, check_admission=False)
    return tables.store.run_output("stamps", run_id)


def current_ledger(spark: SparkSession, tables_dir: str, run_date=RUN_DATE) -> DataFrame:
    """The ledger as it stands: in a lasting store as left by all runs, otherwise after one run on ``run_date``."""
    return _settled(spark, tables_dir, run_date, check_admission=False)[0].ledger


def bank_file(spark: SparkSession, tables_dir: str, run_date=RUN_DATE) -> DataFrame:
    """The bank file of the run of ``run_date`` as written, line by line."""
    tables, run_id = _settled(spark, tables_dir, run_date)
    return tables.store.documents(run_id).filter(F.col("file_name") == documents.bank_file_name(run_date))


def write_documents(spark: SparkSession, tables_dir: str, run_date=RUN_DATE) -> DataFrame:
    """Write a run's bank file to a fresh folder and read the written lines back."""
    docs = bank_file(spark, tables_dir, run_date)
    written = docio.write_documents(docs, scratch_path(spark, "documents"))
    return docio.read_documents(spark, written)


# ---------------------------------------------------------------------------------------
# Reports and history
# ---------------------------------------------------------------------------------------
def settlements_on_date(spark: SparkSession, tables_dir: str, report_date=REPORT_DATE) -> DataFrame:
    """Settlement records of one report day, in the order the summary lists them."""
    return audit.settlements_on_date(open_tables(spark, tables_dir).settlements, report_date)


def summary_totals(spark: SparkSession, tables_dir: str, start=HISTORY_START, end=HISTORY_END) -> DataFrame:
    """Per day of a range: debit and credit totals as the banking summary prints them."""
    return audit.summary_totals(spark, open_tables(spark, tables_dir).settlements, start, end)


def banking_summary(spark: SparkSession, tables_dir: str, report_date=REPORT_DATE) -> DataFrame:
    """The daily banking summary of ``report_date`` over the settlement history."""
    return documents.banking_summary(spark, open_tables(spark, tables_dir).settlements, report_date)


def settlement_balance_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day of the settlement history: credits against the debits that fund them."""
    return audit.settlement_balance_check(open_tables(spark, tables_dir).settlements)


def merchant_payment_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each merchant was credited per calendar month."""
    return audit.merchant_payment_history(open_tables(spark, tables_dir).settlements)


def cents_conservation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger cents split into settled and pending, unattributable cents, cents credited."""
    t = open_tables(spark, tables_dir)
    return audit.cents_conservation(t.ledger, t.terminals, t.merchants, t.settlements)


def lodgement_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each lodgement number's stamped rows against its credit."""
    t = open_tables(spark, tables_dir)
    return audit.lodgement_reconciliation(t.ledger, t.settlements)


def lodgement_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stamped ledger row with the credit that paid it."""
    t = open_tables(spark, tables_dir)
    return audit.lodgement_transactions(t.ledger, t.settlements)


def run_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current status of every run from the run events, and whether it was its day's first."""
    return runs.run_history(open_tables(spark, tables_dir).run_log)


def date_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date texts and file names of every date a run started on."""
    return runs.date_labels(runs.run_history(open_tables(spark, tables_dir).run_log))


def amount_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger rows whose new balance is not old balance minus amount."""
    return audit.amount_mismatches(open_tables(spark, tables_dir).ledger)


def run_admission(spark: SparkSession, tables_dir: str, start=HISTORY_START, end=ADMISSION_END) -> DataFrame:
    """For each date of a range, whether a run may start under both admission rules."""
    return runs.run_admission(spark, open_tables(spark, tables_dir).run_log, start, end)


def reissue_bank_files(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Print the bank file of every past settlement day again, from the stored records alone.

    The files go to ``folder``, where they replace those of the same name, or to a fresh one. Beside them,
    ``without_bank_file.txt`` lists the dates that get none, with the reason.
    """
    t = open_tables(spark, tables_dir)
    records = checkpointed(reissue.repaired_records(t.settlements, t.ledger))
    dates = checkpointed(reissue.file_dates(records))
    lines = checkpointed(reissue.reissued_files(records, dates, config.resolve_run_settings(t, need_organisation=False).variables))
    # One row per date.
    left_out = dates.filter(F.col("reason").isNotNull()).select(
        F.lit("without_bank_file.txt").alias("file_name"),
        (F.row_number().over(Window.orderBy("run_date")) + 1).cast("long").alias("line_no"),
        F.concat_ws("  ", F.col("run_date").cast("string"), "reason").alias("line"),
    )
    heading = spark.createDataFrame([("without_bank_file.txt", 1, "run_date    reason")], left_out.schema)
    docio.write_documents(lines.unionByName(heading).unionByName(left_out), folder or scratch_path(spark, "reissued"))
    return lines


# ---------------------------------------------------------------------------------------
# Cards and fraud
# ---------------------------------------------------------------------------------------
def distinct_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every card of the ledger with its number of rows."""
    return cards.distinct_cards(open_tables(spark, tables_dir).ledger)


def card_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each card's rows with their position in card order."""
    return cards.card_history(open_tables(spark, tables_dir).ledger)


def balance_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose opening balance differs from the card's previous closing balance."""
    return cards.balance_breaks(open_tables(spark, tables_dir).ledger)


def first_break_per_card(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each card's earliest break and its number of breaks."""
    return cards.first_break_per_card(open_tables(spark, tables_dir).ledger)


def flagged_card_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole history of every card with a balance break."""
    return cards.flagged_card_history(open_tables(spark, tables_dir).ledger)


def fraud_trail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of each flagged card labelled before, break or after its first break."""
    return cards.fraud_trail(open_tables(spark, tables_dir).ledger)


def terminal_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per terminal with balance breaks: how many, on how many cards, and the cents gained and lost."""
    t = open_tables(spark, tables_dir)
    return cards.terminal_breaks(t.ledger, t.terminals)


def card_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each card's latest known balance."""
    return cards.card_balances(open_tables(spark, tables_dir).ledger)


def break_explanations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why each balance break of the ledger is there: late rows, unreadable ones, or missing money."""
    t = open_tables(spark, tables_dir)
    # Read for the running totals and for rows without card or time.
    return explanations.break_explanations(t.ledger, checkpointed(ingest.ingest_new(t.feed, t.ledger)))


def card_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uses of a card at three or more terminals within ten minutes, over ledger and feed."""
    t = open_tables(spark, tables_dir)
    return alerts.card_alerts(ingest.full_ledger(t.feed, t.ledger))


def fraud_cases(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """The cards to investigate: those with breaks that nothing explains, or with alerts.

    The history of each such card, in card order and with the rows in question marked, is written as Parquet
    to ``histories`` in ``folder``, which must not hold any yet, or in a fresh one.
    """
    t = open_tables(spark, tables_dir)
    full = stored(ingest.full_ledger(t.feed, t.ledger), "full-ledger")
    suspicious = checkpointed(explanations.suspicious_rows(full))
    histories = explanations.case_histories(full, suspicious)
    histories.repartitionByRange("card_id", "position").sortWithinPartitions("card_id", "position").write.parquet(
        f"{folder or scratch_path(spark, 'fraud-cases')}/histories"
    )
    return explanations.fraud_cases(full, suspicious)


def card_float(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every day, how much money the scheme's cards hold and what changed it."""
    t = open_tables(spark, tables_dir)
    return usage.card_float(ingest.full_ledger(t.feed, t.ledger))


def terminal_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spells in which a terminal recorded nothing although it would normally have been used."""
    t = open_tables(spark, tables_dir)
    return usage.terminal_outages(ingest.full_ledger(t.feed, t.ledger), t.terminals)


def correction_adjustments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each merchant was over- or underpaid because corrections of known transactions are ignored."""
    t = open_tables(spark, tables_dir)
    return usage.correction_adjustments(t.feed, t.ledger, attribution.terminal_owners(t.terminals, t.merchants))


def fraud_report(spark: SparkSession, tables_dir: str, report_date=RUN_DATE, parts: int = 1) -> DataFrame:
    """The fraud report over the whole ledger, optionally split into ``parts`` files."""
    trail = checkpointed(cards.fraud_trail(open_tables(spark, tables_dir).ledger))
    return documents.fraud_report(spark, trail, report_date, parts=parts)


def report_files(spark: SparkSession, tables_dir: str, report_date=RUN_DATE, folder: str | None = None) -> DataFrame:
    """Write the banking summary of every past settlement day and the fraud report; list what each holds.

    The files go to ``folder``, where they replace reports of the same name, or to a fresh one. A long fraud
    report spans several files.
    """
    t = open_tables(spark, tables_dir)
    ranked = audit.ranked_by_day(t.settlements)
    lines = checkpointed(audit.summary_lines(ranked, ranked.select("report_date").distinct()))
    trail = checkpointed(cards.fraud_trail(t.ledger))
    held = trail.agg(F.count(F.lit(1)).alias("record_lines"), F.countDistinct("card_id").alias("flagged_cards"))
    parts = 1 + held.first()["record_lines"] // FRAUD_FILE_ROWS
    reports = documents.banking_summaries(lines).unionByName(documents.fraud_report(spark, trail, report_date, parts=parts))
    folder = folder or scratch_path(spark, "reports")
    present = [path.rsplit("/", 1)[-1] for path in docio.list_files(spark, folder)]
    docio.write_documents(reports.unionByName(documents.replaced_parts(spark, report_date, parts, present)), folder)
    summaries = lines.filter(F.col("line_kind") == "total").select(
        F.lit("summary").alias("kind"),
        "report_date",
        (F.col("line_order") - 1).alias("record_lines"),
        "debit_cents",
        "credit_cents",
        F.lit(None).cast("long").alias("flagged_cards"),
    )
    fraud = held.select(
        F.lit("fraud").alias("kind"),
        F.lit(as_date(report_date)).alias("report_date"),
        "record_lines",
        F.lit(None).cast("long").alias("debit_cents"),
        F.lit(None).cast("long").alias("credit_cents"),
        "flagged_cards",
    )
    return summaries.unionByName(fraud)


# ---------------------------------------------------------------------------------------
# Date-range replay
# ---------------------------------------------------------------------------------------
def settlement_replay(spark: SparkSession, tables_dir: str, start=REPLAY_START, end=REPLAY_END) -> DataFrame:
    """Every payment daily runs from ``start`` to ``end`` would make, computed in one job."""
    t = open_tables(spark, tables_dir)
    dmin = config.resolve_run_settings(t, need_organisation=False).dmin_cents
    return replay.settlement_replay(t.feed, t.ledger, t.terminals, t.merchants, dmin, start, end)


def merchant_statements(spark: SparkSession, tables_dir: str, start=REPLAY_START, end=REPLAY_END) -> DataFrame:
    """Every merchant's monthly statement over the daily runs from ``start`` to ``end``."""
    t = open_tables(spark, tables_dir)
    dmin = config.resolve_run_settings(t, need_organisation=False).dmin_cents
    # One row per merchant and active day; new amounts and payments read one result.
    sums = checkpointed(replay.daily_merchant_sums(t.feed, t.ledger, t.terminals, t.merchants, start, end))
    return statements.merchant_statements(sums, t.merchants, dmin, start, end)


def _replayed(t, start, end) -> tuple[DataFrame, config.RunSettings]:
    """The numbered batches of every run date with payments, and the settings behind them."""
    sources = [t.settlements.select("lodgement_nr"), t.ledger.select("lodgement_nr")]
    settings = config.resolve_run_settings(t, counter_sources=sources)
    payments = replay.settlement_replay(t.feed, t.ledger, t.terminals, t.merchants, settings.dmin_cents, start, end)
    # One row per payment; header, details and footer read one result.
    payments = checkpointed(payments)
    return replay.replay_batches(payments, t.merchants, settings, settings.offset), settings


def _replay_files(spark: SparkSession, tables_dir: str, start, end) -> DataFrame:
    batches, settings = _replayed(open_tables(spark, tables_dir), start, end)
    return documents.bank_file(batches, settings.variables, settings.organisation)


def settlement_replay_documents(
    spark: SparkSession, tables_dir: str, start=REPLAY_START, end=REPLAY_END, folder: str | None = None
) -> DataFrame:
    """Write the bank files and the banking summary of every run date of the range; returns the summaries' content.

    A summary lists the day's earlier settlement records too. The files go to ``folder``, where they
    replace those of the same name, or to a fresh one.
    """
    t = open_tables(spark, tables_dir)
    batches, settings = _replayed(t, start, end)
    earlier = audit.created_between(t.settlements, as_date(start), as_date(end))
    ranked = audit.ranked_by_day(earlier.select(*SETTLEMENT_COLUMNS).unionByName(batches.select(*SETTLEMENT_COLUMNS)))
    lines = checkpointed(audit.summary_lines(ranked, dates_between(spark, start, end, "report_date")))
    files = documents.bank_file(batches, settings.variables, settings.organisation).unionByName(documents.banking_summaries(lines))
    docio.write_documents(files, folder or scratch_path(spark, "replay-documents"))
    return lines


def replay_bank_files(spark: SparkSession, tables_dir: str, start=REPLAY_START, end=REPLAY_END) -> DataFrame:
    """Every bank file of the range, written one file per run date and returned as lines."""
    written = docio.write_documents(_replay_files(spark, tables_dir, start, end), scratch_path(spark, "replay-files"))
    return docio.read_documents(spark, written)


def read_bank_files(spark: SparkSession, tables_dir: str, start=REPLAY_START, end=REPLAY_END) -> DataFrame:
    """Writes the range's bank files, then loads their detail records back."""
    written = docio.write_documents(_replay_files(spark, tables_dir, start, end), scratch_path(spark, "replay-files"))
    return docio.read_bank_files(spark, written)
