"""Physical plans: no Python in transaction-level jobs, pushdown, pre-aggregation, partitioned windows."""

import re

import pytest

from faresettle import jobs
from faresettle.operators import ingest
from faresettle.sources.tables import Tables


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def optimized_text(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def new_rows(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return ingest.ingest_new(t.feed, t.ledger, as_of=jobs.RUN_DATE)


JVM_ONLY = [
    "merchant_totals",
    "attribute_transactions",
    "unattributed_transactions",
    "feed_quality",
    "feed_duplicates",
    "ignored_corrections",
    "late_downloads",
    "cents_conservation",
    "lodgement_reconciliation",
    "balance_breaks",
    "card_balances",
    "settlement_replay",
    "merchant_pending_balances",
]


@pytest.mark.parametrize("name", JVM_ONLY)
def test_no_python_in_the_plan(spark, small_dir, name):
    text = plan_text(getattr(jobs, name)(spark, small_dir))
    assert not re.search(r"(BatchEvalPython|ArrowEvalPython|MapInArrow|MapInPandas|PythonUDF)", text)


def test_filters_and_columns_reach_the_scan(spark, small_dir):
    text = plan_text(new_rows(spark, small_dir))
    assert "PushedFilters: [IsNotNull(download_ts), LessThan(download_ts," in text
    totals = plan_text(jobs.merchant_totals(spark, small_dir))
    assert "PushedFilters: [IsNull(lodgement_nr)" in totals
    assert "ReadSchema: struct<terminal_id:string,amount_cents:bigint,lodgement_nr:string>" in totals


def test_hot_terminals_are_collapsed_before_the_terminal_join(spark, small_dir):
    text = optimized_text(jobs.merchant_totals(spark, small_dir))
    # The per-terminal aggregate sits below the join to the terminal map.
    join_at = text.index("Join Inner")
    assert text.index("Aggregate [terminal_id", join_at) > join_at


def test_copies_collapse_before_the_ledger_lookup(spark, small_dir):
    text = optimized_text(new_rows(spark, small_dir))
    join_at = text.index("Join LeftOuter")
    assert text.index("Aggregate [", join_at) > join_at


def test_card_windows_are_partitioned(spark, small_dir):
    text = plan_text(jobs.fraud_trail(spark, small_dir))
    windows = re.findall(r"Window \[.*?\], \[(.*?)\]", text)
    assert windows and all("card_id" in w for w in windows)


def test_report_range_reaches_the_scan(spark, small_dir):
    assert "GreaterThanOrEqual(created_ts" in plan_text(jobs.summary_totals(spark, small_dir))
    assert "GreaterThanOrEqual(txn_nr" in plan_text(jobs.ignored_corrections(spark, small_dir))


@pytest.mark.parametrize("job", [jobs.card_history, jobs.balance_breaks, jobs.fraud_trail])
def test_card_order_reads_and_shuffles_the_ledger_once(spark, small_dir, job):
    df = job(spark, small_dir)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert plan.count("FileScan parquet") == 1
    assert len(re.findall(r"- Exchange hashpartitioning\(card_id#\d+, _day#", plan)) == 1
