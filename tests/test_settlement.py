"""Laws of the settlement run over the shared tables, and failure handling."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from faresettle import jobs, schemas
from faresettle.operators import ingest, settle
from faresettle.operators.config import resolve_run_settings
from faresettle.plans import daily, replay
from faresettle.sources.tables import Tables

from helpers import canon


# The month's last day has a zero minimum, so even the smallest tables have payments.
MONTH_END = "2025-12-31"


@pytest.fixture(scope="module")
def plan(spark, small_dir):
    return jobs.RunPlan(spark, small_dir, MONTH_END)


def test_debit_equals_credits_and_numbers_are_gap_free(plan):
    rows = plan.batch.collect()
    credits = [r for r in rows if r.tran_code == 50]
    debits = [r for r in rows if r.tran_code == 13]
    assert credits and len(debits) == 1
    assert debits[0].settle_cents == sum(r.settle_cents for r in credits)
    counters = sorted(int(r.lodgement_nr[8:]) for r in rows)
    assert counters == list(range(plan.offset + 1, plan.offset + len(rows) + 1))
    assert sorted(r.seq for r in rows) == list(range(1, len(rows) + 1))
    by_merchant = sorted(credits, key=lambda r: r.merchant_id)
    assert [r.lodgement_nr for r in by_merchant] == sorted(r.lodgement_nr for r in credits)
    assert all(r.lodgement_nr.startswith("20251231") for r in rows)


def test_stamps_sum_to_their_credit(spark, plan):
    t = plan.tables
    credits = plan.credits
    stamps = settle.stamp_transactions(plan.ledger, credits, t.terminals, t.merchants)
    sums = {r.lodgement_nr: r.s for r in stamps.groupBy("lodgement_nr").agg(F.sum("amount_cents").alias("s")).collect()}
    assert sums == {r.lodgement_nr: r.settle_cents for r in credits.collect()}


def test_reingest_finds_nothing(spark, small_dir):
    t = Tables(spark, small_dir)
    new = ingest.ingest_new(t.feed, t.ledger)
    after = ingest.with_ingested(t.ledger, new)
    assert new.count() > 0
    assert ingest.ingest_new(t.feed, after).count() == 0


def test_conflicting_copies_and_null_keys_fail(spark, small_dir):
    t = Tables(spark, small_dir)
    base = t.feed.limit(1).collect()[0].asDict()
    # Made-up feed rows: two copies of one new transaction that disagree on the amount.
    a = dict(base, txn_nr=9_999_999_999, amount_cents=1)
    b = dict(base, txn_nr=9_999_999_999, amount_cents=2)
    conflicting = spark.createDataFrame([tuple(a.values()), tuple(b.values())], schemas.FEED)
    with pytest.raises(Exception, match="conflicting copies"):
        ingest.ingest_new(conflicting, t.ledger).collect()
    null_key = spark.createDataFrame([tuple(dict(base, txn_nr=None).values())], schemas.FEED)
    with pytest.raises(Exception, match="without a transaction number"):
        ingest.ingest_new(null_key, t.ledger).collect()
    same = spark.createDataFrame([tuple(a.values()), tuple(a.values())], schemas.FEED)
    assert ingest.ingest_new(same, t.ledger).count() == 1


def test_published_run_conserves_cents(spark, small_dir, tmp_path):
    t = Tables(spark, small_dir)
    store = daily.SettlementStore(spark, str(tmp_path / "store"))
    batch = jobs.daily_settlement(spark, daily.SettledTables(t, store), MONTH_END)
    run_id = store.run_on(MONTH_END)
    ledger = store.ledger(t.ledger)
    before = t.ledger.agg(F.sum("amount_cents")).first()[0]
    ingested = store.published("ingested").agg(F.sum("amount_cents")).first()[0] or 0
    total, stamped = ledger.agg(F.sum("amount_cents"), F.sum(F.when(F.col("lodgement_nr").isNotNull(), F.col("amount_cents")))).first()
    assert total == before + ingested
    run_credits = batch.filter("tran_code = 50").agg(F.sum("settle_cents")).first()[0]
    settled_before = t.ledger.filter("lodgement_nr IS NOT NULL").agg(F.sum("amount_cents")).first()[0]
    assert stamped == settled_before + run_credits
    names = {r.file_name for r in store.documents(run_id).collect()}
    assert names == {"DS_31122025_AWP.dat", "BankingSummary_31122025.txt"}


def test_series_continues_one_store(spark, small_dir, tmp_path):
    t = Tables(spark, small_dir)
    store = daily.SettlementStore(spark, str(tmp_path / "series"))
    dates = [MONTH_END, MONTH_END, "2026-01-31"]
    first, refused, last = daily.settlement_series(t, store, dates).orderBy("run_no").collect()
    assert (first.outcome, refused.outcome, last.outcome) == ("SUCCESS", "FAILURE", "SUCCESS")
    assert refused.remarks == "Run has already been run today"
    assert (refused.ingested_rows, refused.stamped_rows, refused.credits, refused.credit_cents) == (0, 0, 0, 0)
    assert refused.debit_lodgement_nr is None and refused.pending_rows == first.pending_rows
    assert last.pending_rows == first.pending_rows + last.ingested_rows - last.stamped_rows
    # Counters continue without a gap, no row is paid twice, and the open rows are the ledger's.
    counters = sorted(int(r.lodgement_nr[8:]) for r in store.published("settlements").collect())
    assert counters == list(range(counters[0], counters[0] + first.credits + last.credits + (last.credits > 0) + 1))
    stamps = store.published("stamps")
    assert stamps.count() == stamps.select("txn_nr").distinct().count() == first.stamped_rows + last.stamped_rows
    after = daily.SettledTables(t, store)
    assert after.ledger.filter("lodgement_nr IS NULL").count() == last.pending_rows
    # A later run starts from the open rows alone.
    assert "stamps" not in store.open_rows(t.ledger)._jdf.queryExecution().toString()


def test_stopped_run_leaves_nothing_and_retry_pays_once(spark, small_dir, tmp_path):
    t = Tables(spark, small_dir)
    store = daily.SettlementStore(spark, str(tmp_path / "store"))
    plan = jobs.RunPlan(spark, small_dir, MONTH_END)
    # A run stopped after writing its batch: a start event and unpublished output only.
    run_id = daily.next_run_id(store.run_events(t.run_log))
    store.append_event(run_id, plan.run_ts, plan.run_ts, "FAILURE", "Initial run entry creation")
    store.write("ingested", run_id, plan.ingested)
    store.write("settlements", run_id, plan.batch)
    assert store.published("settlements").count() == 0
    events = store.run_events(t.run_log)
    assert not daily.admitted(events, run_id + 1, plan.day)
    assert daily.admitted(events, run_id + 1, plan.day, retry_failed=True)
    retry = daily.daily_settlement(t, store, plan.day, retry_failed=True)
    expected = sorted(tuple(r) for r in plan.batch.drop("seq").collect())
    assert sorted(tuple(r) for r in retry.collect()) == expected
    assert store.published("settlements").count() == len(expected)
    stamps = store.published("stamps")
    assert stamps.count() == stamps.select("txn_nr").distinct().count()


def test_replay_equals_daily_runs(spark, small_dir, tmp_path):
    t = Tables(spark, small_dir)
    store = daily.SettlementStore(spark, str(tmp_path / "replay-store"))
    days = [dt.date(2025, 12, 29) + dt.timedelta(days=i) for i in range(4)]
    published = []
    for d in days:
        for r in daily.daily_settlement(t, store, d).filter("tran_code = 50").collect():
            published.append((d, r.merchant_id, r.settle_cents))
    dmin = resolve_run_settings(t, need_organisation=False).dmin_cents
    paid = replay.settlement_replay(t.feed, t.ledger, t.terminals, t.merchants, dmin, days[0], days[-1])
    assert sorted((r.run_date, r.merchant_id, r.settle_cents) for r in paid.collect()) == sorted(published)


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    first = sorted(tuple(r) for r in jobs.settlement_replay(spark, small_dir).collect())
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        second = sorted(tuple(r) for r in jobs.settlement_replay(spark, small_dir).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert first == second


def test_control_totals_of_a_run(spark, small_dir, plan):
    totals = jobs.control_totals(spark, small_dir, MONTH_END).collect()
    credits = [r.settle_cents for r in plan.batch.collect() if r.tran_code == 50]
    assert [tuple(r) for r in totals] == [(0, sum(credits), sum(credits), len(credits) + 1)]


def test_estimated_cards_are_close(spark, small_dir):
    feed = Tables(spark, small_dir).feed
    days = feed.groupBy(F.to_date("download_ts").alias("download_date"))
    exact = {r.download_date: r.n for r in days.agg(F.count_distinct("card_id").alias("n")).collect()}
    estimated = {r[0]: r.cards_estimate for r in jobs.approx_distinct_cards(spark, small_dir).collect()}
    assert estimated.keys() == exact.keys()
    assert all(abs(estimated[day] - n) <= max(1, 0.05 * n) for day, n in exact.items())


def test_looking_at_a_store_pays_nobody(spark, small_dir, tmp_path):
    tables = daily.SettledTables(Tables(spark, small_dir), daily.SettlementStore(spark, str(tmp_path / "store")))

    def shown():
        parts = [jobs.bank_file, jobs.write_documents, jobs.settlement_records, jobs.stamp_transactions, jobs.current_ledger]
        return [canon(part(spark, tables, run_date=MONTH_END).collect()) for part in parts]

    assert [len(rows) for rows in shown()] == [0, 0, 0, 0, tables.base.ledger.count()]
    added = jobs.ingest_new(spark, tables, as_of=MONTH_END)
    assert added.count() > 0 and jobs.ingest_new(spark, tables, as_of=MONTH_END).count() == 0
    assert jobs.current_ledger(spark, tables).count() == tables.base.ledger.count() + added.count()

    batch = jobs.daily_settlement(spark, tables, MONTH_END)
    direct = jobs.daily_settlement(spark, small_dir, MONTH_END)
    assert canon(batch.collect()) == canon(direct.collect())  # the run pays the rows that were added before it
    before = shown()
    lines, written, records, stamps, ledger = before
    assert len(lines) == batch.count() + 2 and written == lines and len(records) == batch.count() - 1
    assert len(stamps) == sum(r[-1] is not None for r in ledger) - tables.base.ledger.filter("lodgement_nr IS NOT NULL").count()
    assert shown() == before and len(tables.store.published_runs().collect()) == 1
    assert tables.store.added_rows(tables.store.last_published()).count() == 0
