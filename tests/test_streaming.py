"""Streaming ingest over files that arrive in two runs of the query, with a restart between."""

import datetime as dt

from faresettle import schemas
from faresettle.operators import ingest
from faresettle.streaming import feed as streams

from helpers import canon

UTC = dt.timezone.utc


def row(txn_nr, day, card="C1", old=1000, amount=100, terminal="T1"):
    ts = dt.datetime(2025, 12, day, 8, 0, tzinfo=UTC)
    return (txn_nr, ts + dt.timedelta(days=3), terminal, card, ts, old, amount, old - amount, "A", None)


def test_restart_neither_loses_nor_repeats(spark, tmp_path):
    # Made-up feed rows: a known transaction, copies across files and a row 40 days late.
    ledger = spark.createDataFrame([row(1, 1) + (None,)], schemas.LEDGER)
    landing = str(tmp_path / "landing")
    first = [row(1, 1, amount=999), row(2, 1), row(3, 2), row(3, 2)]
    second = [row(3, 2), row(4, 3, card="C2"), (5,) + row(5, 1)[1:]]
    late = list(row(6, 1))
    late[1] = late[1] + dt.timedelta(days=40)
    second.append(tuple(late))
    spark.createDataFrame(first, schemas.FEED).coalesce(1).write.mode("append").parquet(landing)
    root = str(tmp_path / "stream")

    after_first = streams.stream_ingest(spark, landing, ledger, root).collect()
    assert sorted(r.txn_nr for r in after_first) == [2, 3]

    spark.createDataFrame(second, schemas.FEED).coalesce(1).write.mode("append").parquet(landing)
    after_restart = streams.stream_ingest(spark, landing, ledger, root).collect()

    everything = spark.createDataFrame(first + second, schemas.FEED)
    expected = ingest.ingest_new(everything, ledger).collect()
    assert canon(after_restart) == canon(expected)
    assert sorted(r.txn_nr for r in after_restart) == [2, 3, 4, 5, 6]


def test_a_replayed_batch_is_skipped(spark, tmp_path):
    ledger = spark.createDataFrame([], schemas.LEDGER)
    batch = spark.createDataFrame([row(7, 1), row(8, 1)], schemas.FEED)
    sink = streams.FeedIngest(spark, ledger, str(tmp_path / "store"))
    sink.process_batch(batch, 0)
    sink.process_batch(batch, 0)
    assert sorted(r.txn_nr for r in sink.ingested().collect()) == [7, 8]


def test_breaks_follow_late_rows(spark, tmp_path):
    # Made-up card history: row 11 breaks the chain until the late row 12 fills the gap.
    ledger = spark.createDataFrame(
        [(10, dt.datetime(2025, 12, 2, tzinfo=UTC), "T1", "C9", dt.datetime(2025, 12, 1, 8, tzinfo=UTC), 1000, 100, 900, "A", None, None),
         (11, dt.datetime(2025, 12, 2, tzinfo=UTC), "T1", "C9", dt.datetime(2025, 12, 1, 10, tzinfo=UTC), 800, 100, 700, "A", None, None)],
        schemas.LEDGER,
    )
    sink = streams.FeedIngest(spark, ledger, str(tmp_path / "store"), track_breaks=True)
    sink.initialise()
    assert [r.txn_nr for r in sink.breaks().collect()] == [11]
    late = spark.createDataFrame(
        [(12, dt.datetime(2025, 12, 20, tzinfo=UTC), "T1", "C9", dt.datetime(2025, 12, 1, 9, tzinfo=UTC), 900, 100, 800, "A", None)],
        schemas.FEED,
    )
    sink.process_batch(late, 0)
    assert sink.breaks().collect() == []


def test_breaks_recomputed_from_the_insertion_point(spark, tmp_path):
    from faresettle.operators import cards

    # Made-up history of one card: a break early on, a NULL time at the end, then a late row
    # that lands in the middle and a new row that lands after the NULL-time row.
    def at(h):
        return None if h is None else dt.datetime(2025, 12, 1, h, tzinfo=UTC)

    base = [(1, 1, 1000, 900), (2, 2, 800, 700), (3, 4, 650, 600), (4, 5, 600, 500), (5, None, 500, 400)]
    ledger = spark.createDataFrame(
        [(n, at(6), "T1", "C1", at(h), o, o - nw, nw, "A", None, None) for n, h, o, nw in base], schemas.LEDGER
    )
    sink = streams.FeedIngest(spark, ledger, str(tmp_path / "store"), track_breaks=True)
    sink.initialise()
    new = [(6, 3, 700, 650), (7, None, 999, 100)]
    batch = spark.createDataFrame(
        [(n, at(7), "T1", "C1", at(h), o, o - nw, nw, "A", None) for n, h, o, nw in new], schemas.FEED
    )
    sink.process_batch(batch, 0)
    got = sorted(tuple(r) for r in sink.breaks().collect())
    combined = ledger.unionByName(ingest.ingest_new(batch, ledger))
    expected = sorted(tuple(r) for r in cards.balance_breaks(combined).collect())
    assert got == expected
    assert [r[1] for r in got] == [2, 7]


def test_merchant_totals_add_up_across_batches(spark, tmp_path):
    ledger = spark.createDataFrame([row(1, 1) + (None,)], schemas.LEDGER)
    owners = spark.createDataFrame([("T1", 10), ("T2", 20)], "terminal_id string, merchant_id bigint")
    sink = streams.FeedIngest(spark, ledger, str(tmp_path / "store"), owners=owners)
    # Made-up batches: a known row, a copy that arrives again in the second batch, an
    # unknown terminal and a NULL amount.
    no_amount = row(3, 1)[:6] + (None, None) + row(3, 1)[8:]
    first = spark.createDataFrame([row(1, 1), row(2, 1, amount=100), no_amount], schemas.FEED)
    second = spark.createDataFrame([row(2, 1, amount=100), row(4, 2, amount=50, terminal="T2"), row(5, 2, terminal="TX")], schemas.FEED)
    sink.process_batch(first, 0)
    assert sorted(tuple(r) for r in sink.totals().collect()) == [(10, 100, 2)]
    sink.process_batch(second, 1)
    assert sorted(tuple(r) for r in sink.totals().collect()) == [(10, 100, 2), (20, 50, 1)]


def test_an_old_stream_reads_no_more_markers(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(streams, "FOLD_EVERY", 5)
    outputs = streams.CommittedOutputs(spark, str(tmp_path / "store"))
    n_files = {}
    for epoch in range(50):
        n_files[epoch] = len(outputs.commits().inputFiles())
        outputs.commit(epoch, outputs.new_attempt(epoch))
    assert max(n_files.values()) == 5 and n_files[49] == n_files[9] == 5
    assert sorted(r.epoch for r in outputs.commits().collect()) == list(range(50))


def test_breaks_stay_right_when_they_are_folded(spark, tmp_path, monkeypatch):
    from faresettle.operators import cards

    # Made-up histories of three cards; each batch brings a row for two of them, some of them late.
    monkeypatch.setattr(streams, "FOLD_EVERY", 2)
    ledger = spark.createDataFrame([row(n, 10, card=f"C{n}") + (None,) for n in (1, 2, 3)], schemas.LEDGER)
    sink = streams.FeedIngest(spark, ledger, str(tmp_path / "store"), track_breaks=True)
    sink.initialise()
    everything = []
    for epoch in range(5):
        day = 12 + epoch if epoch % 2 else 9 - epoch
        batch = [row(10 * epoch + 10 + i, day, card=f"C{1 + (epoch + i) % 3}", old=900 - 50 * epoch) for i in range(2)]
        everything += batch
        sink.process_batch(spark.createDataFrame(batch, schemas.FEED), epoch)
        combined = ledger.unionByName(ingest.ingest_new(spark.createDataFrame(everything, schemas.FEED), ledger))
        expected = cards.balance_breaks(combined).select(*streams.BREAKS.fieldNames()).collect()
        assert expected and canon(sink.breaks().collect()) == canon(expected)
    assert len(sink.outputs.read_after("touched", streams.TOUCHED, sink.outputs.folded("breaks")[0]).inputFiles()) >= 1
    assert sink.outputs.folded("breaks")[0] == f"{4:012d}"


def test_the_range_of_new_numbers_needs_no_shuffle(spark, monkeypatch):
    seen = []
    cut = ingest.in_key_range
    monkeypatch.setattr(ingest, "in_key_range", lambda ledger, feed: (seen.append(feed), cut(ledger, feed))[1])
    feed = spark.createDataFrame([row(1, 1), row(2, 1), row(2, 1)], schemas.FEED)
    ledger = spark.createDataFrame([row(1, 1) + (None,)], schemas.LEDGER)
    assert [r.txn_nr for r in ingest.ingest_new(feed, ledger).collect()] == [2]
    assert "Exchange" not in seen[0]._jdf.queryExecution().executedPlan().toString()


def test_alerts_look_at_a_row_once_unless_the_next_slot_reaches_it(spark):
    from faresettle.operators import alerts

    # Made-up uses of one card around the end of a time slot at 12:00.
    at = lambda hour, minute: dt.datetime(2025, 12, 1, hour, minute, tzinfo=UTC)
    times = [at(8, 0), at(11, 49), at(11, 50), at(11, 55), at(12, 0), at(12, 1)]
    rows = spark.createDataFrame([(i, "C1", ts, f"T{i}") for i, ts in enumerate(times)], "txn_nr long, card_id string, txn_ts timestamp, terminal_id string")
    assert alerts.in_slots(rows).count() == len(times) + 2
    assert sorted((r.txn_nr, r.terminals) for r in alerts.card_alerts(rows).collect()) == [(3, 3), (4, 3), (5, 3)]


def test_only_late_rows_make_a_batch_look_at_history(spark, tmp_path):
    from faresettle.operators import cards

    # Made-up rows: C1 goes on after its last row, with a break; C2 gets a late one; C3 is new.
    ledger = spark.createDataFrame([row(1, 5), row(2, 6, old=900), row(3, 5, card="C2"), row(4, 8, card="C2")], schemas.FEED)
    ledger = ledger.selectExpr("*", "cast(null as string) as lodgement_nr")
    batch = spark.createDataFrame([row(5, 9, old=700), row(6, 10, old=600), row(7, 6, card="C2"), row(8, 9, card="C3")], schemas.FEED)
    sink = streams.FeedIngest(spark, ledger, str(tmp_path / "store"), track_breaks=True)
    sink.initialise()
    sink.process_batch(batch, 0)
    expected = cards.balance_breaks(sink.ledger()).collect()
    assert len(expected) == 3 and canon(sink.breaks().collect()) == canon(expected)
    assert [r.card_id for r in sink.outputs.latest("touched", streams.TOUCHED).collect()] == ["C2"]


def test_stored_rows_are_read_by_column(spark):
    from faresettle.session import stored

    rows = stored(spark.createDataFrame([row(1, 1), row(2, 1)], schemas.FEED), "test-rows")
    assert sorted(r.txn_nr for r in rows.select("txn_nr").collect()) == [1, 2]
    plan = rows.select("txn_nr")._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<txn_nr:bigint>" in plan
