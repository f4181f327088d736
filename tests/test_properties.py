"""Property tests: card order against a brute-force ordering in plain Python."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from faresettle import schemas
from faresettle.operators import cards

UTC = dt.timezone.utc
BASE = dt.datetime(2025, 12, 1, tzinfo=UTC)

row_strategy = st.tuples(
    st.sampled_from(["0001", "001", "1", "A", None]),
    st.one_of(st.none(), st.integers(min_value=0, max_value=5)),
    st.one_of(st.none(), st.integers(min_value=0, max_value=3)),
    st.one_of(st.none(), st.integers(min_value=0, max_value=3)),
)


def brute_force(rows):
    """{txn_nr: (position, prev_new_cents, is_break)} by sorting each card's rows in Python."""
    out = {}
    by_card = {}
    for r in rows:
        if r[3] is not None:
            by_card.setdefault(r[3], []).append(r)
    for card_rows in by_card.values():
        card_rows.sort(key=lambda r: (r[4] is None, r[4] or BASE, r[0]))
        previous = None
        for i, r in enumerate(card_rows, start=1):
            prev_new = previous[7] if previous else None
            broken = i > 1 and r[5] is not None and prev_new is not None and r[5] != prev_new
            out[r[0]] = (i, prev_new, broken)
            previous = r
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(row_strategy, min_size=1, max_size=40), partitions=st.integers(min_value=1, max_value=9))
def test_card_order_matches_brute_force(spark, rows, partitions):
    # Made-up rows: few cards and times, so ties, NULL times and NULL balances are common.
    ledger_rows = []
    for i, (card, hour, old, new) in enumerate(rows):
        ts = None if hour is None else BASE + dt.timedelta(hours=hour)
        ledger_rows.append((1000 - i, BASE, "T1", card, ts, old, 1, new, "A", None, None))
    ledger = spark.createDataFrame(ledger_rows, schemas.LEDGER)
    # Keep every range partition (no coalescing) so cards are cut at partition boundaries.
    keys = ["spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled"]
    previous = {k: spark.conf.get(k) for k in keys}
    spark.conf.set(keys[0], str(partitions))
    spark.conf.set(keys[1], "false")
    try:
        got = {r.txn_nr: (r.position, r.prev_new_cents, r.is_break) for r in cards.card_order(ledger).collect()}
    finally:
        for k, v in previous.items():
            spark.conf.set(k, v)
    assert got == brute_force(ledger_rows)


def simulate_daily_runs(feed_rows, owners, dmin, start, end):
    """Daily settlement run day by day in plain Python: the brute force for the replay."""
    pending = {}
    seen = set()
    paid = []
    day = start
    while day <= end:
        for txn_nr, download, terminal, amount in feed_rows:
            if txn_nr in seen or download.date() > day:
                continue
            seen.add(txn_nr)
            if terminal in owners:
                cents, rows = pending.get(owners[terminal], (0, 0))
                pending[owners[terminal]] = (cents + (amount or 0), rows + 1)
        minimum = 0 if (day + dt.timedelta(days=1)).month != day.month else dmin
        for merchant, (cents, rows) in sorted(pending.items()):
            if cents > minimum:
                paid.append((day, merchant, cents, rows))
                pending[merchant] = (0, 0)
        day += dt.timedelta(days=1)
    return sorted(paid)


feed_strategy = st.tuples(
    st.integers(min_value=0, max_value=12),
    st.sampled_from(["T1", "T2", "T3", "TX"]),
    st.one_of(st.none(), st.integers(min_value=-60, max_value=150)),
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(feed_strategy, min_size=1, max_size=40))
def test_replay_matches_daily_simulation(spark, rows):
    from faresettle.plans import replay

    # Made-up feed around a month end; TX is an unknown terminal, T3 a merchant with no account.
    start, end = dt.date(2025, 11, 26), dt.date(2025, 12, 3)
    feed_rows = [(i + 1, BASE + dt.timedelta(days=d - 6, hours=3), t, a) for i, (d, t, a) in enumerate(rows)]
    feed = spark.createDataFrame(
        [(n, ts, t, "C", ts, 0, a, 0, "A", None) for n, ts, t, a in feed_rows], schemas.FEED
    )
    ledger = spark.createDataFrame([], schemas.LEDGER)
    terminals = spark.createDataFrame([("T1", 1), ("T2", 1), ("T3", 9)], schemas.TERMINALS)
    merchants = spark.createDataFrame([(1, "One", "000001", "1")], schemas.MERCHANTS)
    got = replay.settlement_replay(feed, ledger, terminals, merchants, 200, start, end).collect()
    expected = simulate_daily_runs(feed_rows, {"T1": 1, "T2": 1}, 200, start, end)
    assert sorted((r.run_date, r.merchant_id, r.settle_cents, r.txn_count) for r in got) == expected
