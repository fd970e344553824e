"""Offset bookkeeping on hand-worked cases."""

from __future__ import annotations

import datetime as dt

import pytest

from meterline.operators import offsets as O
from meterline.schemas import LEDGER_SCHEMA

T0 = dt.datetime(2026, 3, 1)
BOUNDS = "topic string, partition int, earliest_offset bigint, end_offset bigint, observed_at timestamp"

# (partition, processed, earliest, end, resume, resume_from_start, clamped, reason, lag)
CASES = [
    (0, 49, 0, 100, 50, 50, 50, "ok", 50),
    (1, 99, 0, 100, 100, 100, 100, "ok", 0),
    (2, None, 10, 100, 100, 10, 100, "ok", 0),
    (3, 4, 20, 100, 5, 5, 20, "behind_retention", 95),
    (4, 149, 0, 100, 150, 150, 100, "past_end", -50),
    (5, 49, None, None, 50, 50, 50, "unknown_bounds", 0),
    (6, None, None, None, None, None, None, "unknown_bounds", 0),
]


@pytest.fixture
def tables(spark):
    ledger = [("meter", "t", p, proc, 1, T0) for p, proc, *_ in CASES
              if proc is not None]
    # a lower, later commit wins over an earlier, higher one
    ledger += [("meter", "t", 0, 70, 0, T0 - dt.timedelta(hours=1))]
    bounds = [("t", p, lo, hi, T0) for p, _, lo, hi, *_ in CASES]
    bounds += bounds[:2]
    return (spark.createDataFrame(ledger, LEDGER_SCHEMA),
            spark.createDataFrame(bounds, BOUNDS))


def test_resume_clamp_and_lag(tables):
    ledger, bounds = tables
    for from_start, col in ((False, 4), (True, 5)):
        got = {r.partition: r.next_offset for r in
               O.resume_positions(ledger, bounds, from_start).collect()}
        assert got == {c[0]: c[col] for c in CASES}
    positions = O.resume_positions(ledger, bounds)
    clamps = {r.partition: (r.clamped_offset, r.reason, r.replay_guard)
              for r in O.clamp_positions(positions).collect()}
    assert clamps == {c[0]: (c[6], c[7], None if c[6] is None else c[6] - 1)
                      for c in CASES}
    lags = {r.partition: r.lag for r in O.partition_lag(positions).collect()}
    assert lags == {c[0]: c[8] for c in CASES}


def test_summary(tables):
    ledger, bounds = tables
    positions = O.resume_positions(ledger, bounds)
    row = O.lag_summary(O.partition_lag(positions),
                        O.clamp_positions(positions)).collect()
    assert len(row) == 1
    r = row[0]
    assert (r.partitions, r.total_lag, r.max_lag, r.max_lag_partition, r.behind,
            r.past_end, r.behind_retention, r.unknown) == (7, 145, 95, 3, 2, 1, 1, 2)


def test_skip_and_deliver(spark, tables):
    ledger, bounds = tables
    log = spark.createDataFrame(
        [("t", p, o, b"k", None if o == 60 else b"v", T0, None)
         for p in (0, 3, 9) for o in range(0, 200, 10)],
        "topic string, partition int, offset bigint, key binary, value binary, "
        "timestamp timestamp, headers array<struct<key:string,value:binary>>")
    guards = O.skip_guards(ledger, bounds, "meter")
    kept = O.skip_processed(log, guards).collect()
    by_part = {}
    for r in kept:
        by_part.setdefault(r.partition, []).append(r.offset)
    assert min(by_part[0]) == 50 and min(by_part[3]) == 20
    assert len(by_part[9]) == 20
    starts = O.ingest_starts(ledger, bounds)
    got = O.deliver(log, starts, "meter").collect()
    assert all(r.payload is not None for r in got)
    assert min(r.offset for r in got if r.partition == 0) == 50


def test_ledger_merge_last_write_wins(tables):
    ledger, _ = tables
    merged = {r.partition: (r.processed_offset, r.commits)
              for r in O.ledger_merge(ledger).collect()}
    assert merged[0] == (49, 2)


def test_ingest_resumes_from_its_own_commits(spark, sf0001, scratch):
    from meterline.plans import offsets as plans
    first = plans.receiver_ingest_job(spark, sf0001, target=scratch)
    assert first.count() > 0
    again = plans.receiver_ingest_job(spark, sf0001, target=scratch)
    # Only partitions without bounds, or whose stale end lies below the
    # commit, are read again.
    assert again.count() < first.count()


def test_ledger_walks_with_small_blocks(spark, odd, monkeypatch):
    from meterline.plans.common import table
    from tests.compare import assert_same_rows
    ledger = table(spark, odd, "offset_ledger")
    whole = (O.ledger_regressions(ledger).collect(),
             O.consumer_restarts(ledger).collect())
    monkeypatch.setattr(O, "LEDGER_BLOCK_US", 60_000_000)
    assert_same_rows(O.ledger_regressions(ledger).collect(), whole[0], "regressions")
    assert_same_rows(O.consumer_restarts(ledger).collect(), whole[1], "restarts")


def test_unknown_position_stays_unknown(spark):
    """With one bound known the reason is ``ok``: nothing had to be changed."""
    rows = [("c", "t", 0, None, 5, None), ("c", "t", 1, None, None, None), ("c", "t", 2, None, 5, 9)]
    positions = spark.createDataFrame(rows, "consumer string, topic string, partition int, "
                                            "next_offset long, earliest_offset long, end_offset long")
    got = {r.partition: (r.clamped_offset, r.reason, r.replay_guard)
           for r in O.clamp_positions(positions).collect()}
    assert got == {0: (None, "ok", None), 1: (None, "unknown_bounds", None), 2: (None, "ok", None)}
