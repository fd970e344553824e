"""Backlog and rate advice, including the library's three rate vectors."""

from __future__ import annotations

import pytest

from meterline.operators import telemetry as TL
from tests.compare import assert_same_rows

SCHEMA = ("consumer string, batch_id bigint, batch_interval_ms int, submitted_ms bigint, "
          "scheduling_delay_ms bigint, processing_delay_ms bigint, poll_size int")


@pytest.mark.parametrize("sched,proc,expected", [
    (1000, 35000, 414), (20000, 30000, 166), (0, 30000, 500)])
def test_rate_vectors(spark, sched, proc, expected):
    # Two earlier batches complete long before; the vector is the third.
    rows = [("c", 0, 30000, 0, 0, 1000, 500), ("c", 1, 30000, 30000, 0, 1000, 500),
            ("c", 2, 30000, 60000, sched, proc, 500)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.batch_id: r.advised for r in
           TL.rate_advice(df, kp=1.0, ki=1.0, kd=0.0).collect()}
    assert got == {0: None, 1: 500, 2: expected}


def test_backlog_orders_completions_first(spark):
    rows = [("c", 0, 10000, 0, 0, 10000, 500),
            ("c", 1, 10000, 10000, 0, 30000, 500),
            ("c", 2, 10000, 20000, 0, 5000, 500),
            ("c", 2, 10000, 20000, 0, 5000, 500)]
    out = {r.batch_id: (r.depth_at_submit, r.depth_at_completion, r.throttled)
           for r in TL.backlog(spark.createDataFrame(rows, SCHEMA), 1).collect()}
    assert out == {0: (1, 0, False), 1: (1, 0, False), 2: (2, 1, True)}


def test_gaps_and_spans(spark):
    rows = [("c", b, 10000, b * 1000, 0, 50000, 500) for b in (0, 1, 2, 5, 6)]
    rows.append(rows[-1])
    df = spark.createDataFrame(rows, SCHEMA)
    gaps = {(r.kind, r.first_batch_id, r.last_batch_id, r.rows)
            for r in TL.batch_gaps(df).collect()}
    assert gaps == {("missing", 3, 4, 2), ("repeated", 6, 6, 2)}
    spans = TL.throttle_spans(TL.backlog(df, 2), df).collect()
    assert [(s.first_batch_id, s.last_batch_id, s.batches) for s in spans] == [(2, 6, 3)]


def test_small_blocks_give_the_same_reports(spark, sf001, monkeypatch):
    from meterline.plans.common import table
    telemetry = table(spark, sf001, "batch_telemetry")
    whole = {name: fn().collect() for name, fn in {
        "backlog": lambda: TL.backlog(telemetry),
        "advice": lambda: TL.rate_advice(telemetry),
        "spans": lambda: TL.throttle_spans(TL.backlog(telemetry), telemetry),
        "gaps": lambda: TL.batch_gaps(telemetry)}.items()}
    monkeypatch.setattr(TL, "BATCH_BLOCK", 3)
    small = {
        "backlog": TL.backlog(telemetry, block_ms=45_000).collect(),
        "advice": TL.rate_advice(telemetry).collect(),
        "spans": TL.throttle_spans(TL.backlog(telemetry, block_ms=45_000),
                                   telemetry).collect(),
        "gaps": TL.batch_gaps(telemetry).collect()}
    for name in whole:
        assert_same_rows(small[name], whole[name], name)
