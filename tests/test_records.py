"""Record-level operators: block walks, headers, dumps, skew and decoding."""

from __future__ import annotations

from collections import Counter, defaultdict

import duckdb
import pyarrow.parquet as pq
import pytest

from meterline.operators import records as R
from meterline.plans.common import usage_log
from meterline.plans.sql import expected_sql
from tests.compare import assert_same_rows


def _duck(data_dir, name):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW usage_log AS SELECT * FROM "
                f"read_parquet('{data_dir}/usage_log.parquet')")
    return con.execute(expected_sql()[name]).fetchall()


@pytest.mark.parametrize("block_size", [7, 64, 1 << 20])
def test_block_walks_match_whole_partition_walks(spark, odd, block_size):
    log = usage_log(spark, odd)
    assert_same_rows(R.producer_retries(log, block_size).collect(),
                     _duck(odd, "producer_retry_duplicates"), "retries")
    assert_same_rows(R.offset_gaps(log, block_size).collect(),
                     _duck(odd, "offset_gap_report"), "gaps")
    assert_same_rows(R.trigger_plan(log, 500, block_size).collect(),
                     _duck(odd, "intake_trigger_plan"), "triggers")


def test_trigger_cap_law(spark, sf001):
    plan = R.trigger_plan(usage_log(spark, sf001), cap=37, block_size=50)
    per = Counter((r.topic, r.partition, r.trigger) for r in plan.collect())
    assert max(per.values()) <= 37


def _rows(path):
    return pq.read_table(path).to_pylist()


def _text(b):
    return None if b is None else bytes(b).decode("utf-8", errors="replace")


def test_headers_and_lines(spark, odd):
    rows = _rows(f"{odd}/usage_log.parquet")
    want_h, want_l = [], []
    for r in rows:
        for i, h in enumerate(r["headers"] or []):
            if h["key"] is not None and h["value"] is not None:
                want_h.append((r["topic"], r["partition"], r["offset"], i,
                               h["key"], _text(h["value"])))
        if r["value"] is None:
            continue
        lines = []
        if r["key"] is not None:
            lines.append(("key", _text(r["key"])))
        lines.append(("value", _text(r["value"])))
        for h in r["headers"] or []:
            if h["key"] is not None and h["value"] is not None:
                lines.append(("header", h["key"] + "=" + _text(h["value"])))
        want_l += [(r["topic"], r["partition"], r["offset"], n, k, t)
                   for n, (k, t) in enumerate(lines)]
    log = usage_log(spark, odd)
    assert_same_rows(R.header_rows(log).collect(), want_h, "headers")
    assert_same_rows(R.record_lines(log).collect(), want_l, "lines")


def test_key_skew_and_undecodable(spark, odd):
    rows = _rows(f"{odd}/usage_log.parquet")
    distinct = {(r["topic"], r["partition"], r["offset"]): r for r in rows}
    per = defaultdict(Counter)
    bad = []
    for (t, p, o), r in distinct.items():
        per[(t, p)][None if r["key"] is None else bytes(r["key"])] += 1

        def invalid(b):
            if b is None:
                return False
            try:
                bytes(b).decode("utf-8")
                return False
            except UnicodeDecodeError:
                return True
        if invalid(r["key"]) or invalid(r["value"]):
            bad.append((t, p, o, invalid(r["key"]), invalid(r["value"])))
    want = []
    for (t, p), c in per.items():
        total = sum(c.values())
        keys = [(n, k) for k, n in c.items() if k is not None]
        if keys:
            n, k = min(keys, key=lambda x: (-x[0], x[1]))
            want.append((t, p, total, c.get(None, 0), _text(k), n, n / total))
        else:
            want.append((t, p, total, c.get(None, 0), None, None, None))
    log = usage_log(spark, odd)
    assert_same_rows(R.key_skew(log).collect(), want, "skew")
    assert_same_rows(R.undecodable(log).collect(), bad, "undecodable")


def test_first_record_and_counts_keep_tombstones(spark, sf001):
    log = usage_log(spark, sf001)
    firsts = R.first_per_partition(log)
    ranges = R.batch_offset_ranges(log)
    joined = firsts.join(ranges, ["batch_id", "topic", "partition"])
    assert joined.filter("offset != from_offset").count() == 0
    assert firsts.count() == ranges.count()
