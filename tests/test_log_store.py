"""The log store, capped reads from it, the metric outbox and the bill store."""

from __future__ import annotations

import datetime as dt
import glob
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from meterline.operators import bills as B
from meterline.operators import metrics as M
from meterline.plans import bills, records
from meterline.plans.common import table, usage_log
from meterline.schemas import LOG_SCHEMA
from meterline.sinks.metrics import deliver_once
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def store(spark, odd, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("store"))
    return path, records.indexed_log_store(spark, odd, path, block_size=500).collect()


def test_index_says_what_blocks_hold(spark, odd, store):
    want = {}
    for r in {(r.topic, r.partition, r.offset): r for r in usage_log(spark, odd).collect()}.values():
        want.setdefault((r.topic, r.partition, r.offset // 500), []).append(r)
    assert_same_rows(store[1], [
        (*key, len(rows), sum(r.value is None for r in rows), min(r.offset for r in rows),
         max(r.offset for r in rows), min(r.timestamp for r in rows),
         max(r.timestamp for r in rows), sum(len(r.value or b"") for r in rows))
        for key, rows in want.items()], "index")


def test_outbox_sends_what_has_no_receipt(spark, scratch):
    """Payloads of made-up points; the endpoint notes each in a file."""
    points = spark.createDataFrame(
        [(f"a{i % 4}", "hd", 300_000 * (1 + i % 3), 300, i, "GAUGE", f"roomId={i}é") for i in range(60)],
        "endpoint string, metric string, timestamp long, step int, value long, counterType string, "
        "tags string")

    def connect():
        def send(payload):
            with open(f"{scratch}/sent-{abs(hash(payload))}", "a") as file:
                file.write(payload + "\n")
            return True
        return send

    receipts = f"{scratch}/receipts"
    assert deliver_once(points, receipts, connect, most_waves=3) == 3
    first = M.point_deliveries(spark.read.parquet(receipts)).count()
    assert 1 < first < 60
    deliver_once(points, receipts, connect)
    assert deliver_once(points, receipts, connect) == 0
    sent = [line for p in glob.glob(f"{scratch}/sent-*") for line in open(p)]
    held = M.point_deliveries(spark.createDataFrame([(x,) for x in sent], "payload string")).collect()
    assert len(held) == 60 and {r.deliveries for r in held} == {1}
    deliver_once(points.where("value < 2"), f"{scratch}/two", connect)
    assert spark.read.parquet(f"{scratch}/two").count() == 2


def test_outbox_computes_its_points_once(spark, scratch):
    """Also when there are receipts and each wave adds to them.  Some points come twice, one has
    no tags."""
    computed = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(tags):
        computed.add(1)
        return tags

    rows = [("a", "hd", 600 + 300 * (i % 2), 300, i, "GAUGE", f"roomId={i % 50}") for i in range(60)]
    rows += [*rows[:5], ("a", "hd", 1200, 300, 1, "GAUGE", None)]
    points = spark.createDataFrame(rows, (
        "endpoint string, metric string, timestamp long, step int, value long, counterType string, "
        "tags string")).withColumn("tags", counted.asNondeterministic()("tags"))
    receipts = f"{scratch}/receipts"

    def connect():
        return lambda payload: True

    assert deliver_once(points, receipts, connect, most_waves=3, batch_length=300) == 3
    assert 1 < M.point_deliveries(spark.read.parquet(receipts)).count() < 60
    computed.value = 0
    assert deliver_once(points, receipts, connect, batch_length=300) == 9
    assert computed.value == len(rows)
    assert_same_rows(M.point_deliveries(spark.read.parquet(receipts)).collect(),
                     [(*r, n) for r, n in Counter(rows).items()])


def test_bill_store_numbers_bills_for_good(spark, odd, scratch):
    first = bills.bill_store_load(spark, odd, f"{scratch}/bills")
    again = bills.bill_store_load(spark, odd, f"{scratch}/bills")
    rows = first.collect()
    assert_same_rows(again.collect(), rows, "loaded again")
    history = table(spark, odd, "bill_history")
    last = max(r.id for r in history.collect())
    new = sorted((r for r in rows if r.id > last), key=lambda r: r.id)
    assert [r.id for r in new] == list(range(last + 1, last + 1 + len(new)))
    keys = [(r.insert_time, r.room_id.encode()) for r in new]
    assert keys == sorted(keys) and len(rows) == history.count() + len(new)
    found = B.lookup_bills(spark.read.parquet(f"{scratch}/bills"), [new[3].id, last + 10**6])
    assert [tuple(r) for r in found.collect()] == [tuple(new[3])]
    scans = [n for n in _plan_nodes(found) if "numOutputRows" in n and "numFiles" in n]
    assert scans and scans[0]["numOutputRows"] < len(rows)


def _plan_nodes(df):
    """Metrics of each node of a plan that has run."""
    plan = df._jdf.queryExecution().executedPlan()
    found = []
    stack = [plan]
    while stack:
        node = stack.pop()
        if node.getClass().getSimpleName() == "AdaptiveSparkPlanExec":
            stack.append(node.executedPlan())
            continue
        metrics = node.metrics()
        keys = metrics.keys().toSeq()
        found.append({keys.apply(i): metrics.apply(keys.apply(i)).value() for i in range(keys.size())})
        stack += [node.children().apply(i) for i in range(node.children().size())]
    return found


@pytest.fixture(scope="module")
def made_log(spark):
    """Made-up records for the test: two partitions of 30 offsets, each landed twice."""
    at = dt.datetime(2026, 3, 2)
    rows = [("media.usage", p, o, b"k", b"v%d" % o, at, None) for p in (0, 1) for o in range(30)]
    return spark.createDataFrame(rows * 2, LOG_SCHEMA)
