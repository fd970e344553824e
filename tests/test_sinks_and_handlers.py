"""Replay-safe writers, stored-bill jobs and message handlers."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from meterline.operators import bills as B
from meterline.operators import handlers as H
from meterline.operators import metrics as M
from meterline.operators import usage as U
from meterline.plans import bills as bill_plans
from meterline.plans.common import table, usage_log
from meterline.sinks import tables as T
from meterline.sinks.metrics import store_payloads
from meterline.sources.log import read_envelopes, read_topics
from tests.compare import assert_same_rows


def test_rewriting_batches_replaces_them(spark, sf0001, scratch):
    bills = U.batch_bills(U.parse_usage_records(usage_log(spark, sf0001))).cache()
    target = f"{scratch}/bills"
    T.write_bills(bills, target)
    once = T.read_bills(spark, target).collect()
    T.write_bills(bills, target)
    some = bills.filter(F.col("batch_id") == bills.agg(F.min("batch_id")).first()[0])
    T.write_bills(some, target)
    T.write_bills(bills.limit(0), target)
    assert_same_rows(T.read_bills(spark, target).collect(), once, "rewrites")
    assert_same_rows(once, bills.collect(), "stored")


def test_payloads_hold_every_point_once(spark, sf0001, scratch):
    bills = U.batch_bills(U.parse_usage_records(usage_log(spark, sf0001)))
    points = M.metric_points(bills)
    payloads = M.push_payloads(points, max_points=7)
    store_payloads(payloads, f"{scratch}/metrics")
    back = []
    for r in spark.read.parquet(f"{scratch}/metrics").collect():
        items = json.loads(r.payload)
        assert items
        for p in items:
            assert p["timestamp"] // 300_000 - 1 == r.batch_id
            back.append(tuple(p[k] for k in ("endpoint", "metric", "timestamp",
                                             "step", "value", "counterType", "tags")))
    assert_same_rows(back, points.collect(), "payload points")
    store_payloads(payloads, f"{scratch}/metrics")
    assert spark.read.parquet(f"{scratch}/metrics").count() == 2 * len(
        {(r.batch_id, r.payload) for r in spark.read.parquet(
            f"{scratch}/metrics").collect()})


def test_bill_history_dedup_law(spark, odd):
    history = table(spark, odd, "bill_history")
    deduped = B.dedup_bill_history(history)
    assert deduped.agg(F.sum("copies")).first()[0] == history.count()
    ids = [r.id for r in history.limit(3).collect()] + [-1]
    got = bill_plans.bill_lookup_by_id(spark, odd, ids + ids[:1])
    assert sorted(r.id for r in got.collect()) == sorted(ids[:3])


def test_handlers_keep_metadata(spark, odd):
    log = usage_log(spark, odd)
    env = read_topics(log).filter(F.col("value").isNotNull())
    ident = H.apply_column_handler(env).join(
        env.select("topic", "partition", "offset", "value").distinct(),
        ["topic", "partition", "offset"])
    assert ident.filter(~F.col("payload").eqNullSafe(F.col("value"))).count() == 0
    assert H.apply_column_handler(env, H.text_handler).count() == env.count()


def test_handler_errors_are_kept_apart(spark):
    calls = []

    def init():
        calls.append(1)
        return "ctx"

    # Made-up payloads for the test, one of them with a bad UTF-8 byte.
    rows = [(b'{"appId":"a1"}',), (b'{"appId":null}',), (b"not json",),
            (b"[1]",), (b'{"x":1}',), (b'{"appId":"a\xff"}',)]
    env = spark.createDataFrame(
        [("t", 0, i, None, v[0], None, None, "c") for i, v in enumerate(rows)],
        "topic string, partition int, offset bigint, key binary, value binary, "
        "timestamp timestamp, headers array<struct<key:string,value:binary>>, "
        "consumer string")
    out = {r.offset: (r.status, r.payload, r.error) for r in
           H.apply_python_handler(env, H.json_member_handler("appId"),
                                  init=init).collect()}
    assert out[0] == ("ok", "a1", None)
    assert out[1] == ("ok", None, None)
    assert out[2][0] == "failed" and out[2][1] is None and out[2][2]
    assert out[3][0] == "failed"
    assert out[4] == ("ok", None, None)
    assert out[5] == ("ok", "a�", None)


def test_envelopes_of_one_topic(spark, odd):
    log = usage_log(spark, odd)
    env = read_envelopes(log, "media.usage", "meter")
    assert env.count() == log.filter(F.col("topic") == "media.usage").count()
    assert set(env.columns) >= {"consumer", "headers", "key", "value"}
