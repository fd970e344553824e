"""Billing rules: golden cases, and the operators against a Python oracle."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from meterline.operators import usage as U
from meterline.plans.common import usage_log
from meterline.schemas import LOG_SCHEMA
from tests.compare import assert_same_rows
from tests.usage_oracle import arrival_ms, batch_of, classify_record
from meterline.functions.usage import parse_counter, parse_event_millis

BASE = {"mstag": "STAT", "type": "PULL", "appId": "a1", "userId": "u1",
        "roomId": "r1", "streamId": "s1", "profile": "hd", "video": 10,
        "audio": 2, "ts": "2019-05-10T11:43:34.000+08:00"}


def variant(**changes):
    rec = dict(BASE)
    for k, v in changes.items():
        if v is ...:
            rec.pop(k)
        else:
            rec[k] = v
    return json.dumps(rec).encode()


# Made-up usage records exercising each rule; the expected outcome is given.
GOLDEN = [
    (variant(), "billed"),
    (variant(video="5", audio=3, ts="2019-05-10T03:44:34Z"), "billed"),
    (variant(profile="sd", ts=...), "billed"),
    (variant(roomId=...), "billed"),
    (variant(appId="a|b", profile="x|y"), "billed"),
    (variant(userId="u2", video=...), "billed"),
    (variant(type="PUSH"), "not_billable"),
    (variant(mstag="stat"), "not_billable"),
    (variant(type=...), "not_billable"),
    (None, "empty"),
    (b"", "empty"),
    (b'{"type":"PULL"}', "no_marker"),
    (b'{"mstag":"STAT","type":', "malformed"),
    (b'{"note":"mstag"}', "no_tag"),
    (variant(video="x"), "bad_counter"),
    (variant(ts="yesterday"), "bad_ts"),
    (variant() + b" trailing", "malformed"),
    (variant() + b'{"x":1}', "malformed"),
    (variant() + b"\xc3", "malformed"),
    (b"[" + variant() + b"]", "malformed"),
    (b"  " + variant() + b"\n", "billed"),
    (variant(video=" -7.9 "), "billed"),
    (variant(video=2 ** 31), "bad_counter"),
    (variant(video=-(2 ** 31)), "billed"),
    (variant(video=True), "bad_counter"),
    (variant(video="1,000"), "bad_counter"),
    (variant(audio=12.99), "billed"),
    (variant(ts="2026-02-30T00:00:00Z"), "bad_ts"),
    (variant(ts="2024-02-29 23:59:59.123456"), "billed"),
    (variant(ts="T10:15:00Z"), "bad_ts"),
    (variant(ts=1772423268602), "bad_ts"),
    (variant(ts=None), "billed"),
    (variant(roomId='{"a":"}"}'), "billed"),
    (b'{"mstag":"STAT","type":"PULL","nested":{"mstag":"X"}}', "billed"),
    (b'{"MSTAG":"STAT","mstag":"STAT","type":"PULL"}', "billed"),
    (b"{'mstag':'STAT'}", "malformed"),
    (b'{"mstag":"STAT","type":"PULL","video":NaN}', "malformed"),
]

EXPECTED_BILLS = [
    ("a1", "a1|u1|r1|s1|hd", "hd", 2, 1557459874000, 1557459814000, 15, 5),
    ("a1", "a1|u1|r1|s1|sd", "sd", 1, 111, 111, 10, 2),
    ("a1", "a1|u1|null|s1|hd", "hd", 1, 1557459814000, 1557459814000, 10, 2),
    ("a", "a|b|u1|r1|s1|x|y", "y", 1, 1557459814000, 1557459814000, 10, 2),
    ("a1", "a1|u2|r1|s1|hd", "hd", 1, 1557459814000, 1557459814000, None, 2),
]


def _log_of(spark, values):
    t0 = dt.datetime(2026, 3, 2, 0, 0, 1)
    rows = [("media.usage", 0, i, b"k", v, t0, None) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, LOG_SCHEMA)


def test_golden_outcomes(spark):
    log = _log_of(spark, [v for v, _ in GOLDEN])
    got = {r.offset: r.outcome for r in U.classify_usage_records(log).collect()}
    for i, (value, want) in enumerate(GOLDEN):
        assert got[i] == want, (value, got[i], want)
        assert classify_record(value)[0] == want, (value, "oracle")


def test_golden_bills(spark):
    log = _log_of(spark, [v for v, _ in GOLDEN[:16]])
    rollup = U.usage_rollup(U.parse_usage_records(log))
    got = rollup.select("app_id", "usage_key", "profile", "count", "end_time",
                        "start_time", "video_count", "audio_count").collect()
    assert_same_rows(got, EXPECTED_BILLS, "golden bills")


def _oracle_rows(path):
    table = pq.read_table(path).to_pylist()
    out = []
    for r in table:
        outcome, fields = classify_record(r["value"])
        out.append((r, outcome, fields))
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_classify_and_parse_match_oracle(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    oracle = _oracle_rows(f"{data_dir}/usage_log.parquet")
    log = usage_log(spark, data_dir)
    classified = U.classify_usage_records(log)
    want = [(r["topic"], r["partition"], r["offset"], batch_of(r["timestamp"]), o)
            for r, o, _ in oracle]
    assert_same_rows(classified.collect(), want, "classify")

    parsed = U.parse_usage_records(log)
    want_p = [(r["topic"], r["partition"], r["offset"], batch_of(r["timestamp"]),
               f["app_id"], f["user_id"], f["room_id"], f["stream_id"],
               f["profile"], f["video"], f["audio"], f["event_ms"], f["usage_key"])
              for r, o, f in oracle if o == "billed"]
    assert_same_rows(parsed.collect(), want_p, "parse")

    totals = defaultdict(lambda: [0, None, None, None, None])
    for r, o, f in oracle:
        if o != "billed":
            continue
        t = totals[(batch_of(r["timestamp"]), f["usage_key"])]
        t[0] += 1
        t[1] = f["event_ms"] if t[1] is None else max(t[1], f["event_ms"])
        t[2] = f["event_ms"] if t[2] is None else min(t[2], f["event_ms"])
        if f["video"] is not None:
            t[3] = (t[3] or 0) + f["video"]
        if f["audio"] is not None:
            t[4] = (t[4] or 0) + f["audio"]
    want_b = [(b, k, *v) for (b, k), v in totals.items()]
    bills = U.batch_bills(parsed).select(
        "batch_id", "room_id", "count", "end_time", "start_time", "video_count",
        "audio_count")
    assert_same_rows(bills.collect(), want_b, "bills")


def test_every_row_gets_one_outcome(spark, sf001):
    log = usage_log(spark, sf001)
    counts = U.classify_usage_records(log).groupBy("outcome").count().collect()
    assert set(r.outcome for r in counts) <= set(U.OUTCOMES)
    assert sum(r["count"] for r in counts) == log.count()


def test_bills_add_up_to_rollup(spark, sf001):
    parsed = U.parse_usage_records(usage_log(spark, sf001))
    per_key = U.batch_bills(parsed).groupBy(F.col("room_id").alias("usage_key")).agg(
        F.sum("count").alias("count"), F.max("end_time").alias("end_time"),
        F.min("start_time").alias("start_time"),
        F.sum("video_count").alias("video_count"),
        F.sum("audio_count").alias("audio_count"))
    rollup = U.usage_rollup(parsed).select(
        "usage_key", "count", "end_time", "start_time", "video_count",
        "audio_count")
    assert_same_rows(per_key.collect(), rollup.collect(), "bills vs rollup")


def test_rollup_ignores_partitioning(spark, sf001):
    log = usage_log(spark, sf001)
    a = U.usage_rollup(U.parse_usage_records(log.repartition(3))).collect()
    b = U.usage_rollup(U.parse_usage_records(log.repartition(11, "offset"))).collect()
    assert_same_rows(a, b, "repartitioned rollup")


def test_one_parse_and_one_shuffle(spark, sf001):
    parsed = U.parse_usage_records(usage_log(spark, sf001))
    plan = U.batch_bills(parsed)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json") == 1
    assert plan.count("Exchange") == 1
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_values_are_read_as_written(spark):
    """Made-up values: fractions as numbers and strings, and repeated names inside counters."""
    body = variant(appId="X", video="Y").decode()
    cases = [("1.50", "1", "1.50", 1), ('"1.5"', "1", "1.5", 1), ("-0.10", "1e-5", "-0.10", 0),
             ("7", '"7"', "7", 7), ("1e3", "2.0", "1e3", 2), ('"b"', '{"a":1,"a":2}', None, None),
             ('"b"', '[{"a":1,"a":2}]', None, None)]
    log = _log_of(spark, [body.replace('"X"', a).replace('"Y"', v).encode() for a, v, _, _ in cases])
    got = U.annotate_usage(log).orderBy("offset").select("outcome", "app_id", "video").collect()
    assert [tuple(r) for r in got] == [
        ("billed" if app else "bad_counter", app, video) for _, _, app, video in cases]
    push = variant(type="PUSH", video="Y").decode().replace('"Y"', '{"a":1,"a":2}')
    assert U.annotate_usage(_log_of(spark, [push.encode()])).first().outcome == "not_billable"


def test_arrival_batches(spark):
    ts = dt.datetime(2026, 3, 2, 0, 4, 59, 999999)
    assert batch_of(ts) == arrival_ms(ts) // 300_000


def test_rejected_samples(spark, odd):
    oracle = _oracle_rows(f"{odd}/usage_log.parquet")
    groups = {}
    for r, o, _ in oracle:
        if o != "billed":
            groups.setdefault((batch_of(r["timestamp"]), o), []).append(r)
    want = []
    for (b, o), rows in groups.items():
        rows.sort(key=lambda r: (r["topic"], r["partition"], r["offset"]))
        for i, r in enumerate(rows[:2]):
            text = None if r["value"] is None else bytes(r["value"]).decode(
                "utf-8", errors="replace")
            want.append((b, o, i + 1, r["topic"], r["partition"], r["offset"], text))
    got = U.rejected_samples(U.annotate_usage(usage_log(spark, odd)), 2,
                             salt_buckets=3)
    assert_same_rows(got.collect(), want, "samples")


def test_pipeline_stages_agree_with_outcomes(spark, odd):
    from meterline.plans import stages
    oracle = _oracle_rows(f"{odd}/usage_log.parquet")
    def count(keep):
        return sum(1 for _, o, _ in oracle if o in keep)
    assert stages.filter_valid_json(spark, odd).count() == count(
        {"no_tag", "not_billable", "bad_counter", "bad_ts", "billed"})
    assert stages.filter_billable(spark, odd).count() == count(
        {"bad_counter", "bad_ts", "billed"})
    marker = sum(1 for r, _, _ in oracle if r["value"] is not None and "mstag" in
                 bytes(r["value"]).decode("utf-8", errors="replace"))
    assert stages.filter_marker(spark, odd).count() == marker
    ints = stages.fn_json_int(spark, odd)
    assert ints.filter("valid and value is null and json != 'null'").count() == 0
    ts = stages.fn_event_millis(spark, odd)
    assert ts.filter("ts is null and event_ms != 111").count() == 0
    assert_same_rows(stages.agg_usage(spark, odd).collect(),
                     U.batch_bills(U.parse_usage_records(usage_log(spark, odd)))
                     .collect(), "agg")


def test_odd_times_and_counters(spark):
    # Made-up values at the edges of the billing rules.
    rows = [("2026-03-02T08:00:00+08:00\n", "1.9999999999999999999"),
            ("2026-03-02T08:00:00+08:00", "-0.5")]
    found = spark.createDataFrame(rows, "ts string, n string").select(
        parse_event_millis("ts").alias("t"),
        parse_counter(F.parse_json("n")).alias("number"),
        parse_counter(F.parse_json(F.concat(F.lit('"'), "n", F.lit('"')))).alias("text")).collect()
    assert [r.t.valid for r in found] == [False, True]
    assert found[0].number.value == found[0].text.value == 1
    assert found[1].text.value == 0
