"""Reports over billed usage, against sums computed from the Python oracle."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from meterline.operators import reports as P
from meterline.operators import usage as U
from meterline.plans import billing, replay
from meterline.plans.common import usage_log
from tests.compare import assert_same_rows
from tests.usage_oracle import arrival_ms, classify_record


@pytest.fixture(scope="module")
def billed(odd):
    out = []
    for r in pq.read_table(f"{odd}/usage_log.parquet").to_pylist():
        outcome, f = classify_record(r["value"])
        if outcome == "billed":
            out.append(dict(r, **f, arrival_ms=arrival_ms(r["timestamp"]),
                            batch_id=arrival_ms(r["timestamp"]) // 300_000))
    return out


@pytest.fixture(scope="module")
def parsed(spark, odd):
    return U.parse_usage_records(usage_log(spark, odd),
                                 keep=("arrival_ms", "ts_missing", "timestamp"))


def _totals(rows, key, tkey="event_ms"):
    acc = defaultdict(lambda: [0, None, None, None, None])
    for r in rows:
        a = acc[key(r)]
        t = r[tkey]
        a[0] += 1
        a[1] = t if a[1] is None else max(a[1], t)
        a[2] = t if a[2] is None else min(a[2], t)
        if r["video"] is not None:
            a[3] = (a[3] or 0) + r["video"]
        if r["audio"] is not None:
            a[4] = (a[4] or 0) + r["audio"]
    return acc


def test_lateness(parsed, billed):
    want = defaultdict(lambda: [0, None])
    for r in billed:
        if r["ts_missing"]:
            band, d = "no_ts", None
        else:
            d = r["arrival_ms"] - r["event_ms"]
            band = ("early" if d < 0 else "on_time" if d < 60_000 else "late"
                    if d < 3_600_000 else "very_late" if d < 86_400_000 else "stale")
        w = want[(r["batch_id"], band)]
        w[0] += 1
        if d is not None:
            w[1] = d if w[1] is None else max(w[1], d)
    assert_same_rows(P.lateness(parsed).collect(),
                     [(b, k, n, m) for (b, k), (n, m) in want.items()], "late")


def test_sentinel_and_ambiguous(parsed, billed):
    keys = defaultdict(lambda: [0, 0, set()])
    amb = defaultdict(int)
    for r in billed:
        k = keys[r["usage_key"]]
        k[0] += 1
        if r["ts_missing"]:
            k[1] += 1
            k[2].add(r["batch_id"])
        app = "null" if r["app_id"] is None else r["app_id"]
        prof = "null" if r["profile"] is None else r["profile"]
        key = r["usage_key"]
        if key.split("|")[0] != app or key.split("|")[-1] != prof:
            amb[(key, r["app_id"], r["profile"])] += 1
    want = [(k, a, b, len(c)) for k, (a, b, c) in keys.items() if b > 0]
    assert_same_rows(P.sentinel_keys(parsed).collect(), want, "sentinel")
    assert_same_rows(P.ambiguous_keys(parsed).collect(),
                     [(*k, n) for k, n in amb.items()], "ambiguous")


def test_event_time_windows(parsed, billed):
    for r in billed:
        r["_t"] = r["arrival_ms"] if r["ts_missing"] else r["event_ms"]
    acc = _totals(billed, lambda r: (r["_t"] - r["_t"] % 300_000, r["usage_key"]), "_t")
    epoch = dt.datetime(1970, 1, 1)
    want = [(epoch + dt.timedelta(milliseconds=w),
             epoch + dt.timedelta(milliseconds=w + 300_000), k, k.split("|")[0],
             k.split("|")[-1], *v) for (w, k), v in acc.items()]
    assert_same_rows(P.event_time_windows(parsed).collect(), want, "windows")


def test_daily_and_batch_totals_agree(spark, odd):
    bills = U.batch_bills(U.parse_usage_records(usage_log(spark, odd)))
    per_batch = P.bill_totals(bills, "batch_id", "app_id", "profile")
    summed = (per_batch.groupBy(
        F.to_date(F.timestamp_millis(F.col("batch_id") * 300_000)).alias("day"),
        "app_id", "profile")
        .agg(F.sum("bills"), F.sum("records"), F.sum("video_total"),
             F.sum("audio_total")))
    daily = P.daily_usage(bills).select("day", "app_id", "profile", "bills",
                                        "records", "video_total", "audio_total")
    assert_same_rows(daily.collect(), summed.collect(), "daily vs batches")
    keys = bills.groupBy(F.to_date(F.timestamp_millis(F.col("batch_id") * 300_000))
                         .alias("day"), "app_id", "profile") \
        .agg(F.countDistinct("room_id").alias("keys"))
    assert_same_rows(P.daily_usage(bills).select("day", "app_id", "profile", "keys")
                     .collect(), keys.collect(), "distinct keys")


def test_top_keys_two_rounds_exact(spark, odd):
    rollup = U.usage_rollup(U.parse_usage_records(usage_log(spark, odd))).collect()
    by_app = defaultdict(list)
    for r in rollup:
        if r.video_count is not None:
            by_app[r.app_id].append(r)
    want = []
    for app, rows in by_app.items():
        rows.sort(key=lambda r: (-r.video_count, r.usage_key.encode("utf-8")))
        want += [(app, i + 1, r.usage_key, r.video_count, r["count"])
                 for i, r in enumerate(rows[:3])]
    df = spark.createDataFrame(rollup)
    assert_same_rows(P.top_keys(df, k=3, salt_buckets=4).collect(), want, "top")


def test_audience_estimates(parsed, billed):
    users = defaultdict(set)
    counts = defaultdict(int)
    for r in billed:
        ts = r["timestamp"].astimezone(dt.timezone.utc).replace(
            tzinfo=None, minute=0, second=0, microsecond=0)
        users[(ts, r["app_id"])].add(r["user_id"])
        counts[(ts, r["app_id"])] += 1
    got = {(r.hour, r.app_id): (r.records, r.users_estimate)
           for r in P.hourly_audience(parsed).collect()}
    assert len(got) == len(counts)
    for k, n in counts.items():
        exact = len(users[k] - {None})
        records, est = got[k]
        assert records == n
        if exact <= 100:
            assert est == exact
        else:
            assert abs(est - exact) <= 0.05 * exact


def test_consistency_check_is_all_true(spark, odd):
    rows = billing.bill_consistency_check(spark, odd).collect()
    assert rows and all(r.consistent for r in rows)


def test_replay_billing_matches_oracle(spark, odd):
    records = replay.replay_offset_ranges(spark, odd)
    validation = {r.request_id: r for r in
                  replay.replay_request_validation(spark, odd).collect()}
    served = []
    for r in records.collect():
        v = validation[r.request_id]
        if v.status in ("ok", "clipped") and v.served_from <= r.offset < v.served_until:
            outcome, f = classify_record(r.value)
            if outcome == "billed":
                served.append(dict(f, request_id=r.request_id))
    acc = _totals(served, lambda r: (r["request_id"], r["usage_key"]))
    want = [(q, k, k.split("|")[0], k.split("|")[-1], *v) for (q, k), v in acc.items()]
    assert_same_rows(replay.replay_billing(spark, odd).collect(), want, "replay")


def test_days_and_hours_do_not_follow_the_session_zone(spark, odd):
    from meterline.plans import bills as bill_plans
    utc = bill_plans.stored_bill_daily_totals(spark, odd).collect()
    hours = billing.approx_distinct_users_per_app(spark, odd).select(
        F.unix_millis("hour")).collect()
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        shifted = bill_plans.stored_bill_daily_totals(spark, odd).collect()
        shifted_hours = billing.approx_distinct_users_per_app(spark, odd).select(
            F.unix_millis("hour")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert_same_rows(shifted, utc, "days")
    assert_same_rows(shifted_hours, hours, "hours")
