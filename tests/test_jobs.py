"""Repair, session, delivery and archive jobs against plain Python over the same tables."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
import json
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from meterline.operators import sessions as S
from meterline.operators import usage as U
from meterline.plans import billing, offsets, records, replay, sessions
from meterline.plans.common import table, usage_log
from tests.compare import assert_same_rows

EPOCH = dt.date(1970, 1, 1)


class RefusesFirst:
    """A made-up endpoint that turns down the first attempt of every payload."""

    def __init__(self):
        self.waiting = set()

    def __call__(self, payload):
        known = payload in self.waiting
        self.waiting ^= {payload}
        return known


@pytest.fixture(params=["sf0001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def _total(values):
    known = [v for v in values if v is not None]
    return sum(known) if known else None


def _day(ms):
    return EPOCH + dt.timedelta(days=ms // 86_400_000)


def _parsed(spark, folder):
    return U.parse_usage_records(usage_log(spark, folder),
                                 keep=("arrival_ms", "ts_missing")).collect()


def test_daily_runs_keep_what_earlier_runs_stored(spark, folder):
    got = billing.scheduled_billing_runs(spark, folder).collect()
    rows = U.annotate_usage(usage_log(spark, folder)).select(
        "batch_id", "outcome", "usage_key", "topic", "partition").collect()
    groups = defaultdict(list)
    for r in rows:
        groups[r.batch_id].append(r)
    assert_same_rows(got, [
        (b, len({r.usage_key for r in g if r.outcome == "billed"}),
         sum(r.outcome == "billed" for r in g), sum(r.outcome != "billed" for r in g),
         len({(r.topic, r.partition) for r in g})) for b, g in groups.items()])


def test_refused_payloads_arrive_in_the_end(spark, folder):
    got = billing.metric_delivery_job(spark, folder, RefusesFirst).collect()
    points = billing.metric_points(spark, folder)
    assert_same_rows(got, points.withColumn(
        "timestamp", (F.col("timestamp") / 1000).cast("bigint")).collect())


def test_corrections_move_usage_to_its_day(spark, folder):
    groups = defaultdict(list)
    for r in _parsed(spark, folder):
        days = _day(r.event_ms), _day(r.batch_id * 300_000)
        if not r.ts_missing and days[0] != days[1]:
            parts = r.usage_key.split("|")
            groups[(*days, parts[0], parts[-1])].append(r)
    assert_same_rows(billing.invoice_day_corrections(spark, folder).collect(), [
        (*k, len(g), _total(r.video for r in g), _total(r.audio for r in g))
        for k, g in groups.items()])


def test_archive_signs_every_record(spark, folder):
    got = records.signed_archive_job(spark, folder).collect()
    want = {(r.topic, r.partition, r.offset): r for r in usage_log(spark, folder).collect()
            if r.value is not None}
    assert_same_rows(got, [(*r, "archiver", hmac.new(
        b"archive-secret", r.value, hashlib.sha256).hexdigest()) for r in want.values()])


def test_starting_offsets_read_back_as_the_positions(spark, folder):
    want = defaultdict(lambda: defaultdict(dict))
    for r in offsets.clamp_positions(spark, folder).orderBy("topic", "partition").collect():
        at = -1 if r.clamped_offset is None else r.clamped_offset
        want[r.consumer][r.topic][str(r.partition)] = at
    assert_same_rows(offsets.new_query_start_offsets(spark, folder).collect(), [
        (c, json.dumps(t, separators=(",", ":"), ensure_ascii=False), sum(map(len, t.values())),
         sum(at == -1 for p in t.values() for at in p.values())) for c, t in want.items()])


def _sessions(rows):
    users = defaultdict(list)
    for r in rows:
        t = r.arrival_ms if r.ts_missing else r.event_ms
        users["null" if r.app_id is None else r.app_id,
              "null" if r.user_id is None else r.user_id].append((t, r))
    for user, records_ in users.items():
        records_.sort(key=lambda x: x[0])
        run = []
        for t, r in records_:
            if run and t - run[-1][0] > 300_000:
                yield user, run
                run = []
            run.append((t, r))
        yield user, run


def test_sessions_end_at_long_pauses(spark, folder):
    want = [(*user, run[0][0], run[-1][0], len(run),
             len({"null" if r.room_id is None else r.room_id for _, r in run}),
             _total(r.video for _, r in run), _total(r.audio for _, r in run))
            for user, run in _sessions(_parsed(spark, folder))]
    assert_same_rows(sessions.pull_sessions(spark, folder).collect(), want)


def _peaks(found):
    """(day, app, peak, first moment, users) by looking at every arrival and midnight."""
    days = defaultdict(list)
    for app, user, start, end in found:
        for day in range(start // 86_400_000, (end + 299_999) // 86_400_000 + 1):
            days[day, app].append((user, start, end + 300_000))
    for (day, app), stays in days.items():
        begin = day * 86_400_000
        counts = {t: sum(a <= t < b for _, a, b in stays)
                  for t in {max(a, begin) for _, a, _ in stays}}
        peak = max(counts.values())
        yield (EPOCH + dt.timedelta(days=day), app, peak,
               min(t for t, n in counts.items() if n == peak), len({u for u, _, _ in stays}))


def test_peaks_of_concurrent_users(spark, folder):
    found = [(*user, run[0][0], run[-1][0]) for user, run in _sessions(_parsed(spark, folder))]
    assert_same_rows(sessions.daily_peak_users(spark, folder).collect(), _peaks(found))


def test_peak_across_midnight_and_at_a_handover(spark):
    day = 86_400_000
    rows = [("a", "u", day - 10, day + 5), ("a", "v", day + 300_005, day + 300_006),
            ("b", "u", 0, day - 300_000)]
    found = spark.createDataFrame(rows, "app_id string, user_id string, start_ms long, end_ms long")
    assert_same_rows(S.daily_peaks(found).collect(), _peaks(rows))


def _compared(spark, folder):
    """(batch, key) -> stored values, replayed values, whether all records were replayed."""
    served = _served(spark, folder)
    groups = defaultdict(list)
    for r in U.parse_usage_records(usage_log(spark, folder)).collect():
        hit = any(t == r.topic and p == r.partition and a <= r.offset < b for t, p, a, b in served)
        groups[r.batch_id, r.usage_key].append((r, hit))

    def values(rows):
        return [len(rows), max(r.event_ms for r in rows), min(r.event_ms for r in rows),
                _total(r.video for r in rows), _total(r.audio for r in rows)] if rows else None

    edits = {}
    for e in sorted(table(spark, folder, "bill_edits").withColumn(
            "batch_id", F.expr("unix_seconds(insert_time) div 300 - 1")).collect(),
            key=lambda e: (e.edited_at, e.edit_id)):
        edits[e.batch_id, e.room_id] = e
    for key, rows in groups.items():
        stored = values([r for r, _ in rows])
        if key in edits:
            e = edits[key]
            stored = None if e["count"] is None else [e["count"], *stored[1:3], e.video_count,
                                                      e.audio_count]
        replayed = values(list({(r.topic, r.partition, r.offset): r
                                for r, hit in rows if hit}.values()))
        yield key, stored, replayed, all(hit for _, hit in rows)


def _served(spark, folder):
    requests = {r.request_id: r for r in table(spark, folder, "replay_requests").collect()}
    return [(requests[v.request_id].topic, requests[v.request_id].partition, v.served_from,
             v.served_until) for v in replay.replay_request_validation(spark, folder).collect()
            if v.status in ("ok", "clipped")]


def _status(stored, replayed, whole):
    if replayed is None:
        return None
    if not whole:
        return "partial"
    if stored is None:
        return "missing"
    return "match" if [stored[i] for i in (0, 3, 4)] == [replayed[i] for i in (0, 3, 4)] \
        else "drift"


def test_drift_and_repair(spark, folder):
    drift, repaired = [], []
    for (batch, key), stored, replayed, whole in _compared(spark, folder):
        status = _status(stored, replayed, whole)
        if status:
            diffs = [None] * 3 if status == "partial" else [
                (replayed[i] or 0) - ((stored or [0] * 5)[i] or 0) for i in (0, 3, 4)]
            drift.append((batch, key, status, stored and stored[0], replayed[0], *diffs))
        mended = status in ("drift", "missing")
        if values := replayed if mended else stored:
            parts = key.split("|")
            end = dt.datetime(1970, 1, 1) + dt.timedelta(seconds=(batch + 1) * 300)
            repaired.append((batch, parts[0], key, parts[-1], *values, end, mended))
    assert_same_rows(replay.bill_drift_report(spark, folder).collect(), drift)
    assert_same_rows(replay.bill_repair_job(spark, folder).collect(), repaired)
