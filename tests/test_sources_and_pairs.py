"""Record sources and key-count tables against plain Python over tables with odd rows."""

from __future__ import annotations

import pytest

from meterline.plans import billing, records
from meterline.plans.common import usage_log
from tests.compare import assert_same_rows
from tests.usage_oracle import arrival_ms, batch_of

COLUMNS = ("key", "value", "topic", "partition", "offset", "timestamp", "headers")


@pytest.fixture(scope="module")
def log(spark, odd):
    return usage_log(spark, odd).collect()


def _text(value):
    return None if value is None else bytes(value).decode("utf-8", "replace")


def test_text_records(spark, odd, log):
    got = records.read_text_records(spark, odd)
    want = [(r.topic, r.partition, r.offset, r.timestamp, _text(r.key), _text(r.value)) for r in log]
    assert_same_rows(got.select("topic", "partition", "offset", "timestamp", "key_text",
                                "value_text").collect(), want)


def test_envelopes_and_unions(spark, odd, log):
    def rows(*topics):
        return [(*(r[c] for c in COLUMNS), "meter") for r in log if r.topic in topics]

    one = records.read_envelope_records(spark, odd).select(*COLUMNS, "consumer")
    assert_same_rows(one.collect(), rows("media.usage"), "one topic")
    both = records.union_topics(spark, odd).select(*COLUMNS, "consumer")
    assert_same_rows(both.collect(), rows("media.usage", "media.usage.edge"), "both topics")


def test_room_counts(spark, odd):
    want = {}
    for r in billing.parse_usage_records(spark, odd).collect():
        key = r.batch_id, "null" if r.room_id is None else r.room_id
        want[key] = want.get(key, 0) + 1
    assert_same_rows(billing.room_record_counts(spark, odd).collect(),
                     [(*k, n) for k, n in want.items()])


def test_first_records_are_stored(spark, odd, log):
    first = {}
    for r in log:
        key = batch_of(r.timestamp), r.topic, r.partition
        if key not in first or r.offset < first[key].offset:
            first[key] = r
    got = records.first_record_store_job(spark, odd)
    assert_same_rows(got.select("batch_id", "topic", "partition", "name", "number").collect(),
                     [(*k, _text(r.value), 345) for k, r in first.items()])
    assert all(arrival_ms(r.timestamp) // 300_000 == k[0] for k, r in first.items())
