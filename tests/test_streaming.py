"""Streaming billing on made-up landed files: stream equals batch, restarts."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F
from meterline.operators import usage as U
from meterline.schemas import LOG_SCHEMA
from meterline.streaming import rollups as R
from meterline.streaming.billing import BillingWriter
from meterline.sinks import tables as T
from tests.compare import assert_same_rows

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def _record(i):
    # Made-up usage records for the test, a few late and a few rejected.
    body = {"mstag": "STAT", "type": "PULL" if i % 7 else "PUSH",
            "appId": f"a{i % 3}", "userId": f"u{i % 5}", "roomId": "r",
            "streamId": "s", "profile": "hd", "video": i, "audio": 1,
            "ts": (T0 + dt.timedelta(seconds=37 * i - 600)).isoformat() + "Z"}
    return json.dumps(body).encode()


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("landed"))
    rows = [("media.usage", i % 2, i, b"k", _record(i),
             T0 + dt.timedelta(seconds=37 * i), None) for i in range(240)]
    for part in range(4):
        chunk = rows[part * 60:(part + 1) * 60]
        spark.createDataFrame(chunk, LOG_SCHEMA).coalesce(1).write.mode(
            "append").parquet(folder)
    return folder


def _batch_bills(spark, folder):
    log = spark.read.schema(LOG_SCHEMA).parquet(folder)
    return U.batch_bills(U.parse_usage_records(log)).collect()


def _land(spark, folder, rows, files=2):
    size = -(-len(rows) // files)
    for start in range(0, len(rows), size):
        spark.createDataFrame(rows[start:start + size], LOG_SCHEMA).coalesce(1) \
            .write.mode("append").parquet(folder)
    return folder


def _rows(start, end, topic="media.usage"):
    return [(topic, i % 2, i, b"k", _record(i), T0 + dt.timedelta(seconds=37 * i), None)
            for i in range(start, end)]


def _counted(spark, kind):
    """A function that gives back its argument, and the number of times it did."""
    count = spark.sparkContext.accumulator(0)

    def same(value):
        count.add(1)
        return value

    return F.udf(same, kind).asNondeterministic(), count


def _writer(scratch, **how):
    os.mkdir(f"{scratch}/checkpoint")
    with open(f"{scratch}/checkpoint/metadata", "w") as file:
        file.write('{"id": "q"}')
    return BillingWriter(f"{scratch}/out", f"{scratch}/checkpoint", **how)


def test_stored_totals_are_read_once_to_bill(spark, scratch, monkeypatch):
    """For bills, metric points and ledger together.  Some made-up records have no value."""
    writer = _writer(scratch)
    rows = [*_rows(0, 60), ("media.usage", 0, 60, None, None, T0 + dt.timedelta(hours=1), None)]
    log = spark.createDataFrame(rows, LOG_SCHEMA)
    writer(log.select(*U.USAGE_SOURCE), 0)
    counted, count = _counted(spark, "long")
    read = writer.tables.read
    monkeypatch.setattr(writer.tables, "read", lambda *a: read(*a).withColumn(
        "batch_id", counted("batch_id")))
    writer.flush(spark, 0)
    assert count.value == read("totals").count()
    assert_same_rows(T.read_bills(spark, f"{scratch}/out/bills").collect(),
                     U.batch_bills(U.parse_usage_records(log)).collect(), "bills")
    assert T.read_ledger(spark, f"{scratch}/out/ledger").agg(F.max("processed_offset")).first()[0] == 60


def test_unique_billing_reads_a_micro_batch_twice(spark, scratch):
    """Once to see what arrived, once to take it.  The made-up records come again, one has no
    offset, one no value."""
    writer = _writer(scratch, unique=True)
    counted, count = _counted(spark, "long")
    rows = _rows(0, 80)
    odd = [("media.usage", 0, None, b"k", _record(3), T0, None),
           ("media.usage", 0, 90_000, b"k", None, T0, None)]
    for epoch, taken in enumerate(([*rows[:50], *rows[:9]], [*rows[20:], *odd, *odd])):
        count.value = 0
        writer(spark.createDataFrame(taken, LOG_SCHEMA).select(*U.USAGE_SOURCE)
               .withColumn("offset", counted("offset")), epoch)
        assert count.value == 2 * len(taken)
    writer.flush(spark, 1)
    once = spark.createDataFrame([*rows, *odd], LOG_SCHEMA)
    assert_same_rows(T.read_bills(spark, f"{scratch}/out/bills").collect(),
                     U.batch_bills(U.parse_usage_records(once)).collect(), "once")


def test_interrupted_merges_are_finished_once(spark, scratch, monkeypatch):
    tables = R.MergedTables(spark, scratch, {"rollup": R.SHARES})
    change = spark.createDataFrame([(1, 2, "a", 1, 0, 5, None), (2, 3, "b", 1, 1, None, 1)], (
        "day long, hour_ms long, app_id string, main_records long, edge_records long, "
        "main_video long, edge_video long"))
    tables.add("q", 0, {"rollup": change})
    with monkeypatch.context() as m:
        m.setattr(R.MergedTables, "_replace", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):  # the merged rows are aside, not in the table
            tables.add("q", 1, {"rollup": change.limit(1)})
    tables = R.MergedTables(spark, scratch, {"rollup": R.SHARES})
    tables.add("q", 1, {"rollup": change.limit(1)})
    tables.add("q", 1, {"rollup": change.limit(1)})
    assert {r.app_id: r.main_records for r in tables.read("rollup").collect()} == {"a": 2, "b": 1}


def test_ledger_files_are_written_by_several_tasks(spark, scratch):
    commits = spark.range(40).selectExpr("'c' consumer", "'t' topic", "0 partition",
                                         "id processed_offset", "id batch_id",
                                         "current_timestamp() committed_at")
    T.write_ledger(commits, scratch)
    files = [f.rsplit("/", 1)[1] for f in spark.read.parquet(scratch).inputFiles()]
    assert len(files) == 40 and len({f.split("-")[1] for f in files}) > 4
    assert T.read_ledger(spark, scratch).count() == 40
