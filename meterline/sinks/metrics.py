"""Delivery of metric payloads to a monitoring endpoint."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.operators.metrics import payload_points, push_payloads
from meterline.session import run_dir
from meterline.sinks.tables import table_exists

Transport = Callable[[str], bool]
"""Takes one payload and says whether the endpoint accepted it."""


def deliver_payloads(payloads: DataFrame, connect: Callable[[], Transport],
                     attempts: int = 10) -> DataFrame:
    """The payloads, each handed to a transport until accepted.

    ``connect`` makes the transport, once per task.  Delivery happens when the
    result is written or read, inside tasks, so a retried task delivers
    its payloads again: at least once.  A payload refused ``attempts`` times
    fails its task.
    """
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transport = connect()
        for batch in batches:
            for payload in batch.column("payload").to_pylist():
                if not any(transport(payload) for _ in range(attempts)):
                    raise RuntimeError(f"a metric payload was refused {attempts} times")
            yield batch

    sent = payloads.select("batch_id", "payload")
    return sent.mapInArrow(send, sent.schema)


def deliver_once(points: DataFrame, receipts: str, connect: Callable[[], Transport],
                 waves: int = 8, most_waves: int | None = None, batch_length: int = 300_000) -> int:
    """Send the points that no accepted payload holds yet; returns the number of waves sent.

    Payloads leave in waves: first one point alone, which shows whether the endpoint takes
    anything, then the others in ``waves`` parts.  After each wave, what was accepted is appended
    to the table ``receipts`` (``batch_id``, ``payload``).  A run that stops, by a failure or after
    ``most_waves``, is thus continued by the next, and only the payloads of a wave that was cut off
    can reach the endpoint again.  A point whose value has changed is sent like a new one.

    All payloads due are first written to a new folder under the shared one, and each wave reads
    its own from there.  A cache would not do: every append to ``receipts`` empties the caches of
    what was read from that table, and the points would be computed anew for each wave.
    """
    spark = points.sparkSession
    if table_exists(spark, receipts):
        points = points.join(payload_points(spark.read.parquet(receipts)), points.columns,
                             "left_anti")
    points = points.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        first = points.orderBy("timestamp", "tags").first()
        if first is None:
            return 0
        is_first = (F.col("timestamp") == first.timestamp) & (F.col("tags") == first.tags)
        wave = F.when(is_first, 0).when(~is_first, F.pmod(F.xxhash64("tags"), F.lit(waves)) + 1)
        due = range(waves + 1)[:most_waves]
        chosen = points.withColumn("wave", wave.cast("int")).where(F.col("wave") < len(due))
        aside = run_dir(spark, "metric-waves")
        push_payloads(chosen, batch_length=batch_length, apart=("wave",)) \
            .write.partitionBy("wave").parquet(aside)
    finally:
        points.unpersist()
    payloads = spark.read.schema("batch_id bigint, payload string, wave int").parquet(aside)
    for k in due:
        store_payloads(deliver_payloads(payloads.where(F.col("wave") == k), connect), receipts)
    return len(due)


def store_payloads(payloads: DataFrame, path: str) -> None:
    """Deliver payloads by appending them to a folder table.

    Stands in for a push endpoint where none is reachable.  Like a push,
    delivery is at-least-once: a rerun appends its payloads again.
    """
    payloads.select("batch_id", "payload").write.mode("append").parquet(path)
