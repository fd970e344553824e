"""Metric points from bills, and JSON payloads for pushing them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

METRIC_STEP = 300
"""Seconds between points of one series (the batch length)."""
COUNTER_TYPE = "GAUGE"


def metric_points(bills: DataFrame, step: int = METRIC_STEP,
                  batch_ms: int = 300_000) -> DataFrame:
    """One gauge point per bill: app as endpoint, profile as metric, the
    record count as value, stamped with the end of the bill's batch."""
    return bills.select(
        F.col("app_id").alias("endpoint"), F.col("profile").alias("metric"),
        ((F.col("batch_id") + 1) * batch_ms).cast("bigint").alias("timestamp"),
        F.lit(step).cast("int").alias("step"),
        F.col("count").cast("bigint").alias("value"),
        F.lit(COUNTER_TYPE).alias("counterType"),
        F.concat(F.lit("roomId="), F.col("room_id")).alias("tags"))


def in_seconds(points: DataFrame) -> DataFrame:
    """Metric points with their timestamp in epoch seconds, as some endpoints
    want it."""
    return points.withColumn("timestamp", F.expr("timestamp div 1000"))


def push_payloads(points: DataFrame, max_points: int = 500,
                  batch_length: int = 300_000, apart: tuple[str, ...] = ()) -> DataFrame:
    """JSON array payloads of at most about ``max_points`` points each.

    A batch's points are spread over ceil(n / max_points) hash buckets of
    their tags, so payloads stay small however many keys a batch has, and
    every point lands in exactly one payload.  ``batch_length`` is in the unit
    of the points' timestamps.  Points that differ in the columns ``apart`` never
    share a payload; these columns come out with it.
    """
    group = ["batch_id", *apart]
    with_batch = points.withColumn(
        "batch_id", (F.col("timestamp") / batch_length - 1).cast("bigint"))
    sizes = with_batch.groupBy(*group).agg(F.count(F.lit(1)).alias("_n"))
    bucketed = with_batch.join(sizes, group).withColumn(
        "_bucket", F.pmod(F.xxhash64("tags"),
                          F.ceil(F.col("_n") / F.lit(max_points))))
    point = F.struct("endpoint", "metric", "timestamp", "step", "value",
                     "counterType", "tags")
    return (bucketed.groupBy(*group, "_bucket")
            .agg(F.to_json(F.sort_array(F.collect_list(point))).alias("payload"))
            .select(*group, "payload"))


def _inside(payloads: DataFrame) -> DataFrame:
    kind = ("array<struct<endpoint string, metric string, timestamp bigint, step int, "
            "value bigint, counterType string, tags string>>")
    return payloads.select(F.inline(F.from_json("payload", kind)))


def payload_points(payloads: DataFrame) -> DataFrame:
    """The distinct points held by JSON array payloads."""
    return _inside(payloads).distinct()


def point_deliveries(payloads: DataFrame) -> DataFrame:
    """``payload_points`` with the number of payloads that hold each point."""
    points = _inside(payloads)
    return points.groupBy(*points.columns).agg(F.count(F.lit(1)).alias("deliveries"))
