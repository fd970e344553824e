"""Bills on windows of event time over a live stream.

Records are bucketed by their event time (arrival time when they carry
none) into 300-second windows.  A watermark trails the greatest event time
seen by the lateness allowance; a window is emitted once the watermark
passes its end, and records arriving for a window already closed are
dropped.  Windows still open when the stream stops are not emitted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions import KEY_SEPARATOR, key_app, key_profile
from meterline.operators import usage as U


def event_time_bills(stream: DataFrame, lateness: str = "10 minutes",
                     width_ms: int = 300_000, ahead_ms: int = 600_000,
                     sep: str = KEY_SEPARATOR) -> DataFrame:
    """A streaming aggregation of bills per event-time window and key.

    A time more than ``ahead_ms`` after the record's arrival is a wrong clock.
    Such records follow their arrival through the watermark and get rows of
    their own for the window they claim, one for each window of arrival.
    """
    parsed = U.parse_usage_records(stream, keep=("arrival_ms", "ts_missing"))
    arrival = F.col("arrival_ms")
    t = F.when(F.col("ts_missing"), arrival).otherwise(F.col("event_ms"))
    ahead = t > arrival + ahead_ms
    timed = parsed.select(
        "usage_key", "video", "audio", t.alias("t"),
        F.when(ahead, t - F.pmod(t, F.lit(width_ms))).alias("claimed_ms"),
        F.timestamp_millis(F.when(ahead, arrival).otherwise(t)).alias("event_time"))
    totals = (timed.withWatermark("event_time", lateness)
              .groupBy(F.window("event_time", f"{width_ms} milliseconds").alias("w"),
                       "claimed_ms", "usage_key")
              .agg(F.count(F.lit(1)).alias("count"),
                   F.max("t").alias("end_time"), F.min("t").alias("start_time"),
                   F.sum(F.col("video").cast("bigint")).alias("video_count"),
                   F.sum(F.col("audio").cast("bigint")).alias("audio_count")))
    start = F.coalesce(F.timestamp_millis("claimed_ms"), F.col("w.start"))
    end = F.coalesce(F.timestamp_millis(F.col("claimed_ms") + width_ms), F.col("w.end"))
    return totals.select(
        start.alias("window_start"), end.alias("window_end"),
        "usage_key", key_app("usage_key", sep).alias("app_id"),
        key_profile("usage_key", sep).alias("profile"),
        "count", "end_time", "start_time", "video_count", "audio_count")


def run_event_time_stream(spark: SparkSession, stream: DataFrame, target: str,
                          checkpoint: str, lateness: str = "10 minutes",
                          once: bool = True):
    """Append closed windows to a Parquet table at ``target``."""
    writer = (event_time_bills(stream, lateness).writeStream
              .format("parquet").outputMode("append")
              .option("path", target).option("checkpointLocation", checkpoint))
    if once:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.trigger(processingTime="300 seconds").start()
