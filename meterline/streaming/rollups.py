"""Usage rollups kept up to date by a stream, however late records arrive.

Every micro-batch is rolled up by itself and added to a stored table exactly once (see
``meterline.streaming.merged``).  Rows are thus there early and are corrected by what comes
later; nothing waits for a watermark, and nothing is dropped by one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions import KEY_SEPARATOR, key_app, key_profile
from meterline.functions.timecols import BATCH_MS, HOUR_MS
from meterline.operators import usage as U
from meterline.sources.log import union_streams
from meterline.streaming.merged import MergedTables, MergeRule, query_id

WINDOWS = MergeRule("hour", ("hour", "window_ms", "usage_key"), {
    "count": F.sum, "end_time": F.max, "start_time": F.min, "video_count": F.sum,
    "audio_count": F.sum})
SHARES = MergeRule("day", ("day", "hour_ms", "app_id"), {
    "main_records": F.sum, "edge_records": F.sum, "main_video": F.sum, "edge_video": F.sum})


def run_rollup(spark: SparkSession, stream: DataFrame, rule: MergeRule,
               roll_up: Callable[[DataFrame], DataFrame], target: str, checkpoint: str,
               once: bool = True, processing_time: str = "300 seconds"):
    """Keep the table ``rollup`` under ``target`` equal to ``roll_up`` of all records read.

    ``roll_up`` gives the columns of ``rule`` for the usage records of a micro-batch.  With
    ``once`` the query reads what is available and ends.
    """
    tables: list[MergedTables] = []

    def add(df: DataFrame, epoch: int) -> None:
        if not tables:
            tables.append(MergedTables(df.sparkSession, target, {"rollup": rule}))
        change = roll_up(df).persist()
        try:
            tables[0].add(query_id(df.sparkSession, checkpoint), epoch, {"rollup": change})
        finally:
            change.unpersist()

    writer = (stream.select(*U.USAGE_SOURCE).writeStream.foreachBatch(add)
              .option("checkpointLocation", checkpoint))
    if once:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.trigger(processingTime=processing_time).start()


def window_usage(log: DataFrame, width_ms: int = BATCH_MS) -> DataFrame:
    """Usage per window of event time (arrival time where a record has none) and usage key."""
    parsed = U.parse_usage_records(log, keep=("arrival_ms", "ts_missing"))
    t = F.when(F.col("ts_missing"), F.col("arrival_ms")).otherwise(F.col("event_ms"))
    timed = parsed.withColumn("t", t).withColumn("window_ms", F.col("t") - F.pmod("t", F.lit(width_ms)))
    return U.usage_totals(timed, F.expr(f"window_ms div {HOUR_MS}").alias("hour"), "window_ms",
                          "usage_key", time_col="t")


def window_bills(totals: DataFrame, width_ms: int = BATCH_MS, sep: str = KEY_SEPARATOR) -> DataFrame:
    """The stored rollup of ``window_usage`` as bills."""
    return totals.select(
        F.timestamp_millis("window_ms").alias("window_start"),
        F.timestamp_millis(F.col("window_ms") + width_ms).alias("window_end"), "usage_key",
        key_app("usage_key", sep).alias("app_id"), key_profile("usage_key", sep).alias("profile"),
        "count", "end_time", "start_time", "video_count", "audio_count")


def topic_usage(log: DataFrame, main: str, edge: str) -> DataFrame:
    """Billed records and video per hour of arrival and app, for two topics side by side."""
    parsed = U.parse_usage_records(log, keep=("arrival_ms",))
    hour = F.col("arrival_ms") - F.pmod("arrival_ms", F.lit(HOUR_MS))
    video = F.col("video").cast("bigint")
    return parsed.groupBy(F.expr("arrival_ms div 86400000").alias("day"), hour.alias("hour_ms"),
                          key_app("usage_key").alias("app_id")).agg(
        *(F.count(F.when(F.col("topic") == t, 1)).alias(f"{side}_records")
          for t, side in ((main, "main"), (edge, "edge"))),
        *(F.sum(F.when(F.col("topic") == t, video)).alias(f"{side}_video")
          for t, side in ((main, "main"), (edge, "edge"))))


def topic_shares(totals: DataFrame) -> DataFrame:
    """The stored rollup of ``topic_usage`` with the share of the edge topic."""
    return totals.select(
        F.timestamp_millis("hour_ms").alias("hour"), "app_id", "main_records", "edge_records",
        "main_video", "edge_video",
        (F.col("edge_records") / (F.col("main_records") + F.col("edge_records")))
        .alias("edge_share"))


def run_topic_shares(spark: SparkSession, main: DataFrame, edge: DataFrame, target: str,
                     checkpoint: str, topics: tuple[str, str] = ("media.usage", "media.usage.edge"),
                     once: bool = True):
    """Hourly shares from one stream for each topic.  Either may lag behind the other by any
    time: an hour's row grows with what each brings."""
    both = union_streams(*(s.where(F.col("topic") == t) for s, t in
                           zip((main, edge), topics, strict=True)))
    return run_rollup(spark, both, SHARES, lambda df: topic_usage(df, *topics), target, checkpoint,
                      once)
