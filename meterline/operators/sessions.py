"""Viewing sessions of users, and how many users pull at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterline.functions.timecols import DAY_MS, HOUR_MS, utc_day_of_millis
from meterline.operators.sequences import blocked, running_sum

PAUSE_MS = 300_000
"""Longest pause between two records of one session."""

USER = ("app_id", "user_id")


def slot_usage(parsed: DataFrame, pause_ms: int = PAUSE_MS) -> DataFrame:
    """Billed records per user, time slot of ``pause_ms`` and room.

    Records of one slot are never further apart than the pause, so a slot
    belongs to one session.  However many records a user sends, the steps
    after this one see a row per slot.  A record's time is its event time, or
    its arrival where it had none.
    """
    t = F.when(F.col("ts_missing"), F.col("arrival_ms")).otherwise(F.col("event_ms"))
    rows = parsed.select(
        *[F.coalesce(c, F.lit("null")).alias(c) for c in (*USER, "room_id")],
        t.alias("t"), "video", "audio")
    return rows.groupBy(*USER, (F.col("t") - F.pmod("t", F.lit(pause_ms))).alias("slot"),
                        "room_id").agg(
        F.min("t").alias("start_ms"), F.max("t").alias("end_ms"),
        F.count(F.lit(1)).alias("records"),
        F.sum(F.col("video").cast("bigint")).alias("video"),
        F.sum(F.col("audio").cast("bigint")).alias("audio"))


def sessions(slots: DataFrame, pause_ms: int = PAUSE_MS) -> DataFrame:
    """Join the slots of ``slot_usage`` into sessions: runs without a pause
    longer than ``pause_ms``.

    ``slots`` is read twice, so it should be a stored table.
    """
    order = Window.partitionBy(*USER).orderBy("slot")
    spans = slots.groupBy(*USER, "slot").agg(
        F.min("start_ms").alias("first"), F.max("end_ms").alias("last"))
    before = F.lag("last").over(order)
    begins = F.when(before.isNull() | (F.col("first") - before > pause_ms), F.col("first"))
    session = spans.withColumn("begins", begins).select(
        *USER, "slot", F.last("begins", ignorenulls=True).over(order).alias("session"))
    return (slots.join(session, [*USER, "slot"])
            .groupBy(*USER, "session").agg(
                F.min("start_ms").alias("start_ms"), F.max("end_ms").alias("end_ms"),
                F.sum("records").alias("records"), F.count_distinct("room_id").alias("rooms"),
                F.sum("video").alias("video_total"), F.sum("audio").alias("audio_total"))
            .drop("session"))


def daily_peaks(found: DataFrame, pause_ms: int = PAUSE_MS) -> DataFrame:
    """Per UTC day and app, the most users present at once, when that was
    first so, and the distinct users of the day.

    A user is present from a session's start until ``pause_ms`` after its
    end.  Arrivals and departures are added up per millisecond and walked
    hour by hour, so that an app with very many users spreads over tasks.
    """
    until = F.col("end_ms") + pause_ms

    def day_start(t):
        return t - F.pmod(t, F.lit(DAY_MS))

    stays = found.select(*USER, "start_ms", until.alias("until_ms"), F.explode(F.sequence(
        day_start(F.col("start_ms")), day_start(until - 1), F.lit(DAY_MS))).alias("day_ms"))
    users = stays.groupBy("app_id", "day_ms").agg(F.count_distinct("user_id").alias("users"))

    first = F.col("day_ms") == day_start(F.col("start_ms"))
    changes = stays.select("app_id", F.inline(F.when(first, F.array(
        F.struct(F.col("start_ms").alias("at"), F.lit(1).alias("change")),
        F.struct(F.col("until_ms").alias("at"), F.lit(-1).alias("change"))))
        .otherwise(F.array(F.struct(F.col("day_ms").alias("at"), F.lit(0).alias("change"))))))
    moments = changes.groupBy("app_id", "at").agg(F.sum("change").alias("change"))
    present = running_sum(blocked(moments, HOUR_MS, ["app_id"], "at"), "change", "present",
                          ["app_id"], ["at"])
    peaks = present.groupBy("app_id", day_start(F.col("at")).alias("day_ms")).agg(
        F.max(F.struct("present", (-F.col("at")).alias("back"))).alias("peak"))
    return users.join(peaks, ["app_id", "day_ms"]).select(
        utc_day_of_millis("day_ms").alias("day"), "app_id",
        F.col("peak.present").alias("peak_users"), (-F.col("peak.back")).alias("peak_ms"), "users")
