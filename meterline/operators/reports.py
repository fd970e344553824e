"""Reports over billed usage: lateness, sentinel times, keys and audiences."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterline.functions import KEY_SEPARATOR, key_app, key_profile
from meterline.functions.timecols import utc_day_of_millis, utc_hour
from meterline.operators.usage import usage_totals

LATENESS_BANDS = (("early", 0), ("on_time", 60_000), ("late", 3_600_000),
                  ("very_late", 86_400_000))
"""Upper bounds (exclusive, in ms of delay) of the lateness bands; longer
delays are 'stale'."""


def lateness(parsed: DataFrame) -> DataFrame:
    """Per arrival batch and lateness band: records and the greatest delay.

    delay = arrival ms - event ms.  Records without an event time form the
    band 'no_ts', whose greatest delay is null.
    """
    delay = F.col("arrival_ms") - F.col("event_ms")
    band = F.when(F.col("ts_missing"), "no_ts")
    for name, upper in LATENESS_BANDS:
        band = band.when(delay < upper, name)
    band = band.otherwise("stale")
    rows = parsed.select("batch_id", band.alias("band"),
                         F.when(~F.col("ts_missing"), delay).alias("_d"))
    return rows.groupBy("batch_id", "band").agg(
        F.count(F.lit(1)).alias("records"), F.max("_d").alias("max_delay_ms"))


def sentinel_keys(parsed: DataFrame) -> DataFrame:
    """Usage keys with records lacking an event time (start time 111)."""
    per_batch = parsed.groupBy("usage_key", "batch_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("ts_missing"), 1)).alias("m"))
    return (per_batch.groupBy("usage_key").agg(
        F.sum("n").alias("records"), F.sum("m").alias("without_ts"),
        F.count(F.when(F.col("m") > 0, 1)).alias("batches"))
        .filter(F.col("without_ts") > 0))


def ambiguous_keys(parsed: DataFrame, sep: str = KEY_SEPARATOR) -> DataFrame:
    """Billed usage whose joined key splits back into another app or profile."""
    app = F.coalesce(F.col("app_id"), F.lit("null"))
    profile = F.coalesce(F.col("profile"), F.lit("null"))
    differs = (key_app("usage_key", sep) != app) | \
        (key_profile("usage_key", sep) != profile)
    return (parsed.filter(differs)
            .groupBy("usage_key", "app_id", "profile")
            .agg(F.count(F.lit(1)).alias("records")))


def bill_totals(bills: DataFrame, *group: str) -> DataFrame:
    """Bill rows, records and counter sums per group of bills."""
    return bills.groupBy(*group).agg(
        F.count(F.lit(1)).alias("bills"), F.sum("count").alias("records"),
        F.sum("video_count").alias("video_total"),
        F.sum("audio_count").alias("audio_total"))


def daily_usage(bills: DataFrame) -> DataFrame:
    """Per UTC day of the batch start, app and profile: bills, distinct
    usage keys, records and counter sums."""
    day = utc_day_of_millis(F.col("batch_id") * 300_000)
    per_key = bills.groupBy(day.alias("day"), "app_id", "profile", "room_id").agg(
        F.count(F.lit(1)).alias("b"), F.sum("count").alias("r"),
        F.sum("video_count").alias("v"), F.sum("audio_count").alias("a"))
    return per_key.groupBy("day", "app_id", "profile").agg(
        F.sum("b").alias("bills"), F.count(F.lit(1)).alias("keys"),
        F.sum("r").alias("records"), F.sum("v").alias("video_total"),
        F.sum("a").alias("audio_total"))


def day_corrections(parsed: DataFrame, sep: str = KEY_SEPARATOR) -> DataFrame:
    """Usage whose UTC day of event time differs from the day it was billed,
    per both days, app and profile.  Records without a time are left out."""
    event_day = utc_day_of_millis("event_ms")
    billed_day = utc_day_of_millis(F.col("batch_id") * 300_000)
    return parsed.where(~F.col("ts_missing") & (event_day != billed_day)).groupBy(
        event_day.alias("event_day"), billed_day.alias("billed_day"),
        key_app("usage_key", sep).alias("app_id"),
        key_profile("usage_key", sep).alias("profile")).agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.col("video").cast("bigint")).alias("video_total"),
        F.sum(F.col("audio").cast("bigint")).alias("audio_total"))


def store_counts(bills: DataFrame, rejects: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per arrival batch of the ledger, what the billing stores hold of it."""
    def total(df: DataFrame, **counts) -> DataFrame:
        return df.groupBy(F.col("batch_id").cast("bigint").alias("batch_id")).agg(
            *[c.alias(name) for name, c in counts.items()])

    rows = F.count(F.lit(1))
    return (total(ledger, ledger_entries=rows)
            .join(total(bills, bills=rows, billed_records=F.sum("count")), "batch_id", "left")
            .join(total(rejects, rejected_records=rows), "batch_id", "left")
            .select("batch_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in (
                "bills", "billed_records", "rejected_records", "ledger_entries")]))


def top_keys(rollup: DataFrame, k: int = 10, salt_buckets: int = 64) -> DataFrame:
    """The ``k`` keys of each app with the most video, ties by key.

    An app may own a large share of all keys, so the ranking runs in two
    rounds: the top ``k`` of each (app, hash bucket of the key), then the
    top ``k`` among those few candidates per app.  Both rounds are exact.
    """
    rows = rollup.filter(F.col("video_count").isNotNull())
    order = [F.col("video_count").desc(), F.col("usage_key").asc()]
    bucket = F.pmod(F.xxhash64("usage_key"), F.lit(salt_buckets))
    local = (rows.withColumn("_b", bucket)
             .withColumn("_r", F.row_number().over(
                 Window.partitionBy("app_id", "_b").orderBy(*order)))
             .filter(F.col("_r") <= k))
    ranked = local.withColumn("rank", F.row_number().over(
        Window.partitionBy("app_id").orderBy(*order)))
    return ranked.filter(F.col("rank") <= k).select(
        "app_id", F.col("rank").cast("int"), "usage_key", "video_count", "count")


def hourly_audience(parsed: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Billed records and an estimate of distinct users per app and hour.

    Users are counted with a mergeable HLL sketch (relative error about
    1.04 / sqrt(2^lg_config_k)); hourly sketches could be unioned into days.
    For small audiences the sketch keeps the values themselves and the
    estimate is exact.
    """
    hour = utc_hour("timestamp")
    user = F.concat(F.lit("u"), "user_id")  # sketches ignore empty text
    return parsed.groupBy(hour.alias("hour"), "app_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.hll_sketch_estimate(F.hll_sketch_agg(user, lg_config_k))
        .alias("users_estimate"))


def event_time_windows(parsed: DataFrame, width_ms: int = 300_000,
                       sep: str = KEY_SEPARATOR) -> DataFrame:
    """Bills on fixed windows of event time.

    A record's time is its parsed event time, or its arrival time when it
    had none (the sentinel is not used), so reruns give the same bills.
    """
    t = F.when(F.col("ts_missing"), F.col("arrival_ms")).otherwise(F.col("event_ms"))
    rows = parsed.withColumn("_t", t).withColumn(
        "_w", F.col("_t") - F.pmod(F.col("_t"), F.lit(width_ms)))
    totals = usage_totals(rows, "_w", "usage_key", time_col="_t")
    return totals.select(
        F.timestamp_millis("_w").alias("window_start"),
        F.timestamp_millis(F.col("_w") + width_ms).alias("window_end"),
        "usage_key", key_app("usage_key", sep).alias("app_id"),
        key_profile("usage_key", sep).alias("profile"),
        "count", "end_time", "start_time", "video_count", "audio_count")


def bill_consistency(parsed: DataFrame) -> DataFrame:
    """Check that per-batch bills add up to the whole-log rollup per key.

    Both levels come from one pass: grouping sets (batch, key) and (key).
    """
    both = parsed.groupingSets(
        [["batch_id", "usage_key"], ["usage_key"]], "batch_id", "usage_key"
    ).agg(F.grouping("batch_id").alias("_level"),
          F.count(F.lit(1)).alias("count"), F.max("event_ms").alias("end_time"),
          F.min("event_ms").alias("start_time"),
          F.sum(F.col("video").cast("bigint")).alias("video_count"),
          F.sum(F.col("audio").cast("bigint")).alias("audio_count"))
    bills = both.filter(F.col("_level") == 0).groupBy("usage_key").agg(
        F.sum("count").alias("bill_count"), F.sum("video_count").alias("bill_video"),
        F.sum("audio_count").alias("bill_audio"),
        F.min("start_time").alias("bill_start"), F.max("end_time").alias("bill_end"))
    whole = both.filter(F.col("_level") == 1).select(
        "usage_key", F.col("count").alias("rollup_count"),
        F.col("video_count").alias("rollup_video"),
        F.col("audio_count").alias("rollup_audio"),
        F.col("start_time").alias("rollup_start"),
        F.col("end_time").alias("rollup_end"))
    j = bills.join(whole, "usage_key", "full")
    consistent = (F.coalesce("bill_count", F.lit(0)) == F.coalesce("rollup_count", F.lit(0))) \
        & F.col("bill_video").eqNullSafe(F.col("rollup_video")) \
        & F.col("bill_audio").eqNullSafe(F.col("rollup_audio")) \
        & F.col("bill_start").eqNullSafe(F.col("rollup_start")) \
        & F.col("bill_end").eqNullSafe(F.col("rollup_end"))
    return j.select(
        "usage_key",
        F.coalesce("bill_count", F.lit(0)).cast("bigint").alias("bill_count"),
        F.coalesce("rollup_count", F.lit(0)).cast("bigint").alias("rollup_count"),
        "bill_video", "rollup_video", "bill_audio", "rollup_audio",
        consistent.alias("consistent"))


def room_counts(parsed: DataFrame) -> DataFrame:
    """Billed records per batch and room as sent ('null' when absent)."""
    return parsed.groupBy(
        "batch_id", F.coalesce(F.col("room_id"), F.lit("null")).alias("room_id")
    ).agg(F.count(F.lit(1)).alias("count"))
