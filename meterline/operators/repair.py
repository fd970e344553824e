"""Stored bills compared with bills replayed from the log, and their repair."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterline.operators.sequences import BLOCK_SIZE
from meterline.operators.usage import bills_from_totals

PART = ("topic", "partition")
VALUES = ("count", "end_time", "start_time", "video_count", "audio_count")
COMPARED = ("count", "video_count", "audio_count")


def disjoint_ranges(ranges: DataFrame) -> DataFrame:
    """Offset ranges [from_offset, until_offset) with overlapping ones merged."""
    order = Window.partitionBy(*PART).orderBy("from_offset", "until_offset")
    reach = F.max("until_offset").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(reach.isNull() | (F.col("from_offset") > reach), F.col("from_offset"))
    return (ranges.select(*PART, "from_offset", "until_offset").withColumn("begins", begins)
            .withColumn("run", F.last("begins", ignorenulls=True).over(order))
            .groupBy(*PART, F.col("run").alias("from_offset"))
            .agg(F.max("until_offset").alias("until_offset")))


def mark_served(records: DataFrame, ranges: DataFrame,
                block_size: int = BLOCK_SIZE) -> DataFrame:
    """Add ``served``: whether a record's offset lies in any of the ranges.

    The join is on blocks of offsets, and merged ranges do not overlap, so no
    record is multiplied.
    """
    def block(offset: Column) -> Column:
        return F.floor(offset / block_size)

    pieces = disjoint_ranges(ranges).withColumn("_block", F.explode(F.sequence(
        block(F.col("from_offset")), block(F.col("until_offset") - 1))))
    inside = ((F.col("r.offset") >= F.col("p.from_offset"))
              & (F.col("r.offset") < F.col("p.until_offset")))
    keys = [F.col(f"r.{c}") == F.col(f"p.{c}") for c in (*PART, "_block")]
    joined = records.withColumn("_block", block(F.col("offset"))).alias("r").join(
        pieces.alias("p"), [*keys, inside], "left")
    return joined.select(*[F.col(f"r.{c}") for c in records.columns],
                         F.col("p.from_offset").isNotNull().alias("served"))


def compare_bills(parsed: DataFrame, ranges: DataFrame, edits: DataFrame) -> DataFrame:
    """Every bill with its stored and its replayed values.

    ``stored`` holds the billed values after the latest edit by hand (null if
    that deleted the bill), ``replayed`` those of the records in ``ranges``,
    each offset once (null if there are none).  ``status`` is null for bills
    that were not replayed, else ``partial`` if a record of the bill lies
    outside all ranges, ``missing`` if the bill was deleted, ``match`` or
    ``drift``.
    """
    once = mark_served(parsed, ranges).groupBy(
        "batch_id", "usage_key", *PART, "offset", "served", "video", "audio", "event_ms") \
        .agg(F.count(F.lit(1)).alias("copies"))

    def values(weight: Column, kept: Column) -> Column:
        return F.struct(
            F.sum(F.when(kept, weight)).alias("count"),
            F.max(F.when(kept, F.col("event_ms"))).alias("end_time"),
            F.min(F.when(kept, F.col("event_ms"))).alias("start_time"),
            F.sum(F.when(kept, F.col("video") * weight)).alias("video_count"),
            F.sum(F.when(kept, F.col("audio") * weight)).alias("audio_count"))

    bills = once.groupBy("batch_id", "usage_key").agg(
        values(F.col("copies"), F.lit(True)).alias("billed"),
        values(F.lit(1).cast("bigint"), F.col("served")).alias("replayed"),
        F.bool_and("served").alias("whole")) \
        .withColumn("insert_time", F.timestamp_millis((F.col("batch_id") + 1) * 300_000))
    latest = edits.groupBy("insert_time", F.col("room_id").alias("usage_key")).agg(
        F.max_by(F.struct(*COMPARED), F.struct("edited_at", "edit_id")).alias("edit"))
    edit, billed, replayed = F.col("edit"), F.col("billed"), F.col("replayed")
    stored = F.when(edit.isNull(), billed).when(edit["count"].isNotNull(), F.struct(
        *[(edit if c in COMPARED else billed)[c].alias(c) for c in VALUES]))
    same = F.lit(True)
    for c in COMPARED:
        same = same & F.col("stored")[c].eqNullSafe(replayed[c])
    return (bills.join(latest, ["insert_time", "usage_key"], "left")
            .withColumn("stored", stored)
            .withColumn("replayed", F.when(replayed["count"].isNotNull(), replayed))
            .select("batch_id", "usage_key", "stored", "replayed",
                    F.when(replayed.isNull(), None).when(~F.col("whole"), "partial")
                    .when(F.col("stored").isNull(), "missing")
                    .when(same, "match").otherwise("drift").alias("status")))


def bill_drift(compared: DataFrame) -> DataFrame:
    """One row per replayed bill: its status and how far the stored bill is off."""
    def diff(c: str) -> Column:
        return F.when(F.col("status") != "partial", F.coalesce(F.col("replayed")[c], F.lit(0))
                      - F.coalesce(F.col("stored")[c], F.lit(0)))

    return compared.where("status is not null").select(
        "batch_id", "usage_key", "status", F.col("stored.count").alias("stored_count"),
        F.col("replayed.count").alias("replayed_count"), diff("count").alias("count_diff"),
        diff("video_count").alias("video_diff"), diff("audio_count").alias("audio_diff"))


def repaired_bills(compared: DataFrame) -> DataFrame:
    """The bill table with drifted and missing bills taken from the replay."""
    repaired = F.coalesce(F.col("status").isin("drift", "missing"), F.lit(False))
    chosen = compared.select("batch_id", "usage_key", repaired.alias("repaired"), F.when(
        repaired, F.col("replayed")).otherwise(F.col("stored")).alias("values")) \
        .where("values is not null")
    totals = chosen.select("batch_id", "usage_key", "repaired", "values.*")
    return bills_from_totals(totals, extra=("repaired",))
