"""Stored bills: replayed copies, lookups and daily totals."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.functions.timecols import utc_day

BILL_IDENTITY = ("app_id", "room_id", "profile", "count", "end_time",
                 "start_time", "video_count", "audio_count")
"""Columns that make two stored rows the same bill."""

STORED_COLUMNS = ("id", *BILL_IDENTITY, "insert_time")


def dedup_bill_history(history: DataFrame) -> DataFrame:
    """One row per bill: its first stored copy (least id) and the copy count.

    Grouping treats nulls as equal, as the identity of a bill requires.
    """
    first = F.min_by(F.struct(*STORED_COLUMNS), "id")
    return (history.groupBy(*BILL_IDENTITY)
            .agg(first.alias("_f"), F.count(F.lit(1)).alias("copies"))
            .select(*[F.col(f"_f.{c}").alias(c) for c in STORED_COLUMNS],
                    "copies"))


def lookup_bills(history: DataFrame, ids: Iterable[int]) -> DataFrame:
    """Stored bills whose id is listed; the filter reaches the scan."""
    wanted = sorted(set(int(i) for i in ids))
    return history.filter(F.col("id").isin(wanted)).select(*STORED_COLUMNS)


def daily_stored_totals(deduped: DataFrame) -> DataFrame:
    """Per UTC day of insertion and app: bills, records, counter sums and
    how many bills had been stored more than once."""
    return deduped.groupBy(utc_day("insert_time").alias("day"), "app_id").agg(
        F.count(F.lit(1)).alias("bills"), F.sum("count").alias("records"),
        F.sum("video_count").alias("video_total"),
        F.sum("audio_count").alias("audio_total"),
        F.count(F.when(F.col("copies") > 1, 1)).alias("replayed"))
