"""The billing job and the reports built on billed usage."""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions.timecols import utc_day
from meterline.operators import metrics as M
from meterline.operators import reports as P
from meterline.operators import usage as U
from meterline.plans.common import usage_log
from meterline.session import run_dir
from meterline.sinks import tables as T
from meterline.sinks.metrics import Transport, deliver_once, deliver_payloads, store_payloads

REPORT_EXTRAS = ("arrival_ms", "ts_missing", "timestamp")


def _parsed(spark: SparkSession, data_dir: str, extras=()) -> DataFrame:
    return U.parse_usage_records(usage_log(spark, data_dir),
                                 keep=tuple(extras))


def _bills(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.batch_bills(_parsed(spark, data_dir))


def classify_usage_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed record with its billing outcome or rejection reason."""
    return U.classify_usage_records(usage_log(spark, data_dir))


def parse_usage_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed billing fields and usage key of every billed record."""
    return _parsed(spark, data_dir)


def usage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-log billed usage per usage key."""
    return U.usage_rollup(_parsed(spark, data_dir))


def reject_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per arrival batch and billing outcome."""
    classified = U.classify_usage_records(usage_log(spark, data_dir))
    return classified.groupBy("batch_id", "outcome").agg(
        F.count(F.lit(1)).alias("records"))


def billing_batch_job(spark: SparkSession, data_dir: str,
                      target: str | None = None, consumer: str = "meter"
                      ) -> DataFrame:
    """Bill a landed log per 300-second arrival batch and usage key.

    Stores, under ``target``: ``bills`` (keyed by batch, a rerun replaces
    batches instead of adding to them), ``rejects`` (every rejected record
    with its reason, keyed by batch), ``metrics`` (one point per bill,
    delivered as JSON payloads, at least once) and ``ledger`` (the greatest
    offset per batch and partition, keyed by consumer and batch), the ledger last, once the bills are stored.
    Returns the stored bills.
    """
    target = target or run_dir(spark, "billing")
    bill_log(usage_log(spark, data_dir), target, consumer)
    return T.read_bills(spark, f"{target}/bills")


def bill_log(log: DataFrame, target: str, consumer: str = "meter") -> None:
    """Bill ``log`` into the stores under ``target``; see ``billing_batch_job``."""
    annotated = U.annotate_usage(log).select(
        "topic", "partition", "offset", "batch_id", "outcome",
        F.when(F.col("outcome") != "billed", F.col("value")).alias("value"),
        "usage_key", "video", "audio", "event_ms"
    ).persist(StorageLevel.MEMORY_AND_DISK)
    bills = U.batch_bills(annotated.filter(F.col("outcome") == "billed")) \
        .persist(StorageLevel.MEMORY_AND_DISK)
    try:
        T.overwrite_partitions(
            annotated.filter(F.col("outcome") != "billed").select(
                "topic", "partition", "offset", "batch_id", "outcome", "value"),
            f"{target}/rejects", "batch_id")
        T.write_bills(bills, f"{target}/bills")
        store_payloads(M.push_payloads(M.metric_points(bills)), f"{target}/metrics")
        commits = (annotated.groupBy("batch_id", "topic", "partition")
                   .agg(F.max("offset").alias("processed_offset"))
                   .select(F.lit(consumer).alias("consumer"), "topic", "partition",
                           "processed_offset", "batch_id",
                           F.current_timestamp().alias("committed_at")))
        T.write_ledger(commits, f"{target}/ledger")
    finally:
        bills.unpersist()
        annotated.unpersist()


def scheduled_billing_runs(spark: SparkSession, data_dir: str,
                           target: str | None = None) -> DataFrame:
    """Bill the log in one run per UTC arrival day, oldest first, into the same
    stores, and the first day once more, as after a failed night.

    Each run reads its own day only.  Returns what the stores hold for every
    arrival batch: bills, billed and rejected records, and ledger entries.
    """
    target = target or run_dir(spark, "scheduled-billing")
    log = usage_log(spark, data_dir)
    days = sorted(r[0] for r in log.select(F.expr("unix_seconds(timestamp) div 86400"))
                  .distinct().collect())
    for day in [*days, *days[:1]]:
        start, end = (F.timestamp_seconds(F.lit(d * 86_400)) for d in (day, day + 1))
        bill_log(log.where((F.col("timestamp") >= start) & (F.col("timestamp") < end)), target)
    return P.store_counts(T.read_bills(spark, f"{target}/bills"),
                          spark.read.parquet(f"{target}/rejects"),
                          T.read_ledger(spark, f"{target}/ledger"))


def write_bill_table(spark: SparkSession, data_dir: str,
                     target: str | None = None) -> DataFrame:
    """Write every batch's bills, then all again and the first day's a third
    time; the table ends with each bill once."""
    target = target or run_dir(spark, "bill-table")
    bills = _bills(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        T.write_bills(bills, target)
        T.write_bills(bills, target)
        first_day = bills.agg(F.min(utc_day("insert_time"))).first()[0]
        T.write_bills(bills.filter(utc_day("insert_time") == F.lit(first_day)),
                      target)
    finally:
        bills.unpersist()
    return T.read_bills(spark, target)


def metric_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """One monitoring point per bill."""
    return M.metric_points(_bills(spark, data_dir))


def metric_push_payloads(spark: SparkSession, data_dir: str,
                         target: str | None = None) -> DataFrame:
    """Each batch's points as JSON array payloads, delivered to a folder."""
    target = target or run_dir(spark, "metric-push")
    payloads = M.push_payloads(M.metric_points(_bills(spark, data_dir)))
    store_payloads(payloads, target)
    return spark.read.parquet(target).select(
        F.col("batch_id").cast("bigint"), "payload")


def metric_delivery_job(spark: SparkSession, data_dir: str,
                        transport: Callable[[], Transport],
                        target: str | None = None) -> DataFrame:
    """Deliver all metric points, stamped in seconds, and return the distinct
    points of the payloads that were accepted.

    ``transport`` makes a task's connection.
    """
    target = target or run_dir(spark, "metric-delivery")
    points = M.in_seconds(M.metric_points(_bills(spark, data_dir)))
    sent = deliver_payloads(M.push_payloads(points, batch_length=300), transport)
    store_payloads(sent, target)
    return M.payload_points(spark.read.parquet(target))


def metric_outbox_job(spark: SparkSession, data_dir: str, transport: Callable[[], Transport],
                      target: str | None = None, most_waves: int | None = None) -> DataFrame:
    """Deliver the metric points, stamped in seconds, that ``target`` has no receipt for.

    Returns all points accepted so far and the number of payloads that held each.  Run again
    with the same ``target`` to go on after a stop.
    """
    target = target or run_dir(spark, "metric-outbox")
    deliver_once(M.in_seconds(M.metric_points(_bills(spark, data_dir))), target, transport,
                 most_waves=most_waves, batch_length=300)
    return M.point_deliveries(spark.read.schema("batch_id bigint, payload string").parquet(target))


def app_batch_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billed usage per batch, app and profile."""
    return P.bill_totals(_bills(spark, data_dir), "batch_id", "app_id", "profile")


def daily_app_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billed usage per UTC day, app and profile, for invoicing."""
    return P.daily_usage(_bills(spark, data_dir))


def invoice_day_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usage billed on another day than it happened, to correct invoices sent."""
    return P.day_corrections(_parsed(spark, data_dir, ["ts_missing"]))


def top_keys_per_app(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten usage keys of each app with the most video."""
    return P.top_keys(U.usage_rollup(_parsed(spark, data_dir)), k)


def approx_distinct_users_per_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billed records and estimated distinct users per hour and app."""
    return P.hourly_audience(_parsed(spark, data_dir, ["timestamp"]))


def bill_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-batch bills against the whole-log rollup, per usage key."""
    return P.bill_consistency(_parsed(spark, data_dir))


def late_usage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lateness bands of billed records per arrival batch."""
    return P.lateness(_parsed(spark, data_dir, REPORT_EXTRAS))


def sentinel_time_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usage keys whose billed records lacked an event time."""
    return P.sentinel_keys(_parsed(spark, data_dir, ["ts_missing"]))


def ambiguous_usage_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billed usage whose key splits back into another app or profile."""
    return P.ambiguous_keys(_parsed(spark, data_dir))


def event_time_usage_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bills on 300-second windows of event time, for repeatable backfills."""
    return P.event_time_windows(_parsed(spark, data_dir, REPORT_EXTRAS))


def room_record_counts(spark: SparkSession, data_dir: str,
                       target: str | None = None) -> DataFrame:
    """Billed records per batch and room, appended to a key-count table."""
    target = target or run_dir(spark, "room-counts")
    T.append_pairs(P.room_counts(_parsed(spark, data_dir)), target)
    return spark.read.parquet(target).select("batch_id", "room_id", "count")


def rejected_record_samples(spark: SparkSession, data_dir: str,
                            per_reason: int = 5) -> DataFrame:
    """A few rejected records, as text, per arrival batch and reason, for
    triaging producers that send bad usage."""
    return U.rejected_samples(U.annotate_usage(usage_log(spark, data_dir)), per_reason)
