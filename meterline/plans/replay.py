"""Replay of operator-requested offset ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.operators import repair as RE
from meterline.operators import replay as RP
from meterline.operators import usage as U
from meterline.plans.common import table, usage_log
from meterline.session import run_dir
from meterline.sinks import tables as T


def replay_request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's status and servable range."""
    return RP.validate_requests(table(spark, data_dir, "replay_requests"),
                                table(spark, data_dir, "log_bounds"))


def replay_offset_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The records of every requested range, once per request."""
    requests = table(spark, data_dir, "replay_requests").select(
        "request_id", "topic", "partition", "from_offset", "until_offset")
    return RP.read_ranges(usage_log(spark, data_dir), requests)


def replay_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bill the served range of each request on its own."""
    requests = table(spark, data_dir, "replay_requests")
    validation = RP.validate_requests(requests, table(spark, data_dir, "log_bounds"))
    served = RP.served_ranges(requests, validation)
    # A record is parsed once, however many requests ask for it.
    parsed = U.parse_usage_records(RP.requested_records(usage_log(spark, data_dir), served))
    totals = U.usage_totals(RP.per_request(parsed, served), "request_id", "usage_key")
    return totals.select(
        "request_id", "usage_key",
        F.substring_index("usage_key", "|", 1).alias("app_id"),
        F.substring_index("usage_key", "|", -1).alias("profile"),
        "count", "end_time", "start_time", "video_count", "audio_count")


def _compared_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = table(spark, data_dir, "replay_requests")
    served = RP.served_ranges(requests, RP.validate_requests(
        requests, table(spark, data_dir, "log_bounds")))
    return RE.compare_bills(U.parse_usage_records(usage_log(spark, data_dir)), served,
                            table(spark, data_dir, "bill_edits"))


def bill_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each replayed bill differs from the stored one, edits by hand included."""
    return RE.bill_drift(_compared_bills(spark, data_dir))


def bill_repair_job(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write the bill table with every bill corrected that the replay contradicts."""
    target = target or run_dir(spark, "repaired-bills")
    repaired = RE.repaired_bills(_compared_bills(spark, data_dir))
    T.overwrite_partitions(repaired, target, "batch_id")
    return spark.read.schema(repaired.schema).parquet(target).select(*repaired.columns)
