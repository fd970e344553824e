"""Reports over receiver batch telemetry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterline.operators import telemetry as TL
from meterline.plans.common import table


def _telemetry(spark, data_dir):
    return table(spark, data_dir, "batch_telemetry")


def consumer_backlog(spark: SparkSession, data_dir: str, limit: int = 3) -> DataFrame:
    """Queue depth at each batch's submission and completion."""
    return TL.backlog(_telemetry(spark, data_dir), limit)


def rate_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advised intake per poll for each batch and whether it applies."""
    return TL.rate_advice(_telemetry(spark, data_dir))


def rate_control_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-receiver summary of backlog, throttling and advice."""
    return TL.rate_control_report(_telemetry(spark, data_dir))


def throttle_spans(spark: SparkSession, data_dir: str, limit: int = 3) -> DataFrame:
    """Runs of consecutive throttled batches."""
    telemetry = _telemetry(spark, data_dir)
    return TL.throttle_spans(TL.backlog(telemetry, limit), telemetry)


def telemetry_batch_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batches never reported and batches reported twice."""
    return TL.batch_gaps(_telemetry(spark, data_dir))


def delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate delay percentiles per receiver."""
    return TL.delay_percentiles(_telemetry(spark, data_dir))
