"""Viewing sessions and concurrent users from billed usage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterline.operators import sessions as S
from meterline.operators import usage as U
from meterline.plans.common import usage_log
from meterline.session import run_dir
from meterline.sinks import tables as T


def pull_sessions(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Runs of a user's billed records without a pause of over five minutes.

    The usage per five minutes is stored under ``target`` first, since the
    log is parsed once and its result read twice.
    """
    target = target or run_dir(spark, "session-slots")
    parsed = U.parse_usage_records(usage_log(spark, data_dir), keep=("arrival_ms", "ts_missing"))
    T.replace_table(S.slot_usage(parsed), target)
    return S.sessions(spark.read.parquet(target))


def daily_peak_users(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Per app and UTC day, the most users that pull at the same time."""
    target = target or run_dir(spark, "sessions")
    T.replace_table(pull_sessions(spark, data_dir), target)
    return S.daily_peaks(spark.read.parquet(target))
