"""Offset bookkeeping jobs: ledger, resume positions, lag and ingestion."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.operators import offsets as O
from meterline.operators import records as R
from meterline.plans.common import table, usage_log
from meterline.session import run_dir
from meterline.sinks import tables as T


def _ledger(spark, data_dir):
    return table(spark, data_dir, "offset_ledger")


def _bounds(spark, data_dir):
    return table(spark, data_dir, "log_bounds")


def ledger_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current processed offset per consumer partition, last write wins."""
    return O.ledger_merge(_ledger(spark, data_dir))


def resume_positions(spark: SparkSession, data_dir: str,
                     from_start: bool = False) -> DataFrame:
    """Next offset each consumer reads in each partition."""
    return O.resume_positions(_ledger(spark, data_dir), _bounds(spark, data_dir),
                              from_start).select(
        "consumer", "topic", "partition", "processed_offset", "next_offset")


def clamp_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume positions moved into the log bounds, with the reason."""
    positions = O.resume_positions(_ledger(spark, data_dir),
                                   _bounds(spark, data_dir))
    return O.clamp_positions(positions)


def new_query_start_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The starting offsets with which a new streaming query takes over from
    each consumer."""
    return O.starting_offsets(clamp_positions(spark, data_dir))


def partition_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records each consumer still has to read per partition."""
    positions = O.resume_positions(_ledger(spark, data_dir),
                                   _bounds(spark, data_dir))
    return O.partition_lag(positions)


def consumer_lag_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backlog per consumer and topic."""
    positions = O.resume_positions(_ledger(spark, data_dir),
                                   _bounds(spark, data_dir))
    return O.lag_summary(O.partition_lag(positions), O.clamp_positions(positions))


def skip_processed_records(spark: SparkSession, data_dir: str,
                           consumer: str = "meter") -> DataFrame:
    """The log without the records a consumer already processed."""
    guards = O.skip_guards(_ledger(spark, data_dir), _bounds(spark, data_dir),
                           consumer)
    return O.skip_processed(usage_log(spark, data_dir), guards)


def receiver_ingest_job(spark: SparkSession, data_dir: str,
                        consumer: str = "meter", from_start: bool = False,
                        target: str | None = None) -> DataFrame:
    """Resume a consumer from its ledger and deliver what it has not read.

    Starts are the clamped resume positions from the stored ledger plus the
    commits this job made in ``target`` before, so a job stopped after a run
    resumes where it committed.  Tombstones are dropped and the identity
    handler leaves payloads unchanged.  After the records are written, the
    greatest delivered offset of each partition is committed to the job's
    ledger.  Returns the records delivered by this run.
    """
    target = target or run_dir(spark, "ingest")
    own = f"{target}/ledger"
    ledger = _ledger(spark, data_dir)
    if T.table_exists(spark, own):
        ledger = ledger.unionByName(T.read_ledger(spark, own))
    starts = O.ingest_starts(ledger, _bounds(spark, data_dir), from_start)
    delivered = O.deliver(usage_log(spark, data_dir), starts, consumer)
    run = T.next_run_id(spark, own)
    T.replace_table(delivered, f"{target}/records/run={run}")
    out = spark.read.parquet(f"{target}/records/run={run}")
    commits = (O.delivered_offsets(out)
               .withColumn("batch_id", F.lit(run).cast("bigint"))
               .withColumn("committed_at", F.current_timestamp()))
    T.write_ledger(commits, own)
    return out


def per_consumer_delivery_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each consumer would receive on resuming, per topic."""
    return O.delivery_totals(usage_log(spark, data_dir), _ledger(spark, data_dir),
                             _bounds(spark, data_dir))


def ledger_update_after_run(spark: SparkSession, data_dir: str,
                            consumer: str = "meter",
                            run_time: dt.datetime | None = None,
                            target: str | None = None) -> DataFrame:
    """Upsert one billing run's per-batch commits into the stored ledger.

    Each batch commits at ``run_time`` plus its batch id in microseconds, so
    later batches commit later.  The merged ledger is written back.
    """
    run_time = run_time or dt.datetime(2026, 3, 6, tzinfo=dt.timezone.utc)
    target = target or run_dir(spark, "ledger")
    commits = R.batch_max_offsets(usage_log(spark, data_dir), consumer)
    stamped = commits.withColumn(
        "committed_at",
        F.timestamp_micros(F.lit(int(run_time.timestamp() * 1_000_000))
                           + F.col("batch_id")))
    merged = O.upsert_ledger(_ledger(spark, data_dir), stamped)
    T.replace_table(merged, target)
    return spark.read.parquet(target)


def ledger_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commits that moved a processed offset backwards."""
    return O.ledger_regressions(_ledger(spark, data_dir))


def consumer_restarts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commits where a consumer's batch numbering started again."""
    return O.consumer_restarts(_ledger(spark, data_dir))
