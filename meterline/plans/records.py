"""Record-level jobs and reports over the landed log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.operators import handlers as H
from meterline.operators import records as R
from meterline.plans.common import usage_log
from meterline.session import run_dir
from meterline.sinks import tables as T
from meterline.sources import log as S
from meterline.sources.log_store import BLOCK_SIZE, write_log_store

TOPICS = ("media.usage", "media.usage.edge")


def duplicate_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offsets that landed more than once."""
    return R.duplicate_deliveries(usage_log(spark, data_dir))


def producer_retry_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records repeating their predecessor in the partition."""
    return R.producer_retries(usage_log(spark, data_dir))


def offset_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offset ranges missing between a partition's first and last record."""
    return R.offset_gaps(usage_log(spark, data_dir))


def undecodable_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose key or value is not valid UTF-8."""
    return R.undecodable(usage_log(spark, data_dir))


def key_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per partition, the share of records its busiest key carries."""
    return R.key_skew(usage_log(spark, data_dir))


def batch_offset_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offset range of each arrival batch per partition."""
    return R.batch_offset_ranges(usage_log(spark, data_dir))


def batch_max_offsets(spark: SparkSession, data_dir: str,
                      consumer: str = "meter") -> DataFrame:
    """Greatest offset per batch and partition, as ledger entries."""
    return R.batch_max_offsets(usage_log(spark, data_dir), consumer)


def first_record_per_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """First record of each partition in each arrival batch."""
    return R.first_per_partition(usage_log(spark, data_dir))


def first_record_store_job(spark: SparkSession, data_dir: str,
                           target: str | None = None,
                           consumer: str = "meter") -> DataFrame:
    """Store each batch's first record value per partition as a (text, 345)
    pair, then commit the batch's offsets."""
    target = target or run_dir(spark, "first-records")
    log = usage_log(spark, data_dir)
    firsts = R.first_per_partition(log)
    pairs = firsts.select(
        "batch_id", "topic", "partition",
        S.decode_text("value").alias("name"), F.lit(345).alias("number"))
    T.append_pairs(pairs, f"{target}/pairs")
    commits = R.batch_max_offsets(log, consumer).withColumn(
        "committed_at", F.current_timestamp())
    T.write_ledger(commits, f"{target}/ledger")
    return spark.read.parquet(f"{target}/pairs").select(
        "batch_id", "topic", "partition", "name", "number")


def batch_record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records received in each arrival batch."""
    return R.batch_record_counts(usage_log(spark, data_dir))


def list_record_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable record header as text."""
    return R.header_rows(usage_log(spark, data_dir))


def record_line_dump(spark: SparkSession, data_dir: str,
                     target: str | None = None) -> DataFrame:
    """Each received record as labelled lines, written as text.

    The lines are computed once into a table; the text output (one
    tab-separated line per row) is written from that table, which is
    returned.
    """
    target = target or run_dir(spark, "record-lines")
    T.replace_table(R.record_lines(usage_log(spark, data_dir)), f"{target}/lines")
    lines = spark.read.parquet(f"{target}/lines")
    (lines.select(F.concat_ws("\t", "topic", "partition", "offset", "line_no",
                              "kind", F.coalesce("text", F.lit(""))))
     .write.mode("overwrite").text(f"{target}/text"))
    return lines


def read_text_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log with key and value decoded as text."""
    return S.text_records(usage_log(spark, data_dir))


def read_envelope_records(spark: SparkSession, data_dir: str,
                          topic: str = "media.usage",
                          consumer: str = "meter") -> DataFrame:
    """One topic's records as bytes with a consumer id."""
    return S.read_envelopes(usage_log(spark, data_dir), topic, consumer)


def union_topics(spark: SparkSession, data_dir: str,
                 topics: tuple[str, ...] = TOPICS,
                 consumer: str = "meter") -> DataFrame:
    """Several topics read as one record stream."""
    return S.read_topics(usage_log(spark, data_dir), topics, consumer)


def intake_trigger_plan(spark: SparkSession, data_dir: str,
                        cap: int = 500) -> DataFrame:
    """The trigger of a per-partition capped read that takes each record."""
    return R.trigger_plan(usage_log(spark, data_dir), cap)


def intake_ceiling_report(spark: SparkSession, data_dir: str,
                          cap_per_s: int = 500,
                          throttled_per_s: int = 50) -> DataFrame:
    """Records per batch and partition against the intake ceiling."""
    return R.intake_ceiling(usage_log(spark, data_dir), cap_per_s,
                            throttled_per_s)


def _received(spark: SparkSession, data_dir: str, consumer: str) -> DataFrame:
    log = usage_log(spark, data_dir)
    return R.drop_tombstones(S.read_topics(log, TOPICS, consumer))


def apply_message_handler(spark: SparkSession, data_dir: str,
                          consumer: str = "meter") -> DataFrame:
    """Decode each received payload as text, keeping the metadata."""
    return H.apply_column_handler(_received(spark, data_dir, consumer),
                                  H.text_handler)


def signed_archive_job(spark: SparkSession, data_dir: str, consumer: str = "archiver",
                       secret: str = "archive-secret", target: str | None = None) -> DataFrame:
    """Archive every received record with all its metadata and a signature of
    its bytes, so that altered billing evidence shows.

    Tombstones are no records, and landed copies count once.
    """
    target = target or run_dir(spark, "signed-archive")
    received = (R.drop_tombstones(usage_log(spark, data_dir))
                .dropDuplicates(["topic", "partition", "offset"])
                .withColumn("consumer", F.lit(consumer)))
    setup, sign = H.signing_handler(secret.encode())
    signed = H.apply_python_handler(received, sign, init=setup, keep=(*received.columns,))
    T.replace_table(signed.select(*received.columns, F.col("payload").alias("signature")), target)
    return spark.read.parquet(target)


def handler_error_split(spark: SparkSession, data_dir: str,
                        consumer: str = "meter") -> DataFrame:
    """Read each payload's appId with a handler that may fail per record."""
    return H.apply_python_handler(_received(spark, data_dir, consumer),
                                  H.json_member_handler("appId"))


def indexed_log_store(spark: SparkSession, data_dir: str, target: str | None = None,
                      block_size: int = BLOCK_SIZE) -> DataFrame:
    """Store the log in blocks of offsets without landed copies; returns the index."""
    return write_log_store(usage_log(spark, data_dir), target or run_dir(spark, "log-store"),
                           block_size)
