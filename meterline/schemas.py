"""Schemas of the tables the engine reads and writes."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

HEADERS = ArrayType(StructType([
    StructField("key", StringType()),
    StructField("value", BinaryType()),
]))

LOG_SCHEMA = StructType([
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
    StructField("timestamp", TimestampType()),
    StructField("headers", HEADERS),
])
"""The landed message log, one row per record copy."""

ENVELOPE_SCHEMA = StructType([
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
    StructField("headers", HEADERS),
    StructField("consumer", StringType()),
])
"""A received record with the consumer that read it."""

BILL_SCHEMA = StructType([
    StructField("batch_id", LongType()),
    StructField("app_id", StringType()),
    StructField("room_id", StringType()),
    StructField("profile", StringType()),
    StructField("count", LongType()),
    StructField("end_time", LongType()),
    StructField("start_time", LongType()),
    StructField("video_count", LongType()),
    StructField("audio_count", LongType()),
    StructField("insert_time", TimestampType()),
])
"""A stored bill: one per arrival batch and usage key."""

LEDGER_SCHEMA = StructType([
    StructField("consumer", StringType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("processed_offset", LongType()),
    StructField("batch_id", LongType()),
    StructField("committed_at", TimestampType()),
])
"""A commit of the last processed offset of a consumer partition."""

METRIC_SCHEMA = StructType([
    StructField("endpoint", StringType()),
    StructField("metric", StringType()),
    StructField("timestamp", LongType()),
    StructField("step", IntegerType()),
    StructField("value", LongType()),
    StructField("counterType", StringType()),
    StructField("tags", StringType()),
])
"""A monitoring metric point."""
