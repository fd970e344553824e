"""The landed message log and views of it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions import decode_text
from meterline.schemas import LOG_SCHEMA


def read_usage_log(spark: SparkSession, path: str) -> DataFrame:
    """The landed log: ``topic, partition, offset, key, value, timestamp,
    headers`` with the record envelope schema."""
    return spark.read.schema(LOG_SCHEMA).parquet(path)


def read_envelopes(log: DataFrame, topic: str = "media.usage",
                   consumer: str = "meter") -> DataFrame:
    """Every record of one topic as bytes, with a consumer id attached.

    Rows of other topics are dropped (the topic is compared exactly); keys,
    values and headers are untouched, null and empty kept, repeats kept.
    """
    return log.filter(F.col("topic") == topic).select(
        "key", "value", "topic", "partition", "offset", "timestamp",
        "headers", F.lit(consumer).alias("consumer"))


def union_streams(*dfs: DataFrame) -> DataFrame:
    """UNION ALL of several record streams; one stream passes through."""
    return reduce(DataFrame.unionByName, dfs)


def read_topics(log: DataFrame, topics: tuple[str, ...] = ("media.usage",
                                                           "media.usage.edge"),
                consumer: str = "meter") -> DataFrame:
    """The union of ``read_envelopes`` over several topics."""
    return union_streams(*[read_envelopes(log, t, consumer) for t in topics])


def text_records(log: DataFrame) -> DataFrame:
    """Key and value decoded from UTF-8 (U+FFFD for bad bytes), metadata kept."""
    return log.select("topic", "partition", "offset", "timestamp",
                      decode_text("key").alias("key_text"),
                      decode_text("value").alias("value_text"))
