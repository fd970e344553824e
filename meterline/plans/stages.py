"""Single stages of the billing pipeline, run over the whole log.

Each stage of the billing job can be inspected on its own: which records
carry the marker, which parse as one JSON object, which are billable pull
usage, how counters and event times read, and the per-batch rollup before
it is stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions import batch_id_of, decode_text, parse_counter, parse_event_millis
from meterline.operators import records as R
from meterline.operators import usage as U
from meterline.plans.common import usage_log

_MEMBERS = "video variant, audio variant, ts string, _corrupt_record string"
_NOT_JSON = ("empty", "no_marker", "malformed")


def _classified(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.annotate_usage(usage_log(spark, data_dir))


def filter_marker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose decoded value contains the marker ``mstag``; the
    substring test reaches the scan before any parsing."""
    log = usage_log(spark, data_dir)
    text = decode_text("value")
    return log.filter(text.contains(U.MARKER)).select(
        "topic", "partition", "offset", batch_id_of("timestamp").alias("batch_id"),
        text.alias("text"))


def filter_valid_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records with the marker whose value is exactly one JSON object."""
    classified = _classified(spark, data_dir)
    return classified.filter(~F.col("outcome").isin(*_NOT_JSON)).select(
        "topic", "partition", "offset", "batch_id",
        decode_text("value").alias("text"))


def filter_billable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records tagged ``STAT`` / ``PULL`` exactly, whatever their counters."""
    classified = _classified(spark, data_dir)
    return classified.filter(F.col("outcome").isin("billed", "bad_counter", "bad_ts")) \
        .select("topic", "partition", "offset", "batch_id", "outcome")


def filter_tombstones(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log without tombstones (null values); empty values stay."""
    return R.drop_tombstones(usage_log(spark, data_dir))


def _objects(spark: SparkSession, data_dir: str) -> DataFrame:
    log = usage_log(spark, data_dir)
    text = F.col("text")
    marked = log.select("topic", "partition", "offset", decode_text("value").alias("text")) \
        .filter(text.contains(U.MARKER))
    # Behind a barrier, so that the filter does not parse each record a second time.
    parsed = U.barrier(
        marked.select("*", F.from_json(text, _MEMBERS, U.JSON_OPTIONS).alias("_j"),
                      U.single_object_end(text).alias("_whole")),
        ["topic", "partition", "offset"], ["_j", "_whole"])
    return parsed.filter(F.col("whole") & F.col("j").isNotNull()
                         & F.col("j._corrupt_record").isNull())


def fn_json_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each present counter of each JSON usage record reads: its JSON
    text, whether it is a valid 32-bit counter, and its value."""
    objs = _objects(spark, data_dir)
    rows = objs.select("topic", "partition", "offset", F.explode(F.array(
        F.struct(F.lit("video").alias("field"), F.col("j.video").alias("v")),
        F.struct(F.lit("audio").alias("field"), F.col("j.audio").alias("v")))
    ).alias("c")).filter(F.col("c.v").isNotNull())
    read = U.barrier(
        rows.select("topic", "partition", "offset", "c.field", F.to_json(F.col("c.v")).alias("json"),
                    parse_counter(F.col("c.v")).alias("_r")),
        ["topic", "partition", "offset", "field", "json"], ["_r"])
    return read.select("topic", "partition", "offset", "field", "json",
                       F.col("r.valid").alias("valid"), F.col("r.value").alias("value"))


def fn_event_millis(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the ``ts`` of each JSON usage record reads: the text, whether it
    is a valid time, and epoch milliseconds (111 when it is absent)."""
    objs = _objects(spark, data_dir)
    read = objs.select("topic", "partition", "offset", F.col("j.ts").alias("ts"),
                       parse_event_millis(F.col("j.ts")).alias("r"))
    return read.select("topic", "partition", "offset", "ts",
                       F.col("r.valid").alias("valid"),
                       F.col("r.millis").alias("event_ms"))


def agg_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-batch rollup of billed usage, shaped as bills, before it is
    stored."""
    return U.batch_bills(U.parse_usage_records(usage_log(spark, data_dir)))
