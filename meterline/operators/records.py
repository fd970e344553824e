"""Record-level views of the landed log: copies, gaps, headers and dumps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.functions import batch_id_of, decode_text, is_valid_text
from meterline.operators.sequences import (
    BLOCK_SIZE,
    chain_start,
    distinct_records,
    offset_rank,
    previous_record,
)

PART = ("topic", "partition")


def drop_tombstones(df: DataFrame) -> DataFrame:
    """Drop records with a null value; empty values and null keys stay."""
    return df.filter(F.col("value").isNotNull())


def duplicate_deliveries(log: DataFrame) -> DataFrame:
    """(topic, partition, offset) landed more than once, with the copy count."""
    return (log.groupBy(*PART, "offset").agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1))


def producer_retries(log: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Records that repeat the record at the next lower offset present.

    A retry has a non-null value and key, value and headers equal to its
    predecessor's (nulls equal).  Records are compared by a SHA-256 digest
    of their key, value and headers, so the walk shuffles 32 bytes per
    record instead of its payload.  ``original_offset`` is the first record
    of the unbroken chain of equal records.
    """
    content = F.to_json(F.struct("key", "value", "headers"))
    digests = log.select(*PART, "offset", F.col("value").isNotNull().alias("_has"),
                         F.unhex(F.sha2(content, 256)).alias("_sig"))
    recs = distinct_records(digests, block_size)
    with_prev = previous_record(recs, F.col("_sig"), "_prev")
    flagged = with_prev.withColumn(
        "_retry", F.col("_has") & F.col("_prev").isNotNull()
        & (F.col("_sig") == F.col("_prev")))
    chained = chain_start(flagged, ~F.col("_retry"), "original_offset")
    return chained.filter("_retry").select(*PART, "offset", "original_offset")


def offset_gaps(log: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Runs of offsets missing between a partition's first and last record."""
    recs = distinct_records(log.select(*PART, "offset"), block_size)
    with_prev = previous_record(recs, F.col("offset"), "_prev")
    return (with_prev.filter(F.col("offset") - F.col("_prev") > 1)
            .select(*PART, (F.col("_prev") + 1).alias("from_offset"),
                    F.col("offset").alias("until_offset"))
            .withColumn("missing", F.col("until_offset") - F.col("from_offset")))


def undecodable(log: DataFrame) -> DataFrame:
    """Records whose non-null key or value is not well-formed UTF-8."""
    flagged = log.select(
        *PART, "offset",
        F.coalesce(~is_valid_text("key"), F.lit(False)).alias("bad_key"),
        F.coalesce(~is_valid_text("value"), F.lit(False)).alias("bad_value"))
    return (flagged.filter(F.col("bad_key") | F.col("bad_value"))
            .dropDuplicates([*PART, "offset"]))


def key_skew(log: DataFrame) -> DataFrame:
    """Per partition: records, null keys and the busiest key with its share.

    Ties between keys go to the key whose bytes sort first.  Counting runs
    as two partial aggregations, so a hot key is never gathered in one task.
    """
    recs = log.select(*PART, "offset", "key").dropDuplicates([*PART, "offset"])
    per_key = recs.groupBy(*PART, "key").agg(F.count(F.lit(1)).alias("n"))
    ranked = F.when(F.col("key").isNotNull(),
                    F.struct((-F.col("n")).alias("neg"), F.col("key")))
    top = per_key.groupBy(*PART).agg(
        F.sum("n").alias("records"),
        F.coalesce(F.sum(F.when(F.col("key").isNull(), F.col("n"))),
                   F.lit(0)).alias("null_keys"),
        F.min_by(F.struct("key", "n"), ranked).alias("_top"))
    return top.select(
        *PART, "records", "null_keys",
        decode_text(F.col("_top.key")).alias("top_key"),
        F.col("_top.n").alias("top_key_records"),
        (F.col("_top.n") / F.col("records")).alias("top_key_share"))


def batch_record_counts(log: DataFrame) -> DataFrame:
    """Records with a value per arrival batch; repeats counted."""
    return (drop_tombstones(log)
            .groupBy(batch_id_of("timestamp").alias("batch_id"))
            .agg(F.count(F.lit(1)).alias("records")))


def first_per_partition(log: DataFrame) -> DataFrame:
    """The record with the least offset of each partition in each batch."""
    first = F.min_by(F.struct("offset", "key", "value", "timestamp"), "offset")
    return (log.groupBy(batch_id_of("timestamp").alias("batch_id"), *PART)
            .agg(first.alias("_r"))
            .select("batch_id", *PART, "_r.offset", "_r.key", "_r.value",
                    "_r.timestamp"))


def header_rows(log: DataFrame) -> DataFrame:
    """One row per header with non-null key and value, as text.

    ``position`` counts every element of the array, skipped ones included.
    """
    exploded = log.select(*PART, "offset",
                          F.posexplode("headers").alias("position", "_h"))
    return (exploded
            .filter(F.col("_h.key").isNotNull() & F.col("_h.value").isNotNull())
            .select(*PART, "offset", F.col("position").cast("int"),
                    F.col("_h.key").alias("header_key"),
                    decode_text(F.col("_h.value")).alias("header_value")))


def record_lines(log: DataFrame) -> DataFrame:
    """Each received record as labelled lines: key, value, then headers."""
    received = drop_tombstones(log)

    def line(kind, text):
        return F.struct(F.lit(kind).alias("kind"), text.alias("text"))

    key_line = F.when(F.col("key").isNotNull(),
                      F.array(line("key", decode_text("key")))) \
        .otherwise(F.array().cast("array<struct<kind:string,text:string>>"))
    usable = F.filter(F.coalesce(F.col("headers"), F.array()),
                      lambda h: h["key"].isNotNull() & h["value"].isNotNull())
    header_lines = F.transform(usable, lambda h: line(
        "header", F.concat(h["key"], F.lit("="), decode_text(h["value"]))))
    lines = F.concat(key_line, F.array(line("value", decode_text("value"))),
                     header_lines)
    return received.select(*PART, "offset",
                           F.posexplode(lines).alias("line_no", "_l")) \
        .select(*PART, "offset", F.col("line_no").cast("int"),
                "_l.kind", "_l.text")


def trigger_plan(log: DataFrame, cap: int = 500,
                 block_size: int = BLOCK_SIZE) -> DataFrame:
    """Trigger of a capped read that takes each distinct record.

    Records of a partition are ranked by offset from 0; trigger t takes
    ranks t*cap to (t+1)*cap - 1, so deferred records are never lost.
    """
    recs = distinct_records(log.select(*PART, "offset"), block_size)
    ranked = offset_rank(recs, "_rank")
    return ranked.select(*PART, "offset",
                         F.floor(F.col("_rank") / cap).cast("bigint")
                         .alias("trigger"))


def per_batch_partition(log: DataFrame) -> DataFrame:
    """Distinct records per arrival batch and partition, with the least and
    greatest offset; the building block of ranges and intake reports."""
    distinct = (log.select(batch_id_of("timestamp").alias("batch_id"), *PART,
                           "offset")
                .distinct())
    return distinct.groupBy("batch_id", *PART).agg(
        F.min("offset").alias("from_offset"),
        F.max("offset").alias("max_offset"),
        F.count(F.lit(1)).alias("records"))


def batch_offset_ranges(log: DataFrame) -> DataFrame:
    """The offsets each arrival batch covers per partition, before filters."""
    return per_batch_partition(log).select(
        "batch_id", *PART, "from_offset",
        (F.col("max_offset") + 1).alias("until_offset"), "records")


def batch_max_offsets(log: DataFrame, consumer: str = "meter") -> DataFrame:
    """Ledger entries a consumer commits per batch: the greatest offset."""
    return (log.groupBy(batch_id_of("timestamp").alias("batch_id"), *PART)
            .agg(F.max("offset").alias("processed_offset"))
            .select(F.lit(consumer).alias("consumer"), *PART,
                    "processed_offset", "batch_id"))


def intake_ceiling(log: DataFrame, cap_per_s: int = 500,
                   throttled_per_s: int = 50, batch_s: int = 300) -> DataFrame:
    """Records per batch and partition against the per-partition ceiling."""
    counts = per_batch_partition(log)
    return counts.select(
        "batch_id", *PART, "records",
        F.lit(cap_per_s * batch_s).cast("bigint").alias("ceiling"),
        (F.col("records") > cap_per_s * batch_s).alias("over_ceiling"),
        (F.col("records") > throttled_per_s * batch_s).alias("over_throttled"))
