"""Offset bookkeeping: the ledger, resume positions, clamping and lag.

The ledger holds the last processed offset of each consumer partition; the
next offset to read is one more.  Log bounds give the first retained offset
and the end offset (one past the last).  All operators here work on every
consumer and partition at once, as joins and aggregations.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.operators.joins import broadcast_small
from meterline.operators.sequences import blocked, previous_record

KEYS = ("consumer", "topic", "partition")
PART = ("topic", "partition")
LEDGER_BLOCK_US = 86_400_000_000
"""Block of commit time for walks over a ledger: one day, in microseconds."""


def ledger_merge(ledger: DataFrame) -> DataFrame:
    """Current position per consumer partition: the last write wins.

    The commit with the latest ``committed_at`` wins even if its offset is
    lower; ties go to the greater offset, then the greater batch id.
    ``commits`` counts every ledger row of the group.
    """
    order = F.struct("committed_at", "processed_offset", "batch_id")
    return (ledger.groupBy(*KEYS)
            .agg(F.max_by(F.struct("processed_offset", "batch_id",
                                   "committed_at"), order).alias("_w"),
                 F.count(F.lit(1)).alias("commits"))
            .select(*KEYS, "_w.processed_offset", "_w.batch_id",
                    "_w.committed_at", "commits"))


def distinct_bounds(bounds: DataFrame) -> DataFrame:
    """One bounds row per partition (repeated snapshots are copies)."""
    return bounds.dropDuplicates(list(PART)).select(
        *PART, "earliest_offset", "end_offset")


def consumer_partitions(ledger: DataFrame, bounds: DataFrame) -> DataFrame:
    """Every consumer of the ledger paired with every partition of the bounds.

    Both inputs are dimensions (consumer names, log partitions), so the
    product is the size of the answer, not of the data.
    """
    consumers = ledger.select("consumer").distinct()
    return consumers.crossJoin(distinct_bounds(bounds))


def resume_positions(ledger: DataFrame, bounds: DataFrame,
                     from_start: bool = False) -> DataFrame:
    """Where each consumer resumes each partition of the bounds.

    ``next_offset`` is the stored offset + 1; with nothing stored, the
    earliest offset if ``from_start`` else the end offset (null if that
    bound is unknown).  Ledger rows of partitions without bounds are ignored.
    Carries the bounds along for the clamp and lag that follow.
    """
    merged = ledger_merge(ledger).select(*KEYS, "processed_offset")
    pairs = consumer_partitions(ledger, bounds)
    joined = pairs.join(merged, list(KEYS), "left")
    start = F.col("earliest_offset") if from_start else F.col("end_offset")
    return joined.select(
        *KEYS, "processed_offset",
        F.coalesce(F.col("processed_offset") + 1, start).alias("next_offset"),
        "earliest_offset", "end_offset")


def clamp_positions(positions: DataFrame) -> DataFrame:
    """Move positions past the end back to it and positions behind
    retention up to the first retained offset, saying why.

    ``replay_guard`` (the clamped offset - 1) is the processed offset to
    record after a clamp, so that new records are not skipped.
    """
    nxt, lo, hi = F.col("next_offset"), F.col("earliest_offset"), F.col("end_offset")
    past = hi.isNotNull() & (nxt > hi)
    behind = lo.isNotNull() & (nxt < lo)
    clamped = F.when(past, hi).when(behind, lo).otherwise(nxt)
    reason = (F.when(past, "past_end").when(behind, "behind_retention")
              .when(lo.isNull() & hi.isNull(), "unknown_bounds")
              .otherwise("ok"))
    return positions.select(
        *KEYS, "next_offset", clamped.alias("clamped_offset"),
        reason.alias("reason"), (clamped - 1).alias("replay_guard"))


def starting_offsets(clamped: DataFrame) -> DataFrame:
    """Per consumer, the ``startingOffsets`` text with which a new Kafka stream
    takes over: one JSON object of topics, partitions and offsets, -1 for the
    log end where no position is known."""
    at = F.coalesce("clamped_offset", F.lit(-1)).cast("bigint")
    members = F.transform(F.array_sort(F.collect_list(F.struct("partition", at.alias("at")))),
                          lambda m: F.struct(m["partition"].cast("string"), m["at"]))
    topics = clamped.groupBy("consumer", "topic").agg(
        F.map_from_entries(members).alias("members"), F.count(F.lit(1)).alias("n"),
        F.count_if(at == -1).alias("ends"))
    listed = F.transform(F.array_sort(
        F.collect_list(F.struct("topic", F.map_entries("members").alias("m")))),
        lambda t: F.struct(t["topic"], F.map_from_entries(t["m"])))
    return topics.groupBy("consumer").agg(
        F.to_json(F.map_from_entries(listed)).alias("starting_offsets"),
        F.sum("n").alias("partitions"), F.sum("ends").alias("at_end"))


def partition_lag(positions: DataFrame) -> DataFrame:
    """Records left to read: end offset - next offset, before clamping.

    Negative when the stored position is past the end; 0 when either side
    is unknown.
    """
    return positions.select(
        *KEYS, "next_offset", "end_offset",
        F.coalesce(F.col("end_offset") - F.col("next_offset"), F.lit(0))
        .cast("bigint").alias("lag"))


def lag_summary(lags: DataFrame, clamps: DataFrame) -> DataFrame:
    """Per consumer and topic: backlog, the most lagging partition and
    counts of partitions behind, past the end, behind retention or unknown."""
    rows = lags.join(clamps.select(*KEYS, "reason"), list(KEYS))
    pos = F.col("lag") > 0
    return rows.groupBy("consumer", "topic").agg(
        F.count(F.lit(1)).alias("partitions"),
        F.coalesce(F.sum(F.when(pos, F.col("lag"))), F.lit(0)).alias("total_lag"),
        F.max(F.when(pos, F.col("lag"))).alias("max_lag"),
        F.min_by(F.when(pos, F.col("partition")),
                 F.when(pos, F.struct((-F.col("lag")).alias("l"),
                                      F.col("partition")))
                 ).alias("max_lag_partition"),
        F.count(F.when(pos, 1)).alias("behind"),
        F.count(F.when(F.col("reason") == "past_end", 1)).alias("past_end"),
        F.count(F.when(F.col("reason") == "behind_retention", 1))
        .alias("behind_retention"),
        F.count(F.when(F.col("reason") == "unknown_bounds", 1)).alias("unknown"))


def skip_guards(ledger: DataFrame, bounds: DataFrame, consumer: str) -> DataFrame:
    """Highest offset already processed per partition, for one consumer.

    The clamped position minus one where the partition has bounds, else the
    merged ledger offset.  A null guard keeps every record.
    """
    own = ledger.filter(F.col("consumer") == consumer)
    clamps = clamp_positions(resume_positions(own, bounds)).select(
        *PART, F.col("replay_guard").alias("_clamp_guard"))
    stored = ledger_merge(own).select(
        *PART, F.col("processed_offset").alias("_stored"))
    joined = clamps.join(stored, list(PART), "full")
    bounded = distinct_bounds(bounds).select(*PART, F.lit(True).alias("_b"))
    return (joined.join(bounded, list(PART), "left")
            .select(*PART, F.when(F.col("_b"), F.col("_clamp_guard"))
                    .otherwise(F.col("_stored")).alias("guard")))


def skip_processed(log: DataFrame, guards: DataFrame) -> DataFrame:
    """Drop records at or below their partition's guard; keep the rest."""
    joined = log.join(broadcast_small(guards), list(PART), "left")
    return (joined.filter(F.col("guard").isNull()
                          | (F.col("offset") > F.col("guard")))
            .select(*log.columns))


def ingest_starts(ledger: DataFrame, bounds: DataFrame,
                  from_start: bool = False) -> DataFrame:
    """Start offset per consumer partition: the clamped resume position."""
    return clamp_positions(resume_positions(ledger, bounds, from_start)).select(
        *KEYS, F.col("clamped_offset").alias("start_offset"))


def deliver(log: DataFrame, starts: DataFrame, consumer: str,
            handler: Callable[[Column], Column] | None = None) -> DataFrame:
    """Records one consumer receives on resuming: at or after the start of
    their partition (from the first record where no start is known), not
    tombstones, one row per (topic, partition, offset).  ``payload`` is the
    message handler applied to the value (identity by default)."""
    own = starts.filter(F.col("consumer") == consumer).select(
        *PART, "start_offset")
    kept = (log.filter(F.col("value").isNotNull())
            .join(broadcast_small(own), list(PART), "left")
            .filter(F.col("start_offset").isNull()
                    | (F.col("offset") >= F.col("start_offset"))))
    handle = handler or (lambda value: value)
    return (kept.dropDuplicates([*PART, "offset"])
            .select(F.lit(consumer).alias("consumer"), *PART, "offset", "key",
                    handle(F.col("value")).alias("payload"), "timestamp",
                    "headers"))


def delivered_offsets(delivered: DataFrame) -> DataFrame:
    """Ledger entries after a delivery: greatest delivered offset per
    consumer partition."""
    return delivered.groupBy(*KEYS).agg(
        F.max("offset").alias("processed_offset"))


def delivery_totals(log: DataFrame, ledger: DataFrame,
                    bounds: DataFrame) -> DataFrame:
    """Per consumer of the ledger and topic of the bounds: what resuming
    would deliver (records, partitions, first and last arrival)."""
    starts = ingest_starts(ledger, bounds, False)
    consumers = ledger.select("consumer").distinct()
    marks = broadcast_small(starts.groupBy(*PART).agg(
        F.collect_set("start_offset").alias("marks")))
    records = (log.filter(F.col("value").isNotNull())
               .select(*PART, "offset", "timestamp")
               .dropDuplicates([*PART, "offset"]))
    # Records between two neighbouring start offsets reach the same consumers.
    reached = F.array_max(F.filter("marks", lambda m: m <= F.col("offset")))
    steps = records.join(marks, list(PART), "left").groupBy(
        *PART, reached.alias("reached")).agg(
        F.count(F.lit(1)).alias("n"), F.min("timestamp").alias("first"),
        F.max("timestamp").alias("last"))
    got = (consumers.crossJoin(steps).join(starts, list(KEYS), "left")
           .filter(F.col("start_offset").isNull()
                   | (F.col("reached") >= F.col("start_offset"))))
    totals = got.groupBy("consumer", "topic", "partition").agg(
        F.sum("n").alias("n"), F.min("first").alias("first"), F.max("last").alias("last"))
    per_topic = totals.groupBy("consumer", "topic").agg(
        F.sum("n").alias("records"), F.count(F.lit(1)).alias("partitions"),
        F.min("first").alias("first_arrival"), F.max("last").alias("last_arrival"))
    topics = consumers.crossJoin(distinct_bounds(bounds).select("topic").distinct())
    return (topics.join(per_topic, ["consumer", "topic"], "left")
            .select("consumer", "topic",
                    F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
                    F.coalesce("partitions", F.lit(0)).cast("bigint")
                    .alias("partitions"),
                    "first_arrival", "last_arrival"))


def _commit_walk(ledger: DataFrame, *order: str) -> DataFrame:
    """Distinct commits in ``order`` per consumer partition, blocked by day
    of commit time so that a long ledger history spreads over tasks."""
    rows = (ledger.distinct()
            .withColumn("_t", F.unix_micros("committed_at"))
            .withColumn("_o", F.struct(*order)))
    return blocked(rows, LEDGER_BLOCK_US, KEYS, "_t")


def ledger_regressions(ledger: DataFrame) -> DataFrame:
    """Commits that moved a consumer partition's offset backwards.

    Commits go in time order, ties by lower offset first.
    """
    walk = _commit_walk(ledger, "committed_at", "processed_offset", "batch_id")
    rows = previous_record(walk, F.col("processed_offset"), "previous_offset",
                           KEYS, "_o")
    return (rows.filter(F.col("processed_offset") < F.col("previous_offset"))
            .select(*KEYS, "committed_at", "processed_offset", "previous_offset",
                    (F.col("previous_offset") - F.col("processed_offset"))
                    .alias("drop")))


def consumer_restarts(ledger: DataFrame) -> DataFrame:
    """Commits whose batch id is lower than the commit just before.

    Commits go in time order, ties by lower batch id first.
    """
    walk = _commit_walk(ledger, "committed_at", "batch_id", "processed_offset")
    rows = previous_record(walk, F.struct("batch_id", "processed_offset"), "_p",
                           KEYS, "_o")
    return (rows.filter(F.col("batch_id") < F.col("_p.batch_id"))
            .select(*KEYS, "committed_at", "batch_id",
                    F.col("_p.batch_id").alias("previous_batch_id"),
                    "processed_offset",
                    F.col("_p.processed_offset").alias("previous_offset")))


def upsert_ledger(ledger: DataFrame, commits: DataFrame) -> DataFrame:
    """Add new commits to a ledger and merge: last write wins."""
    cols = ["consumer", "topic", "partition", "processed_offset", "batch_id",
            "committed_at"]
    return ledger_merge(ledger.select(*cols).unionByName(commits.select(*cols)))
