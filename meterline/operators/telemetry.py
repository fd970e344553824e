"""Batch telemetry of streaming receivers: backlog, rate advice, reports.

A receiver's listener reports each completed batch with its planned time,
scheduling delay and processing delay.  From these the library kept a queue
depth (submitted minus completed batches) and advised the next intake size
with a proportional-integral-derivative rule.  Here both are computed as
reports over the telemetry of many receivers.  Walks over a receiver's
history are cut into blocks (see ``sequences``), so a receiver with a very
long history is not gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.operators.sequences import (
    blocked,
    offset_rank,
    previous_record,
    running_sum,
)

TIME_BLOCK_MS = 86_400_000
"""Block of event time for running queue depths: one day."""
BATCH_BLOCK = 1 << 16
"""Block of batch ids for walks over a receiver's batches."""


def distinct_batches(telemetry: DataFrame) -> DataFrame:
    """Telemetry with rows reported twice counted once, and completion time."""
    return telemetry.distinct().withColumn(
        "completed_ms", F.col("submitted_ms") + F.col("scheduling_delay_ms")
        + F.col("processing_delay_ms"))


def backlog(telemetry: DataFrame, limit: int = 3,
            block_ms: int = TIME_BLOCK_MS) -> DataFrame:
    """Queue depth at each batch's submission and completion.

    Each batch adds +1 at submission and -1 at completion.  Events are
    ordered by time; at equal times completions come first, then lower batch
    ids.  The depth after an event is the running sum, taken within blocks
    of ``block_ms`` of event time plus the sums of earlier blocks, so no
    receiver's whole history lands in one task.  A batch is throttled when
    the depth just after its submission exceeds ``limit``.
    """
    rows = distinct_batches(telemetry)
    events = rows.select(
        "consumer", "batch_id", "completed_ms",
        F.explode(F.array(
            F.struct(F.col("submitted_ms").alias("at"), F.lit(1).alias("order"),
                     F.lit(1).alias("delta")),
            F.struct(F.col("completed_ms").alias("at"), F.lit(0).alias("order"),
                     F.lit(-1).alias("delta")))).alias("_e"))
    flat = events.select("consumer", "batch_id", "completed_ms",
                         F.col("_e.at").alias("_at"), F.col("_e.order").alias("_ord"),
                         F.col("_e.delta").alias("_delta"))
    walked = running_sum(blocked(flat, block_ms, ("consumer",), "_at"), "_delta",
                         "depth", ("consumer",), ("_at", "_ord", "batch_id"))
    per_batch = walked.groupBy("consumer", "batch_id", "completed_ms").agg(
        F.max(F.when(F.col("_delta") == 1, F.col("depth")))
        .cast("bigint").alias("depth_at_submit"),
        F.max(F.when(F.col("_delta") == -1, F.col("depth")))
        .cast("bigint").alias("depth_at_completion"))
    return per_batch.withColumn("throttled",
                                F.col("depth_at_submit") > F.lit(limit))


def rate_advice(telemetry: DataFrame, kp: float = 1.0, ki: float = 0.0,
                kd: float = 0.0, fill_freq_ms: int = 1000, min_poll: int = 50,
                max_poll: int = 500, limit: int = 3) -> DataFrame:
    """Advised records per poll for each batch, and whether it is applied.

    In doubles: fixed = poll_size / fill_freq_ms * 1000; actual = fixed *
    batch_ms / processing_delay_ms (fixed if the delay is not positive);
    err = fixed - actual; hist = scheduling_delay_ms * actual / batch_ms;
    diff = (err - previous err) / (ms between completions), 0 if none passed.
    advised = trunc(fixed - kp*err - ki*hist - kd*diff), bounded to
    [min_poll, max_poll] with max_poll winning.  A receiver's first batch
    gets no advice and its second gets max_poll.  Advice is applied when
    the depth at completion is within ``limit``.
    """
    rows = distinct_batches(telemetry)
    fixed = F.col("poll_size").cast("double") / F.lit(float(fill_freq_ms)) * 1000.0
    batch_ms = F.col("batch_interval_ms").cast("double")
    proc = F.col("processing_delay_ms").cast("double")
    actual = F.when(proc > 0, F.col("_fixed") * batch_ms / proc) \
        .otherwise(F.col("_fixed"))
    local = (rows.withColumn("_fixed", fixed)
             .withColumn("_actual", actual)
             .withColumn("_err", F.col("_fixed") - F.col("_actual"))
             .withColumn("_hist", F.col("scheduling_delay_ms").cast("double")
                         * F.col("_actual") / batch_ms))
    walk = blocked(local, BATCH_BLOCK, ("consumer",), "batch_id")
    ranked = offset_rank(walk, "_n0", ("consumer",), "batch_id")
    calc = (previous_record(ranked, F.struct("_err", "completed_ms"), "_p",
                            ("consumer",), "batch_id")
            .withColumn("_n", F.col("_n0") + 1)
            .withColumn("_prev_err", F.col("_p._err"))
            .withColumn("_prev_done", F.col("_p.completed_ms")))
    elapsed = (F.col("completed_ms") - F.col("_prev_done")).cast("double")
    diff = F.when(elapsed > 0, (F.col("_err") - F.col("_prev_err")) / elapsed) \
        .otherwise(F.lit(0.0))
    raw = F.col("_fixed") - kp * F.col("_err") - ki * F.col("_hist") - kd * diff
    truncated = raw.cast("long")
    bounded = F.least(F.greatest(truncated, F.lit(min_poll)), F.lit(max_poll))
    advised = (F.when(F.col("_n") == 1, F.lit(None))
               .when(F.col("_n") == 2, F.lit(max_poll))
               .otherwise(bounded)).cast("int")
    depth = backlog(telemetry, limit).select("consumer", "batch_id",
                                             "depth_at_completion")
    return (calc.select("consumer", "batch_id", advised.alias("advised"))
            .join(depth, ["consumer", "batch_id"])
            .select("consumer", "batch_id", "advised",
                    (F.col("advised").isNotNull()
                     & (F.col("depth_at_completion") <= limit)).alias("applied")))


def rate_control_report(telemetry: DataFrame, limit: int = 3) -> DataFrame:
    """Per receiver: batches, deepest queue, throttled and overrun batches,
    mean processing time and the last applied and least advised intake."""
    rows = distinct_batches(telemetry)
    per_batch = (rows.join(backlog(telemetry, limit).drop("completed_ms"),
                           ["consumer", "batch_id"])
                 .join(rate_advice(telemetry, limit=limit),
                       ["consumer", "batch_id"]))
    applied_key = F.when(F.col("applied"), F.col("batch_id"))
    return per_batch.groupBy("consumer").agg(
        F.countDistinct("batch_id").alias("batches"),
        F.max("depth_at_submit").alias("max_depth"),
        F.count(F.when(F.col("throttled"), 1)).alias("throttled_batches"),
        F.count(F.when(F.col("processing_delay_ms") > F.col("batch_interval_ms"),
                       1)).alias("overrun_batches"),
        F.avg(F.col("processing_delay_ms").cast("double"))
        .alias("mean_processing_ms"),
        F.max_by(F.when(F.col("applied"), F.col("advised")), applied_key)
        .alias("last_applied_poll"),
        F.min("advised").alias("min_advised"))


def throttle_spans(backlog_rows: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Runs of consecutive throttled batches per receiver.

    Rows go in batch id order; a missing batch id does not break a run, a
    row that is not throttled does.
    """
    submitted = distinct_batches(telemetry).select(
        "consumer", "batch_id", "submitted_ms")
    rows = backlog_rows.join(submitted, ["consumer", "batch_id"])
    all_rank = offset_rank(blocked(rows, BATCH_BLOCK, ("consumer",), "batch_id"),
                           "_all", ("consumer",), "batch_id").drop("_block", "_bk")
    same_rank = offset_rank(
        blocked(all_rank, BATCH_BLOCK, ("consumer", "throttled"), "batch_id"),
        "_same", ("consumer", "throttled"), "batch_id")
    runs = (same_rank.filter(F.col("throttled"))
            .withColumn("_run", F.col("_all") - F.col("_same")))
    return runs.groupBy("consumer", "_run").agg(
        F.min("batch_id").alias("first_batch_id"),
        F.max("batch_id").alias("last_batch_id"),
        F.count(F.lit(1)).alias("batches"),
        F.min_by("submitted_ms", "batch_id").alias("start_ms"),
        F.max_by("completed_ms", "batch_id").alias("end_ms")).drop("_run")


def batch_gaps(telemetry: DataFrame) -> DataFrame:
    """Runs of batch ids never reported, and ids reported more than once."""
    counts = telemetry.groupBy("consumer", "batch_id").agg(
        F.count(F.lit(1)).alias("rows"))
    prev = previous_record(blocked(counts, BATCH_BLOCK, ("consumer",), "batch_id"),
                           F.col("batch_id"), "_prev", ("consumer",), "batch_id")
    missing = (prev.filter(F.col("batch_id") - F.col("_prev") > 1)
               .select("consumer", F.lit("missing").alias("kind"),
                       (F.col("_prev") + 1).alias("first_batch_id"),
                       (F.col("batch_id") - 1).alias("last_batch_id"),
                       (F.col("batch_id") - F.col("_prev") - 1).alias("rows")))
    repeated = (counts.filter(F.col("rows") > 1)
                .select("consumer", F.lit("repeated").alias("kind"),
                        F.col("batch_id").alias("first_batch_id"),
                        F.col("batch_id").alias("last_batch_id"), "rows"))
    return missing.unionByName(repeated)


def delay_percentiles(telemetry: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 95th and 99th percentile of both delays.

    The relative rank error is 1 / ``accuracy``; for fewer batches than that
    the values are exact.
    """
    qs = [0.5, 0.95, 0.99]
    rows = telemetry.distinct()
    agg = rows.groupBy("consumer").agg(
        F.count(F.lit(1)).alias("batches"),
        F.percentile_approx("processing_delay_ms", qs, accuracy).alias("_p"),
        F.percentile_approx("scheduling_delay_ms", qs, accuracy).alias("_s"))
    names = ["p50", "p95", "p99"]
    return agg.select(
        "consumer", "batches",
        *[F.col("_p")[i].alias(f"processing_{n}") for i, n in enumerate(names)],
        *[F.col("_s")[i].alias(f"scheduling_{n}") for i, n in enumerate(names)])
