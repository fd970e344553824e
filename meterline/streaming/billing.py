"""The billing job on a stream of landed log records.

Each micro-batch is classified and rolled up into partial totals per arrival batch and usage
key, which are added to stored totals exactly once (see ``meterline.streaming.merged``).  An
arrival batch is billed once the greatest arrival time seen passes its end plus an allowance,
or when the input is exhausted; its bills are made from its totals and replace any earlier
write of the batch.  The ledger gets each billed batch's greatest offsets per partition after
its bills are stored.  Progress lives in the query checkpoint, so a stopped job resumes where
it was and redoes the interrupted micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from meterline.functions import batch_id_of, epoch_millis
from meterline.operators import metrics as M
from meterline.operators import usage as U
from meterline.schemas import LOG_SCHEMA
from meterline.sinks import tables as T
from meterline.sinks.metrics import Transport, deliver_once, store_payloads
from meterline.streaming.merged import MergedTables, MergeRule, query_id

BATCH_MS = 300_000

TOTALS = MergeRule("hour", ("hour", "batch_id", "usage_key", "topic", "partition"), {
    "count": F.sum, "end_time": F.max, "start_time": F.min, "video_count": F.sum,
    "audio_count": F.sum, "processed_offset": F.max})
"""Usage totals per batch and key; rows without key hold greatest offsets."""
TOTALS_SCHEMA = ("hour bigint, batch_id bigint, usage_key string, topic string, partition int, count bigint, "
                 "end_time bigint, start_time bigint, video_count bigint, audio_count bigint, "
                 "processed_offset bigint")

_HOUR = f"batch_id * {BATCH_MS} div 3600000"

LANDED = MergeRule("bucket", ("bucket", "topic", "partition"), {"bits": F.bitmap_or_agg})
"""One bit for each offset taken."""
_TAKEN = """coalesce(
    cast(conv(hex(substring(bits, cast(bitmap_bit_position(offset) div 8 AS int) + 1, 1)), 16, 10)
         AS int) & shiftleft(1, cast(bitmap_bit_position(offset) % 8 AS int)), 0) > 0"""

PROGRESS_SCHEMA = ("usage_partials bigint, partition_offsets bigint, batches array<bigint>, "
                   "billed_records bigint, open_batches array<bigint>, seen_ms bigint, "
                   "query string, epoch bigint")


def log_stream(spark: SparkSession, folder: str, pattern: str = "*.parquet",
               files_per_trigger: int | None = None) -> DataFrame:
    """Landed log files in ``folder`` (matching ``pattern``) as a stream."""
    reader = spark.readStream.schema(LOG_SCHEMA).option("pathGlobFilter", pattern)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def kafka_options(brokers: str, topics: str, starting: str = "latest",
                  max_offsets_per_trigger: int | None = None,
                  **client: str) -> dict[str, str]:
    """Options of a Kafka source subscribed to ``topics``.

    A new consumer group starts at the latest offsets by default; progress
    is kept in the query checkpoint, not committed to the brokers.
    ``max_offsets_per_trigger`` caps the records read per micro-batch in
    total over all partitions.  Extra client settings (SSL and the like)
    are passed with the ``kafka.`` prefix.
    """
    opts = {"kafka.bootstrap.servers": brokers, "subscribe": topics,
            "startingOffsets": starting, "includeHeaders": "true"}
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    opts.update({f"kafka.{k}": v for k, v in client.items()})
    return opts


def kafka_log(stream: DataFrame) -> DataFrame:
    """A Kafka source's rows in the landed log's shape."""
    return stream.select("topic", "partition", "offset", "key", "value",
                         "timestamp", "headers")


class BillingWriter:
    """The per-micro-batch body of the streaming billing job.

    ``target`` receives ``bills``, ``metrics`` and ``ledger`` tables, plus the job's own
    ``totals`` per batch, ``progress`` (what each micro-batch did, and the batches still open)
    and ``starts`` (where each query began).  ``after_bills`` is called with the micro-batch id
    once its bills are stored and before its ledger commit.

    A query with a new ``checkpoint`` continues on the same ``target``: it skips the records of
    each partition up to the greatest offset that earlier queries took, and completes the
    batches that they left.  Offsets must reach the job in order for that.  With ``unique``
    each offset is billed once, in whatever order and however often and late it lands.

    ``connect`` makes a task's transport for metric points, which then leave once; without it
    payloads are appended to the ``metrics`` table.
    """

    def __init__(self, target: str, checkpoint: str, consumer: str = "meter",
                 allowance_ms: int = 0, after_bills: Callable[[int], None] | None = None,
                 unique: bool = False, connect: Callable[[], Transport] | None = None):
        self.target = target
        self.checkpoint = checkpoint
        self.consumer = consumer
        self.allowance_ms = allowance_ms
        self.after_bills = after_bills
        self.unique = unique
        self.connect = connect
        self.query: str | None = None

    def path(self, name: str) -> str:
        return f"{self.target}/{name}"

    def __call__(self, df: DataFrame, epoch_id: int) -> None:
        spark = df.sparkSession
        self._open(spark)
        # What arrived is taken from all records: run again after a stop, a micro-batch finds its
        # own offsets taken, but its batches may still have to be billed.
        if self.unique:
            arrived = df.agg(
                F.max(epoch_millis("timestamp")).alias("seen_ms"),
                F.collect_set(batch_id_of("timestamp")).alias("open_batches"),
                F.collect_set(F.bitmap_bucket_number("offset")).alias("buckets")).first()
            kept = df = self._first_copies(df, arrived.buckets).persist(StorageLevel.MEMORY_AND_DISK)
            ends = self._ends(df)
        else:
            kept = ends = self._ends(df).persist(StorageLevel.MEMORY_AND_DISK)
            arrived = ends.agg(F.max("seen_ms").alias("seen_ms"),
                               F.collect_set("batch_id").alias("open_batches")).first()
            # A greatest offset is past the start just when any record of its group is.
            df, ends = self._after_start(df), self._after_start(ends)
        try:
            now = self._add(df, ends, epoch_id)
        finally:
            kept.unpersist()
        before = self._progress(spark, epoch_id - 1)
        seen = max([r.seen_ms for r in (arrived, *before) if r.seen_ms is not None], default=None)
        opened = set(arrived.open_batches).union(*(r.open_batches for r in before))
        done = {b for b in opened
                if seen is not None and (b + 1) * BATCH_MS + self.allowance_ms <= seen}
        self._bill(spark, done, epoch_id)
        row = (now.usage_partials, now.partition_offsets, arrived.open_batches, now.billed_records,
               sorted(opened - done), seen, self.query, epoch_id)
        T.write_partitions(spark.createDataFrame([row], PROGRESS_SCHEMA).coalesce(1),
                           self.path("progress"), "query", "epoch")

    def _open(self, spark: SparkSession) -> None:
        """Find out which query this is, and where earlier ones ended."""
        if self.query:
            return
        rules = {"totals": TOTALS} | ({"landed": LANDED} if self.unique else {})
        self.tables = MergedTables(spark, self.target, rules)
        self.query = query_id(spark, self.checkpoint)
        start = self.path(f"starts/{self.query}")
        if not T.table_exists(spark, start):
            totals = self.tables.read("totals", TOTALS_SCHEMA)
            if totals is None:
                totals = spark.createDataFrame([], TOTALS_SCHEMA)
            T.replace_table(totals.where("usage_key IS NULL").groupBy("topic", "partition")
                            .agg(F.max("processed_offset").alias("taken")).coalesce(1), start)
        self.start = spark.read.parquet(start)

    @staticmethod
    def _ends(df: DataFrame) -> DataFrame:
        """Greatest offset and arrival time per arrival batch and log partition."""
        return df.groupBy(batch_id_of("timestamp").alias("batch_id"), "topic", "partition").agg(
            F.max("offset").alias("offset"), F.max(epoch_millis("timestamp")).alias("seen_ms"))

    def _after_start(self, df: DataFrame) -> DataFrame:
        """The records that earlier queries have not taken.  One row per log partition meets
        them, so it goes to all tasks."""
        return df.join(F.broadcast(self.start), ["topic", "partition"], "left") \
            .where("taken IS NULL OR offset > taken").drop("taken")

    def _first_copies(self, df: DataFrame, buckets: list[int]) -> DataFrame:
        """The records whose offsets were never taken, one copy of each.  ``buckets`` are those of
        their offsets."""
        df = df.dropDuplicates(["topic", "partition", "offset"])
        landed = self.tables.read("landed", "bucket bigint, topic string, partition int, bits binary")
        if landed is None:
            return df
        df = df.withColumn("bucket", F.bitmap_bucket_number("offset"))
        return df.join(landed.where(F.col("bucket").isin(buckets)),
                       ["bucket", "topic", "partition"], "left") \
            .where(~F.expr(_TAKEN)).drop("bucket", "bits")

    def _add(self, df: DataFrame, ends: DataFrame, epoch_id: int) -> Row:
        """Add a micro-batch to the totals; returns what it held."""
        usage = U.usage_totals(U.parse_usage_records(df), "batch_id", "usage_key")
        offsets = ends.drop("seen_ms").withColumnRenamed("offset", "processed_offset")
        change = usage.unionByName(offsets, allowMissingColumns=True) \
            .withColumn("hour", F.expr(_HOUR)).persist(StorageLevel.MEMORY_AND_DISK)
        changes = {"totals": change}
        if self.unique:
            changes["landed"] = df.groupBy(
                F.bitmap_bucket_number("offset").alias("bucket"), "topic", "partition") \
                .agg(F.bitmap_construct_agg(F.bitmap_bit_position("offset")).alias("bits")) \
                .persist(StorageLevel.MEMORY_AND_DISK)
        try:
            found = change.agg(
                F.count("usage_key").alias("usage_partials"),
                F.count("processed_offset").alias("partition_offsets"),
                F.coalesce(F.sum("count"), F.lit(0)).alias("billed_records")).first()
            self.tables.add(self.query, epoch_id, changes)
        finally:
            for kept in changes.values():
                kept.unpersist()
        return found

    def _progress(self, spark: SparkSession, epoch_id: int) -> list[Row]:
        """What was open after ``epoch_id``, or, before the first, after earlier queries."""
        if epoch_id >= 0:
            path = self.path(f"progress/query={self.query}/epoch={epoch_id}")
            return spark.read.parquet(path).select("open_batches", "seen_ms").collect()
        if not T.table_exists(spark, self.path("progress")):
            return []
        return (spark.read.schema(PROGRESS_SCHEMA).parquet(self.path("progress"))
                .where(F.col("query") != self.query).groupBy("query")
                .agg(F.max_by("open_batches", "epoch").alias("open_batches"),
                     F.max("seen_ms").alias("seen_ms")).collect())

    def _bill(self, spark: SparkSession, batches: set[int], epoch_id: int) -> None:
        if not batches:
            return
        totals = self.tables.read("totals", TOTALS_SCHEMA) \
            .where(F.col("hour").isin(sorted({b * BATCH_MS // 3_600_000 for b in batches}))
                   & F.col("batch_id").isin(sorted(batches))) \
            .persist(StorageLevel.MEMORY_AND_DISK)
        try:
            bills = U.bills_from_totals(totals.where("usage_key IS NOT NULL"))
            T.write_bills(bills, self.path("bills"))
            points = M.metric_points(bills)
            if self.connect:
                deliver_once(points, self.path("metrics"), self.connect)
            else:
                store_payloads(M.push_payloads(points), self.path("metrics"))
            if self.after_bills is not None:
                self.after_bills(epoch_id)
            commits = totals.where("usage_key IS NULL").select(
                F.lit(self.consumer).alias("consumer"), "topic", "partition", "processed_offset",
                "batch_id", F.current_timestamp().alias("committed_at"))
            T.write_ledger(commits, self.path("ledger"))
        finally:
            totals.unpersist()

    def flush(self, spark: SparkSession, epoch_id: int) -> None:
        """Bill every batch still open after ``epoch_id``: the input is exhausted."""
        self._open(spark)
        self._bill(spark, set().union(*(r.open_batches for r in self._progress(spark, epoch_id))),
                   epoch_id)


def run_billing_stream(spark: SparkSession, stream: DataFrame, target: str,
                       checkpoint: str, consumer: str = "meter",
                       allowance_ms: int = 0,
                       after_bills: Callable[[int], None] | None = None,
                       once: bool = True, processing_time: str = "300 seconds",
                       unique: bool = False, connect: Callable[[], Transport] | None = None):
    """Run the billing job on ``stream``.

    With ``once`` the query processes what is available, stops, and the
    batches still open are billed; otherwise it runs on processing-time
    triggers and the started query is returned.  See ``BillingWriter`` for the rest.
    """
    writer = BillingWriter(target, checkpoint, consumer, allowance_ms, after_bills, unique,
                           connect)
    builder = (stream.select(*U.USAGE_SOURCE).writeStream.foreachBatch(writer)
               .option("checkpointLocation", checkpoint))
    if once:
        query = builder.trigger(availableNow=True).start()
        query.awaitTermination()
        last = last_epoch(spark, target, query.id)
        if last is not None:
            writer.flush(spark, last)
        return query
    return builder.trigger(processingTime=processing_time).start()


def last_epoch(spark: SparkSession, target: str, query: str) -> int | None:
    """The last micro-batch that a query finished, or null before its first."""
    path = f"{target}/progress/query={query}"
    return spark.read.parquet(path).agg(F.max("epoch")).first()[0] \
        if T.table_exists(spark, path) else None


def stream_progress(spark: SparkSession, target: str) -> DataFrame:
    """Per micro-batch of the billing streams written to ``target``: the usage
    partials and partition offsets it added, the arrival batches it touched,
    the batches left open after it, and the greatest arrival time seen."""
    return spark.read.schema(PROGRESS_SCHEMA).parquet(f"{target}/progress").select(
        "epoch", "usage_partials", "partition_offsets",
        F.size("batches").cast("bigint").alias("batches_touched"), "billed_records",
        F.size("open_batches").cast("bigint").alias("open_batches"),
        F.timestamp_millis("seen_ms").alias("watermark"))
