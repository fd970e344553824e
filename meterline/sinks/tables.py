"""Replay-safe table writers.

Bills and ledger commits are written partitioned by batch with dynamic
partition overwrite: writing a batch again replaces exactly that batch's
rows, batches not being written are untouched, and an empty write changes
nothing.  A job that fails between its writes and its commit can therefore
simply run the batch again.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.schemas import BILL_SCHEMA, LEDGER_SCHEMA

LEDGER_WRITERS = 16


def overwrite_partitions(df: DataFrame, path: str, *by: str) -> None:
    """Replace the partitions ``by`` present in ``df``; leave the others.

    Rows are brought together by the partition values first, so that a small
    table partition becomes one file; adaptive execution deals a large one out
    to several tasks by its size.
    """
    write_partitions(df.hint("rebalance", *by), path, *by)


def write_partitions(df: DataFrame, path: str, *by: str) -> None:
    """``overwrite_partitions`` from the tasks that hold the rows already."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*by).parquet(path))


def table_exists(spark: SparkSession, path: str) -> bool:
    """False only if there is nothing at ``path``; any other failure is raised."""
    try:
        spark.read.schema("any int").parquet(path)  # a schema spares reading one from the files
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return False
        raise
    return True


def write_bills(bills: DataFrame, path: str) -> None:
    """Store bill rows keyed by batch; a rewritten batch replaces its rows."""
    overwrite_partitions(bills.select(*BILL_SCHEMA.fieldNames()), path, "batch_id")


def read_bills(spark: SparkSession, path: str) -> DataFrame:
    """A stored bill table with the bill columns in order."""
    return _read_partitioned(spark, path, BILL_SCHEMA)


def write_ledger(commits: DataFrame, path: str) -> None:
    """Record ledger commits, keyed by consumer and batch: replay-safe.

    A batch has few commits, but a file of its own; what takes time is the number of files, so
    they are dealt out to ``LEDGER_WRITERS`` tasks whatever their size.
    """
    write_partitions(commits.select(*LEDGER_SCHEMA.fieldNames())
                     .repartition(LEDGER_WRITERS, "consumer", "batch_id"),
                     path, "consumer", "batch_id")


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    return _read_partitioned(spark, path, LEDGER_SCHEMA)


def append_pairs(pairs: DataFrame, path: str) -> None:
    """Append rows to a key-count table (plain append, as a sample sink)."""
    pairs.write.mode("append").parquet(path)


def replace_table(df: DataFrame, path: str) -> None:
    """Write a whole table, replacing what was there."""
    df.write.mode("overwrite").parquet(path)


def _read_partitioned(spark: SparkSession, path: str, schema) -> DataFrame:
    df = spark.read.schema(schema).parquet(path)
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def next_run_id(spark: SparkSession, ledger_path: str) -> int:
    """One more than the greatest batch id committed to a ledger (0 if none)."""
    if not table_exists(spark, ledger_path):
        return 0
    last = read_ledger(spark, ledger_path).agg(F.max("batch_id")).first()[0]
    return 0 if last is None else int(last) + 1


def append_by_id(df: DataFrame, path: str, id_column: str = "id") -> None:
    """Append rows in files that hold a range of ids each, in order, with Bloom filters, so that
    a lookup skips the files and row groups without its ids."""
    (df.repartitionByRange(id_column).sortWithinPartitions(id_column).write.mode("append")
     .option(f"parquet.bloom.filter.enabled#{id_column}", "true").parquet(path))


def numbered(df: DataFrame, aside: str, *order: str, name: str = "id", after: int = 0) -> DataFrame:
    """``df`` with the rank of each row in ``order``, counted from ``after`` + 1.

    Rows are sorted into ranges and written to the new folder ``aside``; only the number of rows
    in each range passes through the driver.
    """
    spark = df.sparkSession
    (df.repartitionByRange(*order).sortWithinPartitions(*order)
     .withColumns({"_range": F.spark_partition_id(), "_row": F.monotonically_increasing_id()})
     .write.parquet(aside))
    rows = spark.read.parquet(aside)
    starts, total = [], after
    for part, n in sorted(map(tuple, rows.groupBy("_range").count().collect())):
        starts.append((part, total))
        total += n
    before = spark.createDataFrame(starts, "_range int, _before long")
    row = F.col("_row").bitwiseAND(F.lit((1 << 33) - 1))
    return rows.join(F.broadcast(before), "_range") \
        .withColumn(name, F.col("_before") + row + 1).drop("_range", "_row", "_before")
