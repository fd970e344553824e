"""Jobs over the stored bill table."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.operators import bills as B
from meterline.operators import usage as U
from meterline.plans.common import table, usage_log
from meterline.session import run_dir
from meterline.sinks import tables as T

DEFAULT_LOOKUP_IDS = (1, 2, 3, 5, 8, 13, 21, 34, 55, 89)
"""Ids fetched by the lookup when none are given."""


def bill_history_dedup(spark: SparkSession, data_dir: str,
                       target: str | None = None) -> DataFrame:
    """Collapse replayed copies of stored bills and write the result."""
    target = target or run_dir(spark, "bill-dedup")
    T.replace_table(B.dedup_bill_history(table(spark, data_dir, "bill_history")),
                    target)
    return spark.read.parquet(target)


def bill_lookup_by_id(spark: SparkSession, data_dir: str,
                      ids: Iterable[int] = DEFAULT_LOOKUP_IDS) -> DataFrame:
    """Stored bills by identity."""
    return B.lookup_bills(table(spark, data_dir, "bill_history"), ids)


def stored_bill_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily totals per app of the stored bills, replays removed."""
    return B.daily_stored_totals(
        B.dedup_bill_history(table(spark, data_dir, "bill_history")))


def load_bill_store(spark: SparkSession, store: str, history: DataFrame, bills: DataFrame) -> None:
    """Start a bill store with ``history`` if there is none, and add the ``bills`` that it lacks.

    New bills are numbered onward from the greatest id, in the order of batch and usage key;
    the batch tells them from history.  A second load of the same bills adds nothing.
    """
    columns = [*B.STORED_COLUMNS, "batch_id"]
    if not T.table_exists(spark, store):
        T.append_by_id(history.select(*B.STORED_COLUMNS, F.lit(None).cast("bigint").alias("batch_id")),
                       store)
    stored = spark.read.parquet(store)
    new = bills.join(stored.select("batch_id", "room_id"), ["batch_id", "room_id"], "left_anti")
    last = stored.agg(F.max("id")).first()[0] or 0
    T.append_by_id(T.numbered(new, run_dir(spark, "new-bills"), "batch_id", "room_id", after=last)
                   .select(*columns), store)


def bill_store_load(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Old and new bills in one store, each with the id by which ``lookup_bills`` finds it."""
    target = target or run_dir(spark, "bill-store")
    bills = U.batch_bills(U.parse_usage_records(usage_log(spark, data_dir)))
    load_bill_store(spark, target, table(spark, data_dir, "bill_history"), bills)
    return spark.read.parquet(target).select(*B.STORED_COLUMNS)
