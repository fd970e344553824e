"""Ordered walks within a group, split into blocks.

A log partition (or a receiver's batch history) can hold a large share of
all rows, so a window over the whole group would put it into one task.
Instead each group is cut into blocks of ``block_size`` consecutive order
values.  Windows run inside a block; what a block needs from earlier blocks
(the last row, a running count or sum, the start of an open chain) comes
from a small table with one row per non-empty block.  A block holds at most
``block_size`` distinct order values, which bounds every task whatever the
skew between groups.

The defaults walk log partitions, ``(topic, partition)``, by ``offset``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_SIZE = 1 << 20
"""Default number of order values (offsets) per block."""

PART = ("topic", "partition")


def with_block(df: DataFrame, block_size: int = BLOCK_SIZE,
               keys: Sequence[str] = PART, order: str = "offset") -> DataFrame:
    """Add ``_block`` = floor(order / block_size) and ``_bk``, the block's
    key as one never-null struct (joins on it add no null filters, so the
    branches of a walk share one shuffle of the rows)."""
    o = F.col(order)
    block = ((o - F.pmod(o, F.lit(block_size))) / block_size).cast("bigint")
    return df.withColumn("_block", block).withColumn(
        "_bk", F.struct(*[F.col(k).alias(f"k{i}") for i, k in enumerate(keys)],
                        F.col("_block").alias("b")))


def blocked(df: DataFrame, block_size: int, keys: Sequence[str],
            order: str) -> DataFrame:
    """Rows with their block, hash-partitioned by (keys, _block)."""
    return with_block(df, block_size, keys, order).repartition(*keys, "_block")


def distinct_records(df: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """One row per (topic, partition, offset), with ``_block`` added.

    Landed copies of an offset are identical, so any one of them stands for
    all.  Copies are dropped by an aggregation that runs partially before
    its shuffle, so even an offset landed very many times costs one row per
    map task.  The rows are then hash-partitioned by (topic, partition,
    _block), which the block windows downstream reuse without another
    shuffle.
    """
    return blocked(df.dropDuplicates([*PART, "offset"]), block_size, PART, "offset")


def _in_block(keys: Sequence[str], order: str) -> Window:
    return Window.partitionBy(*keys, "_block").orderBy(order)


def _blocks_in_order(keys: Sequence[str]) -> Window:
    return Window.partitionBy(*keys).orderBy("_block")


def previous_record(df: DataFrame, value: Column, name: str,
                    keys: Sequence[str] = PART, order: str = "offset") -> DataFrame:
    """Add ``name`` = ``value`` of the row with the next lower order value.

    ``df`` has one row per order value of a group and carries ``_block``
    (see ``blocked``).  The first row of a group gets null.  Within a block
    this is ``lag``; the first row of a block takes the last row of the
    nearest earlier non-empty block.
    """
    rows = df.withColumn("_v", value)
    lagged = rows.withColumn("_lag_v", F.lag("_v").over(_in_block(keys, order))) \
        .withColumn("_has_prev",
                    F.lag(order).over(_in_block(keys, order)).isNotNull())
    last = rows.groupBy(*keys, "_block", "_bk").agg(
        F.max_by("_v", order).alias("_last"))
    carry = last.select(
        "_bk", F.lag("_last").over(_blocks_in_order(keys)).alias("_carry"))
    joined = lagged.join(carry, "_bk", "left")
    return joined.withColumn(
        name, F.when(F.col("_has_prev"), F.col("_lag_v"))
        .otherwise(F.col("_carry"))
    ).drop("_v", "_lag_v", "_has_prev", "_carry")


def offset_rank(df: DataFrame, name: str = "rank", keys: Sequence[str] = PART,
                order: str = "offset") -> DataFrame:
    """Add ``name`` = number of rows of the group below this one (from 0)."""
    within = df.withColumn("_r", F.row_number().over(_in_block(keys, order)) - 1)
    sizes = df.groupBy(*keys, "_block", "_bk").agg(F.count(F.lit(1)).alias("_n"))
    before = sizes.select(
        "_bk",
        F.coalesce(F.sum("_n").over(_blocks_in_order(keys).rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_base"))
    return (within.join(before, "_bk", "left")
            .withColumn(name, (F.col("_base") + F.col("_r")).cast("bigint"))
            .drop("_r", "_base"))


def chain_start(df: DataFrame, starts: Column, name: str) -> DataFrame:
    """Add ``name`` = offset of the latest record at or below this one for
    which ``starts`` holds (null if there is none)."""
    marked = df.withColumn("_s", F.when(starts, F.col("offset")))
    upto = _in_block(PART, "offset").rowsBetween(Window.unboundedPreceding, 0)
    within = marked.withColumn("_in", F.last("_s", ignorenulls=True).over(upto))
    last = marked.groupBy(*PART, "_block", "_bk").agg(F.max("_s").alias("_blk"))
    carry = last.select(
        "_bk",
        F.last("_blk", ignorenulls=True).over(_blocks_in_order(PART).rowsBetween(
            Window.unboundedPreceding, -1)).alias("_carry"))
    return (within.join(carry, "_bk", "left")
            .withColumn(name, F.coalesce("_in", "_carry"))
            .drop("_s", "_in", "_carry"))


def running_sum(df: DataFrame, value: str, name: str, keys: Sequence[str],
                order: Sequence[str]) -> DataFrame:
    """Add ``name`` = sum of ``value`` over the group's rows up to and
    including this one, in ``order`` (blocks must follow the same order)."""
    upto = Window.partitionBy(*keys, "_block").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, 0)
    within = df.withColumn("_in", F.sum(value).over(upto))
    sums = df.groupBy(*keys, "_block", "_bk").agg(F.sum(value).alias("_s"))
    before = sums.select(
        "_bk",
        F.coalesce(F.sum("_s").over(_blocks_in_order(keys).rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_base"))
    return (within.join(before, "_bk", "left")
            .withColumn(name, F.col("_base") + F.col("_in"))
            .drop("_in", "_base"))
