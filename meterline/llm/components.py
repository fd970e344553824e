"""Connected components of an undirected graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.storage import checkpointed


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")))
                 .first())


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every vertex of ``edges`` (columns ``u`` and ``v``, any one orderable type)
    with the least vertex that it reaches.

    Returns ``vertex`` and ``root``, one row for each vertex that has an edge to another.
    Null ends and loops are ignored; an empty table gives an empty result.  Large-star and
    small-star steps alternate until every vertex hangs directly on its root: a few steps
    for groups of copies, about the logarithm of the longest path in general.  Every
    step is a grouping and a join, and its result goes to the checkpoint folder.
    """
    edges = checkpointed(
        edges.where(F.col("u") != F.col("v"))
        .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    before = _state(edges)
    while before[0]:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("low")) \
            .select("u", F.least("u", "low").alias("low"))
        large = both.join(least, "u").where("v > u") \
            .select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(least, "u").select(
            F.explode(F.array(F.struct(F.col("u"), F.col("low").alias("v")),
                              F.struct(F.col("v").alias("u"), F.col("low").alias("v"))))
            .alias("e")).select("e.u", "e.v").where("u != v").distinct()
        edges = checkpointed(small)
        after = _state(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("u").alias("vertex"), F.col("v").alias("root"))
