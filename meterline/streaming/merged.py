"""Tables that a stream adds to, each micro-batch exactly once.

A micro-batch brings changes: partial totals, say.  They are merged with the stored rows of
the table partitions that they touch, and those partitions are replaced.  Since adding twice
would be wrong, the merged rows are first written aside together with the name of the
micro-batch, and only then moved into the tables:

1. stopped before the name is written, the tables are untouched and the micro-batch is merged
   anew;
2. stopped after it, the rows written aside replace the same partitions again.

So rows may arrive in any order and however late, a stopped query resumes without losing or
doubling anything, and several queries, one after the other, can add to the same tables.
Work and storage depend on the partitions touched, not on how long the stream has run.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.sinks import tables as T


@dataclass(frozen=True)
class MergeRule:
    """How rows of one table merge: rows with equal ``keys`` (nulls equal) become one, every
    other column by its function.  ``by`` is the key that names the table's partitions."""

    by: str
    keys: tuple[str, ...]
    totals: dict[str, Callable[[str], Column]]

    def merged(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.keys).agg(*[f(c).alias(c) for c, f in self.totals.items()])


def query_id(spark: SparkSession, checkpoint: str) -> str:
    """The identity of the streaming query that a checkpoint belongs to."""
    return json.loads(spark.read.text(f"{checkpoint}/metadata").first()[0])["id"]


class MergedTables:
    """The merged tables under ``target``; one query at a time may add to them."""

    def __init__(self, spark: SparkSession, target: str, rules: dict[str, MergeRule]):
        self.spark, self.target, self.rules = spark, target, rules
        if last := self._last():
            self._replace(last[2])

    def path(self, name: str) -> str:
        return f"{self.target}/{name}"

    def read(self, name: str, schema=None) -> DataFrame | None:
        """The table, or null if nothing was ever added to it."""
        if not T.table_exists(self.spark, self.path(name)):
            return None
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(self.path(name))

    def _last(self) -> tuple[str, int, int] | None:
        """Query, micro-batch and place of the rows written aside last."""
        if not T.table_exists(self.spark, self.path("merging/last")):
            return None
        return tuple(self.spark.read.parquet(self.path("merging/last")).first())

    def _replace(self, place: int) -> None:
        for name, rule in self.rules.items():
            aside = self.path(f"merging/{place}/{name}")
            if T.table_exists(self.spark, aside):
                T.overwrite_partitions(self.spark.read.parquet(aside), self.path(name), rule.by)

    def add(self, query: str, epoch: int, changes: dict[str, DataFrame]) -> None:
        """Merge the changes of micro-batch ``epoch`` of ``query``, unless that was done before.

        ``changes`` has a DataFrame for every table, with the columns that its rule names.
        """
        last = self._last()
        if last and last[:2] == (query, epoch):
            return
        place = 1 - last[2] if last else 0
        for name, change in changes.items():
            rule = self.rules[name]
            stored = self.read(name, change.schema)
            if stored is not None:
                touched = [r[0] for r in change.select(rule.by).distinct().collect()]
                change = stored.where(F.col(rule.by).isin(touched)).unionByName(change)
            T.replace_table(rule.merged(change), self.path(f"merging/{place}/{name}"))
        mark = self.spark.createDataFrame([(query, epoch, place)],
                                          "query string, epoch long, place int")
        T.replace_table(mark.coalesce(1), self.path("merging/last"))
        self._replace(place)
