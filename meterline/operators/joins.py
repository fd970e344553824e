"""Joins of large tables with small bookkeeping tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 100_000


def broadcast_small(df: DataFrame, most_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for a broadcast join if it has at most ``most_rows`` rows.

    Counting runs a job over ``df`` at once.  A larger table is left to the
    optimizer, which then shuffles both sides.
    """
    return F.broadcast(df) if df.limit(most_rows + 1).count() <= most_rows else df
