"""SQL-table endpoints for bills and key-count pairs.

Connection settings are always parameters; nothing is built in.  Spark's
JDBC writer batches inserts (``batchsize``) and writes from
``numPartitions`` tasks, instead of one commit per row.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def append_rows(df: DataFrame, url: str, table: str,
                properties: dict[str, str], batch_size: int = 1000,
                writers: int = 8) -> None:
    """Append rows to a SQL table (key-count pairs, or bills)."""
    (df.coalesce(writers).write.mode("append")
     .option("batchsize", str(batch_size))
     .jdbc(url, table, properties=properties))


def read_bills_by_id(spark: SparkSession, url: str, table: str,
                     properties: dict[str, str], ids: Iterable[int]) -> DataFrame:
    """Stored bills by identity; the id filter is pushed into the SQL query."""
    wanted = sorted(set(int(i) for i in ids))
    return spark.read.jdbc(url, table, properties=properties).filter(
        F.col("id").isin(wanted))
