"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from meterline.session import run_dir, shared_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a new folder and read back.

    What follows reads the files, so a lost executor costs only its own tasks and
    the work before is not repeated.
    """
    path = run_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df.checkpoint()``, with a checkpoint folder made sure of in local sessions."""
    shared_dir(df.sparkSession)
    return df.checkpoint()
