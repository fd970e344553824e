"""Loading the input tables of a plan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterline.session import read_table, table_path
from meterline.sources.log import read_usage_log


def usage_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed log."""
    return read_usage_log(spark, table_path(data_dir, "usage_log"))


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)
