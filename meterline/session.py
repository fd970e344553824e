"""Session helpers: where tables live and where jobs may write."""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder of Parquet tables."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written tables.

    It is the session's ``spark.checkpoint.dir``.  When the setting is absent
    and Spark runs in local mode, a fresh local folder is taken instead; on a
    cluster the setting is required, since a machine-local folder would not
    be seen by the executors.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    try:
        sc = spark.sparkContext
    except Exception as exc:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder") from exc
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder on a cluster")
    local = tempfile.mkdtemp(prefix="meterline-")
    sc.setCheckpointDir(local)
    return local


def run_dir(spark: SparkSession, job: str, source: str | None = None) -> str:
    """A folder for one job's output, under the shared folder.

    With ``source`` the folder is stable for that input, so that running the
    job again replaces its earlier output; without it a new folder is made.
    """
    if source is None:
        tag = uuid.uuid4().hex[:12]
    else:
        base = re.sub(r"[^A-Za-z0-9_.-]+", "_", source.rstrip("/").split("/")[-1])
        tag = f"{base}-{hashlib.sha1(source.encode()).hexdigest()[:10]}"
    return f"{shared_dir(spark)}/meterline/{job}/{tag}"
