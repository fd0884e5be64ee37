"""Where jobs keep their durable intermediate files.

Jobs that write tables, checkpoints or stream state need a folder every
executor can reach.  The cluster names it in ``spark.checkpoint.dir``; when a
session has none, the session's warehouse directory (also shared storage on a
cluster) is used instead, and set as the checkpoint directory.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (set from the warehouse if unset)."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    named = sc.getConf().get("spark.checkpoint.dir", None)
    if not named:
        named = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(named)
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared root for one run of job ``name``."""
    return f"{checkpoint_root(spark)}/starlane/{name}/{uuid.uuid4().hex}"


def table_path(sf_dir: str, name: str) -> str:
    return f"{sf_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, sf_dir: str, name: str):
    """Read one input table (a Parquet file or folder) from ``sf_dir``."""
    return spark.read.parquet(table_path(sf_dir, name))
