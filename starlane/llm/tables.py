"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starlane.session import run_dir

BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def stored(df: DataFrame, name: str, partition_by: str | None = None, batch_rows: int | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a fresh shared folder and read it back.

    Later steps then start from files that outlive any executor, instead of
    recomputing (or losing) the lineage above them.  ``batch_rows`` limits how
    many rows at once go to Python functions in ``df``, for rows that are large.
    """
    path = run_dir(df.sparkSession, name)
    writer = df.write.partitionBy(partition_by) if partition_by else df.write
    conf = df.sparkSession.conf
    before = conf.get(BATCH_ROWS)
    conf.set(BATCH_ROWS, batch_rows or before)
    try:
        writer.parquet(path)
    finally:
        conf.set(BATCH_ROWS, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)
