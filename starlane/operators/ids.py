"""Surrogate keys: unique ids and consecutive ids in a total order.

A global ``row_number()`` window runs in one task.  ``dense_ids`` instead
range-partitions rows on the order, numbers them inside each sorted
partition, and adds the running total of the earlier partitions.  The
per-partition counts are one row per partition, so the offset table is
bounded by the partition count and is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlane.session import run_dir

_LOCAL_BITS = 33  # monotonically_increasing_id: partition index << 33 | row index


def unique_ids(df: DataFrame, name: str) -> DataFrame:
    """Add a unique (not consecutive) bigint id, computed without a shuffle."""
    return df.withColumn(name, F.monotonically_increasing_id())


def dense_ids(df: DataFrame, name: str, order: Sequence[Column | str],
              partitions: int | None = None, start: int = 1,
              tiebreak: Sequence[Column] | None = None) -> DataFrame:
    """Number rows ``start, start+1, ...`` in ``order`` (ascending, NULLs first).

    Rows equal on the whole order may be numbered either way round.  The
    numbered rows are stored in the shared checkpoint folder, as compressed
    Parquet, so the ids stay fixed when the result is read again or a task is
    retried.

    ``tiebreak`` columns, such as a row's file and position in it, extend the
    range key so that even identical rows can spread over partitions; by
    default a hash of the whole row is used, which splits rows that differ
    anywhere.  Both are deterministic, so a lost shuffle output is simply
    recomputed.
    """
    spark = df.sparkSession
    tie = F.struct(*tiebreak) if tiebreak else F.xxhash64(*[F.col(c) for c in df.columns])
    keys = [(F.col(c) if isinstance(c, str) else c).asc_nulls_first() for c in order] + [F.col("_tie")]
    tied = df.withColumn("_tie", tie)
    # Without a fixed count, adaptive execution may merge neighbouring ranges, which keeps the order.
    ranged = (tied.repartitionByRange(*keys) if partitions is None
              else tied.repartitionByRange(partitions, *keys)).sortWithinPartitions(*keys)
    tagged = ranged.withColumn("_mid", F.monotonically_increasing_id()).drop("_tie")
    stored = run_dir(spark, "dense_ids")
    tagged.write.parquet(stored, compression="zstd")
    tagged = spark.read.schema(tagged.schema).parquet(stored)
    pid = F.shiftright("_mid", _LOCAL_BITS)
    sizes = tagged.groupBy(pid.alias("_pid")).agg(F.count(F.lit(1)).alias("_n"))
    upto = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(upto), F.lit(0)).alias("_off"))
    local = F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    out = (tagged.withColumn("_pid", pid)
           .join(F.broadcast(offsets), "_pid")
           .withColumn(name, F.col("_off") + local + F.lit(start)))
    return out.drop("_pid", "_mid", "_off")
