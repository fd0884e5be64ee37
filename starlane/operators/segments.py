"""Each entity's events in order: the event before each one, runs of equal values, stretches between markers.

``with_previous`` and ``value_runs`` range-partition the rows on (entity, order
key), so a heavy entity spans many partitions.  Windows stay within a partition,
and what crosses a boundary (the last row, the runs so far) comes from a table with
at most one row per partition.

``stretch_sizes`` cuts a history at marker events.  A member event (a play) belongs to the stretch closed by the first marker
(a ``Home`` visit) that follows it in the entity's order; members after the
last marker form one open stretch.  Two members share a stretch exactly when
they share that closing marker, so the stretch id is the closing marker's
order key, found with an as-of lookup.

One entity may hold a large share of all events, so its history is never
sorted as one window partition:

1. Events equal on (entity, order key) collapse into one row carrying their
   member count, so repeated copies cost one row.
2. The rows are range-partitioned on (entity, order key).  Boundaries come
   from the data, so a heavy entity spans many partitions, and the rows are
   checkpointed so every later step sees the same partition of each row.
3. A window per (entity, partition) finds the closing marker inside the
   partition; a window over the small one-row-per-(entity, partition)
   summary carries the first marker of later partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlane.session import checkpoint_root


def _in_ranges(rows: DataFrame, entity: str, order: Sequence[str], partitions: int | None) -> DataFrame:
    """Rows range-partitioned on (entity, order), with their partition ``_p``, pinned by a checkpoint."""
    keys = [F.col(c).asc_nulls_first() for c in (entity, *order)]
    # Without a fixed count, adaptive execution may merge neighbouring ranges, which keeps the order.
    ranged = rows.repartitionByRange(*keys) if partitions is None else rows.repartitionByRange(partitions, *keys)
    checkpoint_root(rows.sparkSession)
    return ranged.withColumn("_p", F.spark_partition_id()).checkpoint(eager=True)


def _carried(rows: DataFrame, entity: str, summary: Column, carry) -> DataFrame:
    """What earlier partitions hand on to each later partition of the same entity.

    ``summary`` aggregates an entity's rows in one partition, and ``carry``
    turns the summaries of its earlier partitions into the value handed on
    (``_carried``), given a window over them.  An entity that continues into a
    partition is the only one to do so there, so this table has at most one row per partition.
    """
    per_part = rows.groupBy(F.col(entity).alias("_ce"), F.col("_p").alias("_cp")).agg(summary.alias("_s"))
    earlier = Window.partitionBy("_ce").orderBy("_cp")
    return F.broadcast(per_part.withColumns({"_carried": carry(earlier), "_first": F.row_number().over(earlier)})
                       .where("_first > 1").select("_ce", "_cp", "_carried"))


def _with_carried(rows: DataFrame, entity: str, carried: DataFrame) -> DataFrame:
    on = rows[entity].eqNullSafe(carried["_ce"]) & (rows["_p"] == carried["_cp"])
    return rows.join(carried, on, "left").drop("_ce", "_cp")


def _previous(ranged: DataFrame, entity: str, order: Sequence[str], values: Sequence[str], name: str) -> DataFrame:
    row = F.struct(*values)
    key = F.struct(*order)
    carried = _carried(ranged, entity, F.max_by(row, key), lambda earlier: F.lag("_s").over(earlier))
    here = Window.partitionBy(entity, "_p").orderBy(*[F.col(c).asc_nulls_first() for c in order])
    both = _with_carried(ranged.withColumn("_here", F.lag(row).over(here)), entity, carried)
    return both.withColumn(name, F.coalesce("_here", "_carried")).drop("_here", "_carried")


def with_previous(rows: DataFrame, entity: str, order: Sequence[str], values: Sequence[str],
                  name: str = "previous", partitions: int | None = None) -> DataFrame:
    """Add ``name``: a struct of the ``values`` of the same entity's row before each row, NULL for its first.

    ``order`` should tell an entity's rows apart (NULLs come first); rows equal
    on it may come either way round.
    """
    return _previous(_in_ranges(rows, entity, order, partitions), entity, order, values, name).drop("_p")


def value_runs(rows: DataFrame, entity: str, order: Sequence[str], value: str,
               partitions: int | None = None) -> DataFrame:
    """Longest runs of an entity's successive rows with equal ``value`` (NULL equals NULL).

    Returns ``entity``, ``run`` (from 1, in order), ``value``, ``first`` (a
    struct of the run's first ``order`` columns) and ``members``, its number of rows.
    Rows equal on entity, order and value are counted together first.
    """
    by = [*order, *([value] if value not in order else [])]
    rows = rows.groupBy(entity, *by).agg(F.count(F.lit(1)).alias("_n"))
    starts = F.col("_before").isNull() | ~F.col(value).eqNullSafe(F.col(f"_before.{value}"))
    numbered = numbered_runs(rows, entity, by, [value], starts, partitions)
    return numbered.groupBy(entity, "run", value).agg(F.min(F.struct(*order)).alias("first"), F.sum("_n").alias("members"))


def numbered_runs(rows: DataFrame, entity: str, order: Sequence[str], values: Sequence[str], starts: Column,
                  partitions: int | None = None) -> DataFrame:
    """Add ``run``, the number (from 1) of the run that each row belongs to among its entity's.

    ``starts`` tells where a run starts.  It can compare a row with
    ``_before``, a struct of the ``values`` of the entity's row before it, NULL for its first.
    """
    found = _previous(_in_ranges(rows, entity, order, partitions), entity, order, values, "_before")
    return _running_total(found.withColumn("_starts", starts.cast("long")), entity, order, "_starts", "run").drop(
        "_before", "_starts", "_p")


def _running_total(ranged: DataFrame, entity: str, order: Sequence[str], value: str, name: str) -> DataFrame:
    earlier_parts = _carried(ranged, entity, F.sum(value),
                             lambda earlier: F.sum("_s").over(earlier.rowsBetween(Window.unboundedPreceding, -1)))
    here = (Window.partitionBy(entity, "_p").orderBy(*[F.col(c).asc_nulls_first() for c in order])
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    both = _with_carried(ranged.withColumn("_here", F.sum(value).over(here)), entity, earlier_parts)
    return both.withColumn(name, F.col("_here") + F.coalesce("_carried", F.lit(0))).drop("_here", "_carried")


def running_total(rows: DataFrame, entity: str, order: Sequence[str], value: str, name: str,
                  partitions: int | None = None) -> DataFrame:
    """Add ``name``: the sum of ``value`` over an entity's rows up to and with each row, in ``order``."""
    return _running_total(_in_ranges(rows, entity, order, partitions), entity, order, value, name).drop("_p")


def stretch_sizes(events: DataFrame, entity: str, order: Sequence[str], is_marker: Column,
                  is_member: Column, inclusive: bool, partitions: int | None = None) -> DataFrame:
    """Members per (entity, stretch); stretches without members do not appear.

    ``order`` is the ascending order of one entity's events.  With
    ``inclusive`` a marker whose order key equals a member's closes that
    member's stretch (RANGE semantics over ties); otherwise only strictly
    later markers do.  Returns ``entity``, ``stretch`` (the closing marker's
    key, NULL for the open stretch) and ``members``.
    """
    spark = events.sparkSession
    order = list(order)
    keyed = (events.select(F.col(entity).alias("_e"), *order,
                           is_marker.alias("_marker"), is_member.alias("_member"))
             .where(F.col("_marker") | F.col("_member")))
    # 1. One row per distinct (entity, order key): member count and whether a marker is there.
    rows = keyed.groupBy("_e", *order).agg(
        F.count_if("_member").alias("_n"), F.max(F.col("_marker").cast("int")).alias("_m"))
    # 2. Data-driven ranges over (entity, order key), pinned by a checkpoint.
    sort_keys = [F.col("_e").asc_nulls_first(), *[F.col(c).asc_nulls_first() for c in order]]
    # Without a fixed count, adaptive execution may merge neighbouring ranges, which keeps the order.
    ranged = (rows.repartitionByRange(*sort_keys) if partitions is None
              else rows.repartitionByRange(partitions, *sort_keys))
    ranged = (ranged.withColumn("_p", F.spark_partition_id())
              .withColumn("_k", F.struct(*[F.col(c) for c in order])))
    checkpoint_root(spark)
    ranged = ranged.checkpoint(eager=True)

    mk = F.when(F.col("_m") == 1, F.col("_k"))
    desc = Window.partitionBy("_e", "_p").orderBy(*[F.col(c).desc() for c in order])
    # Growing frames, from the partition's latest key back to this one: O(n) per partition.
    frame = (desc.rowsBetween(Window.unboundedPreceding, Window.currentRow) if inclusive
             else desc.rowsBetween(Window.unboundedPreceding, -1))
    members = (ranged.withColumn("_here", F.min(mk).over(frame))
               .where(F.col("_n") > 0).select("_e", "_p", "_n", "_here"))

    summary = ranged.groupBy("_e", "_p").agg(F.min(mk).alias("_first"))
    later = (Window.partitionBy("_e").orderBy(F.col("_p").desc())
             .rowsBetween(Window.unboundedPreceding, -1))
    carried = summary.select(F.col("_e").alias("_ce"), F.col("_p").alias("_cp"),
                             F.min("_first").over(later).alias("_later"))

    joined = members.join(
        carried, members["_e"].eqNullSafe(carried["_ce"]) & (members["_p"] == carried["_cp"]))
    stretch = F.coalesce(F.col("_here"), F.col("_later"))
    return (joined.groupBy(F.col("_e").alias(entity), stretch.alias("stretch"))
            .agg(F.sum("_n").alias("members")))
