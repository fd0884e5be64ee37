"""Keyed writes: first-wins, last-wins and column-wise upserts, and keyed tables.

Conflicts are resolved by an explicit total order rather than by arrival, so
results do not depend on how files were listed or partitioned.  Every operator
is one hash aggregation on the key: ``min_by``/``max_by`` combine map-side, so
a key holding a third of all rows is reduced before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def _end_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                 values: Sequence[str] | None, end: Callable, end_by: Callable) -> DataFrame:
    """One row per key: the values of the key's row at one ``end`` of ``order``.

    Keys don't order the rows of a key, and values that are part of the order
    are taken from there, so no column is moved twice.
    """
    values = list(values) if values is not None else [c for c in df.columns if c not in keys]
    within = [c for c in order if not (isinstance(c, str) and c in keys)]
    at = F.struct(*_cols(within or order))
    ordered = {c for c in within if isinstance(c, str)}
    pick = end(at) if values and ordered.issuperset(values) else end_by(F.struct(*values), at)
    return df.groupBy(*keys).agg(pick.alias("_row")).select(*keys, *[F.col("_row")[v].alias(v) for v in values])


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                  values: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the values of the key's first row in ``order`` (NULLs first)."""
    return _end_per_key(df, keys, order, values, F.min, F.min_by)


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                 values: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the values of the key's last row in ``order`` (NULLs first)."""
    return _end_per_key(df, keys, order, values, F.max, F.max_by)


def any_per_key(df: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """One row per key whose values all come from one of the key's rows.

    The survivor is the smallest value tuple (NULLs first), so reruns agree.
    """
    pick = F.min(F.struct(*values)).alias("_row")
    return df.groupBy(*keys).agg(pick).select(*keys, *[F.col("_row")[v].alias(v) for v in values])


def insert_ignore(target: DataFrame, batch: DataFrame, keys: Sequence[str],
                  order: Sequence[str | Column]) -> DataFrame:
    """Insert that skips existing keys: target rows stay, new keys take their first batch row."""
    fresh = first_per_key(batch, keys, order, [c for c in target.columns if c not in keys])
    fresh = fresh.join(target.select(*keys), list(keys), "left_anti")
    return target.unionByName(fresh)


def upsert_columns(target: DataFrame, batch: DataFrame, keys: Sequence[str],
                   keep: Sequence[str], update: Sequence[str],
                   order: Sequence[str | Column]) -> DataFrame:
    """Upsert where ``update`` columns take the batch's last value and ``keep`` columns
    keep the target's value (or, for a new key, the batch's first value).

    The batch is aggregated once, to one row per key, before a full outer
    join on the key, so only key-sized data is shuffled for the join.
    """
    at = F.struct(*_cols(order))
    b = batch.groupBy(*keys).agg(F.min_by(F.struct(*keep), at).alias("_first"), F.max_by(F.struct(*update), at).alias("_last"))
    b = b.select(*keys, *[F.col("_first")[c].alias(f"_first_{c}") for c in keep],
                 *[F.col("_last")[c].alias(f"_last_{c}") for c in update]).withColumn("_in_batch", F.lit(True))
    t = target.select(*keys, *keep, *update).withColumn("_in_target", F.lit(True))
    merged = t.join(b, list(keys), "full_outer")
    in_t = F.col("_in_target").isNotNull()
    in_b = F.col("_in_batch").isNotNull()
    out = [F.col(k) for k in keys]
    out += [F.when(in_t, F.col(c)).otherwise(F.col(f"_first_{c}")).alias(c) for c in keep]
    out += [F.when(in_b, F.col(f"_last_{c}")).otherwise(F.col(c)).alias(c) for c in update]
    return merged.select(*out)


def key_lookup(table: DataFrame, clustering: Sequence[str], **key) -> DataFrame:
    """Rows of a keyed table for a (partial) key, in clustering order."""
    cond = None
    for name, value in key.items():
        c = F.col(name) == F.lit(value)
        cond = c if cond is None else cond & c
    out = table.where(cond) if cond is not None else table
    return out.orderBy(*clustering)


def upsert_rows(target: DataFrame, batch: DataFrame, keys: Sequence[str],
                order: Sequence[str | Column]) -> DataFrame:
    """Keyed insert where the batch's last row per key replaces the target's row."""
    latest = last_per_key(batch, keys, order, [c for c in target.columns if c not in keys])
    kept = target.join(latest.select(*keys), list(keys), "left_anti")
    return kept.unionByName(latest.select(*target.columns))
