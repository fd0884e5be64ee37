"""Relational building blocks that are more than one Spark call."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rows_at_max(df: DataFrame, measure: str) -> DataFrame:
    """All rows whose ``measure`` equals its maximum, ties included.

    The maximum is a one-row aggregate, so broadcasting it is always safe;
    the join is on the measure's value and needs no shuffle of ``df``.
    """
    top = df.agg(F.max(measure).alias("_max"))
    return df.join(F.broadcast(top), F.col(measure) == F.col("_max")).drop("_max")


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """First ``k`` rows of an ordering (each partition keeps its own top k, then merge)."""
    return df.orderBy(*order).limit(k)


def skew_join(facts: DataFrame, lookup: DataFrame, fact_keys: Sequence[str],
              lookup_keys: Sequence[str], how: str = "inner",
              max_rows_per_key: int | None = None) -> DataFrame:
    """Equi-join of facts to a lookup in which a hot fact key never lands in one task.

    By default the join is planned as is: adaptive execution measures the
    shuffle at run time and splits any oversized fact partition into several
    tasks (each reading the matching lookup rows), and broadcasts the lookup
    when it is small, at no extra pass over the data.

    With ``max_rows_per_key`` the split is explicit, for sessions without
    adaptive skew handling: one aggregation over the fact keys finds keys
    with more rows than that and how many ways to split each
    (``ceil(rows / max_rows_per_key)``); that table has at most
    ``rows / max_rows_per_key`` entries, a proven bound, so it is broadcast.
    Fact rows of a hot key are spread over its salts by a row hash, lookup
    rows of a hot key are repeated once per salt, every other row uses salt 0.

    Either way the result is the plain join's: facts' columns, then the
    lookup's non-key columns.  ``how`` is ``inner`` or ``left``.
    """
    if max_rows_per_key is None:
        cond = [facts[k] == lookup[a] for k, a in zip(fact_keys, lookup_keys)]
        keep = [lookup[c] for c in lookup.columns if c not in lookup_keys]
        return facts.join(lookup, cond, how).select(*[facts[c] for c in facts.columns], *keep)
    hk = [f"_hk{i}" for i in range(len(fact_keys))]
    counts = facts.groupBy(*[F.col(k).alias(h) for k, h in zip(fact_keys, hk)]).agg(
        F.count(F.lit(1)).alias("_cnt"))
    hot = F.broadcast(counts.where(F.col("_cnt") > max_rows_per_key).select(
        *hk, F.ceil(F.col("_cnt") / max_rows_per_key).cast("int").alias("_salts")))

    def mark(df: DataFrame, keys: Sequence[str]) -> DataFrame:
        cond = [df[k] == hot[h] for k, h in zip(keys, hk)]
        return df.join(hot, cond, "left").drop(*hk)

    spread = F.xxhash64(*[F.col(c) for c in facts.columns])
    f = mark(facts, fact_keys).withColumn(
        "_salt", F.when(F.col("_salts").isNotNull(), F.pmod(spread, F.col("_salts"))).otherwise(0)
    ).drop("_salts")
    salts = F.when(F.col("_salts").isNotNull(), F.sequence(F.lit(0).cast("bigint"),
                                                         F.col("_salts").cast("bigint") - 1)) \
        .otherwise(F.array(F.lit(0).cast("bigint")))
    lk = [f"_lk{i}" for i in range(len(lookup_keys))]
    lu = mark(lookup, lookup_keys).withColumn("_lsalt", F.explode(salts)).drop("_salts")
    lu = lu.select(*[F.col(c) for c in lookup.columns if c not in lookup_keys],
                   *[F.col(k).alias(a) for k, a in zip(lookup_keys, lk)], "_lsalt")
    cond = [f[k] == lu[a] for k, a in zip(fact_keys, lk)] + [f["_salt"] == lu["_lsalt"]]
    return f.join(lu, cond, how).drop("_salt", "_lsalt", *lk)


def lookup_join(facts: DataFrame, lookup: DataFrame, fact_keys: Sequence[str],
                lookup_keys: Sequence[str], values: Sequence[str],
                max_rows_per_key: int | None = None) -> DataFrame:
    """Left join that adds at most one lookup match per fact row (NULLs on a miss).

    The lookup is reduced to one row per key first (the smallest value tuple),
    so a repeated key cannot multiply facts; hot fact keys are split (see
    ``skew_join``).
    """
    one = (lookup.groupBy(*[F.col(k).alias(f"_v{i}") for i, k in enumerate(lookup_keys)])
           .agg(F.min(F.struct(*values)).alias("_v")))
    joined = skew_join(facts, one, fact_keys, [f"_v{i}" for i in range(len(lookup_keys))], "left",
                       max_rows_per_key)
    return joined.select(*facts.columns, *[F.col("_v")[v].alias(v) for v in values])


def mean_group_size(df: DataFrame, keys: Sequence[str], min_size: int | None = None) -> DataFrame:
    """Rows per group, optionally keeping groups of at least ``min_size``, then their mean."""
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    if min_size is not None:
        sizes = sizes.where(F.col("_n") >= min_size)
    return sizes.agg(F.avg("_n").alias("mean_size"))


def running_sum(df: DataFrame, by: Sequence[str], order: Sequence[Column], value: Column,
                name: str, frame: str = "rows") -> DataFrame:
    """Cumulative sum of ``value`` per ``by`` group in ``order``.

    ``rows`` counts one row at a time (give ``order`` a tiebreak); ``range``
    gives rows with equal order values one shared total.  Each group is one
    window partition; for histories where one entity dominates, see
    ``starlane.operators.segments``.
    """
    from pyspark.sql import Window

    w = Window.partitionBy(*by).orderBy(*order)
    w = (w.rowsBetween(Window.unboundedPreceding, Window.currentRow) if frame == "rows"
         else w.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return df.withColumn(name, F.sum(value).over(w))


def except_distinct(left: DataFrame, right: DataFrame) -> DataFrame:
    """Distinct rows of ``left`` that are not rows of ``right`` (columns by position)."""
    return left.subtract(right)


def sql_query(text: str, tables: dict[str, DataFrame], args: dict | None = None) -> DataFrame:
    """Run SQL over named DataFrames (registered as temporary views) with bound parameters."""
    spark = next(iter(tables.values())).sparkSession
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(text, args=args)
