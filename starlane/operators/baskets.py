"""Counting which items occur together in baskets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_ITEMS = 1_000


def items_together(rows: DataFrame, basket: Sequence[str], item: str, most: int = MOST_ITEMS) -> DataFrame:
    """In how many baskets each two different items occur together: ``item``, ``other``, ``baskets``.

    Every pair is returned in both directions.  Repeated rows of a basket
    change nothing; rows with a NULL in ``basket`` or ``item`` take no part.

    The baskets are joined to themselves.  One with n items yields n * n / 2
    pairs, so a basket with more than ``most`` items is dealt out: its items are
    split into parts, and every two parts meet in a join key of their own.  The
    table of such baskets has at most rows / ``most`` entries, so it is broadcast.

    Pairs are counted where they arise before they are moved.  They are many
    more than the rows, by whose size adaptive execution would merge tasks, so
    every partition stays a task of its own and its counts fit in memory.
    """
    keys = [f"_b{i}" for i in range(len(basket))]
    once = rows.select(*[F.col(b).alias(k) for b, k in zip(basket, keys)], F.col(item).alias("item")).dropna().distinct()
    large = once.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > most).select(
        *keys, F.ceil(F.col("_n") / most).alias("_parts"))
    sized = once.join(F.broadcast(large), keys, "left")
    parts = F.coalesce("_parts", F.lit(1).cast("long"))
    own, every = F.pmod(F.xxhash64("item"), parts), F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))
    left = sized.select(*keys, "item", own.alias("_i"), every.alias("_j"))
    right = sized.select(*keys, F.col("item").alias("other"), every.alias("_i"), own.alias("_j"))
    met = [*keys, "_i", "_j"]
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = left.repartition(tasks, *met).join(right.repartition(tasks, *met), met).where(F.col("item") < F.col("other"))
    counts = pairs.groupBy("item", "other").agg(F.count(F.lit(1)).alias("baskets"))
    both = F.array(F.struct("item", "other"), F.struct(F.col("other").alias("item"), F.col("item").alias("other")))
    return counts.select(F.explode(both).alias("pair"), "baskets").select("pair.*", "baskets")
