"""Connected components: of a links table by alternating large-star and small-star steps, or of links in memory."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlane.llm.tables import stored


def _with_least(links: DataFrame) -> DataFrame:
    """Each link (a, b) with the least neighbour of a, from a stored table so that hot nodes can be split."""
    least = stored(links.groupBy("a").agg(F.min("b").alias("least")), "components/least")
    return links.join(least, "a")


def components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` holds pairs of comparable values in columns ``a`` and ``b``, in either
    order, repeats allowed.  Returns ``node`` and ``root``, without the roots
    themselves.  Each step points nodes at smaller neighbours until all links
    of a component end at its smallest node; the number of steps grows with the
    logarithm of the longest chain, and no component is gathered in one place.
    """
    pairs = links.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    stars, before = stored(pairs, "components/links"), None
    while True:
        mark = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before or not mark[0]:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = mark
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = stored(_with_least(both).where(F.col("b") > F.col("a")).select(
            F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct(), "components/large")
        small = _with_least(large).select(F.explode(F.array(
            F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("l"))
        stars = stored(small.select("l.*").where(F.col("a") != F.col("b")).distinct(), "components/small")


def merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of each a and b; ``root`` names every item's smallest group member."""
    while len(a):
        a, b = root[a], root[b]
        apart = a != b
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(up := root[root], root):
            root[:] = up
