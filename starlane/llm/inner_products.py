"""Exact top-k search by inner product.

Vectors are turned into the axes of their common singular value decomposition,
so that a few leading coordinates hold most of every product.  Candidates come in
order of falling length.  For each, partial sums over leading coordinates grow
step by step; what is still missing is at most the product of the two remaining
lengths (Cauchy-Schwarz), and a candidate is dropped as soon as that can't reach
the k-th best score so far.  When even whole lengths can't, the rest of the
candidates is skipped.  Candidates that stay are scored exactly, as integers.

Queries are held in blocks of bounded size, candidates are dealt out in lanes,
and each task streams one lane past one block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlane.llm.tables import stored
from starlane.session import read_table

TOP = 5
BLOCK = 8_192  # queries held by a task, about
LANE = 8_192  # candidates that a task compares with them, about
STRIP = 1_024  # candidates compared at once
EXACT = 2.0 ** 53


def scaled_vectors(rows: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id`` and the vector ``v`` of floor(scale * x) for every component x, with its length.

    Leaves out vectors that are null or hold a null or non-finite component.
    Of rows that share an id, the one with the smallest vector stays.
    """
    good = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = rows.where(F.col("vec_id").isNotNull() & F.coalesce(good, F.lit(False))).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("v"))
    once = whole.groupBy("vec_id").agg(F.min("v").alias("v"))
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x.cast("double") * x))
    return stored(once.withColumn("length", length), "vectors")


def _matrix(column: pa.ListArray, width: int) -> np.ndarray:
    """Vectors as rows; a shorter one is filled up with zeros."""
    sizes = np.asarray(column.value_lengths())
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = np.asarray(column.flatten())
    return out


def principal_axes(vectors: DataFrame, width: int) -> np.ndarray:
    """Right singular vectors of all rows together, from their summed products (width x width numbers)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            m = _matrix(batch.column(0), width).astype(np.float64)
            total += m.T @ m
        yield pa.record_batch([pa.array(np.arange(width * width)), pa.array(total.ravel())], names=["cell", "s"])

    sums = vectors.select("v").mapInArrow(run, "cell long, s double").groupBy("cell").agg(F.sum("s").alias("s"))
    gram = np.zeros(width * width)
    cells = sums.toPandas()
    gram[cells["cell"]] = cells["s"]
    return np.linalg.eigh(gram.reshape(width, width))[1][:, ::-1].copy()


class Block:
    """Some queries with their best candidates so far."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, axes: np.ndarray, top: int):
        self.ids, self.vectors, self.axes, self.top = ids, vectors, axes, top
        self.turned = vectors @ axes
        width = len(axes)
        self.steps = sorted({max(1, width // 8), max(1, width // 4), max(1, width // 2)}) if width else []
        self.rest = self._rest(self.turned)
        self.found = [np.zeros(0, np.int64)] * 3  # query row, score, vec_id
        self.least = np.full(len(ids), -np.inf)  # the score to reach

    def _rest(self, turned: np.ndarray) -> np.ndarray:
        """Length of what is left of each vector: whole, and after each step."""
        return np.stack([np.sqrt((turned[:, i:] ** 2).sum(axis=1)) for i in [0, *self.steps]])

    def offer(self, ids: np.ndarray, vectors: np.ndarray) -> bool:
        """Compare all queries with the next candidates; False if shorter ones can't matter any more."""
        turned = vectors @ self.axes
        rest = self._rest(turned)
        slack = 1e-9 * np.outer(self.rest[0], rest[0]) + 1e-9  # for rounding in the sums
        open_ = np.flatnonzero(self.rest[0] * rest[0].max(initial=0) * (1 + 1e-9) + 1e-9 >= self.least)
        if not len(open_):
            return False
        q, c = np.nonzero(np.outer(self.rest[0][open_], rest[0]) + slack[open_] >= self.least[open_, None])
        q = open_[q]
        before = 0
        if np.isfinite(self.least[open_]).all():
            partial = np.zeros(len(q))
            for k, upto in enumerate(self.steps, 1):
                if len(q) > len(self.ids) * len(ids) // 8:  # most pairs are left: one product for all
                    partial = (self.turned[:, :upto] @ turned[:, :upto].T)[q, c]
                else:
                    partial = partial + np.einsum("ij,ij->i", self.turned[q, before:upto], turned[c, before:upto])
                before = upto
                left = partial + self.rest[k][q] * rest[k][c] + slack[q, c] >= self.least[q]
                q, c, partial = q[left], c[left], partial[left]
        other = self.ids[q] != ids[c]
        q, c = q[other], c[other]
        if len(q) > len(self.ids) * len(ids) // 8 and self.rest[0].max() * rest[0].max() < EXACT:
            score = (self.vectors.astype(np.float64) @ vectors.T.astype(np.float64))[q, c].astype(np.int64)
        else:
            score = np.concatenate([np.zeros(0, np.int64)] + [
                np.einsum("ij,ij->i", self.vectors[q[i:i + 65536]], vectors[c[i:i + 65536]])
                for i in range(0, len(q), 65536)])
        good = score >= self.least[q]
        self._keep(q[good], score[good], ids[c[good]])
        return True

    def _keep(self, q: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        q, score, ids = (np.concatenate(x) for x in zip(self.found, (q, score, ids)))
        order = np.lexsort((ids, -score, q))
        q, score, ids = q[order], score[order], ids[order]
        place = np.arange(len(q)) - np.searchsorted(q, q)
        best = place < self.top
        self.found = [q[best], score[best], ids[best]]
        last = place[best] == self.top - 1
        self.least[q[best][last]] = score[best][last]


def top_products(queries: DataFrame, candidates: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` candidates with the highest inner product for each query.

    Both sides hold ``vec_id``, ``v`` and ``length`` as ``scaled_vectors`` gives
    them.  A query isn't its own candidate.  Equal scores go to the smaller
    ``vec_id``; a query with fewer candidates has fewer rows.  Of vectors of
    unequal width the shorter counts as filled up with zeros.  Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``.
    """
    size = candidates.agg(F.count("*").alias("n"), F.max(F.size("v")).alias("width")).first()
    asked = queries.agg(F.count("*").alias("n"), F.max(F.size("v")).alias("width")).first()
    width = max(size["width"] or 0, asked["width"] or 0)
    blocks, lanes = -(-asked["n"] // BLOCK) or 1, -(-size["n"] // LANE) or 1
    axes = principal_axes(candidates, width)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, held, block, going = None, [], None, True

        def result() -> Iterator[pa.RecordBatch]:
            if block:
                q, score, ids = block.found
                yield pa.record_batch([block.ids[q], ids, score], names=["query_id", "vec_id", "score"])

        for batch in batches:
            keys = np.stack([np.asarray(batch.column(i)) for i in range(3)])  # block, lane, candidate or not
            cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
            for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
                ids, vectors = np.asarray(batch.column(3))[a:b], _matrix(batch.column(4).slice(a, b - a), width)
                if tuple(keys[:2, a]) != task:
                    yield from result()
                    task, held, block, going = tuple(keys[:2, a]), [], None, True
                if not keys[2, a]:
                    held.append((ids, vectors))
                    continue
                if held:
                    block, held = Block(*(np.concatenate(x) for x in zip(*held)), axes, top), []
                for i in range(0, b - a, STRIP):
                    going = going and block is not None and block.offer(ids[i:i + STRIP], vectors[i:i + STRIP])
        yield from result()

    def dealt(rows: DataFrame, kind: int, block, lane) -> DataFrame:
        return rows.select(block.cast("long").alias("block"), lane.cast("long").alias("lane"),
                           F.lit(kind).cast("long").alias("kind"), "vec_id", "v", (-F.col("length")).alias("order"))

    own = F.xxhash64("vec_id")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asks = dealt(queries.withColumn("at", every(lanes)), 0, F.pmod(own, F.lit(blocks)), F.col("at"))
    offers = dealt(candidates.withColumn("at", every(blocks)), 1, F.col("at"), F.pmod(own, F.lit(lanes)))
    lanes_of_blocks = asks.unionByName(offers).repartition("block", "lane").sortWithinPartitions(
        "block", "lane", "kind", "order", "vec_id").drop("order")
    found = lanes_of_blocks.mapInArrow(run, "query_id long, vec_id long, score long")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every fiftieth embedding, the five others with the highest inner product."""
    vectors = scaled_vectors(read_table(spark, sf_dir, "embeddings").select("vec_id", "embedding"))
    return top_products(vectors.where(F.col("vec_id") % 50 == 0), vectors)
