"""Hard negatives: for an anchor and a similar vector of its own label, almost as similar ones of other labels.

Similarity is the inner product.  To avoid most products, every vector is stored
with a one-bit code: it is turned by a random rotation, and the signs of its
coordinates are kept, with the vector's alignment (its length along the code) and
its residual (its length across it).  The product of an anchor with the code follows
from popcounts over the bit planes of the anchor's rounded coordinates.  That gives
an estimate, and by Cauchy-Schwarz the product of the two residuals bounds its
error, so a vector whose interval misses all scores still wanted is passed over
for certain.  The others are scored exactly, as integers.

Anchors are held in blocks of bounded size, and the other vectors stream past them
in lanes; each task has one lane and one block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlane.llm.tables import stored

POSITIVES, NEGATIVES = 5, 5
PERCENT = 80  # least score of a negative, in percent of the positive's
BLOCK_NUMBERS = 1 << 21  # coordinates of the anchors held by a task, about
LANE = 1 << 20  # most vectors that stream past a block, about
SHORT_LANE = 1 << 13  # no lane is made shorter than this for the sake of more tasks
PLANES = 6  # bits of an anchor's rounded coordinates
ANCHORS, OTHERS = 512, 2048  # compared at once
EXACT = 2.0 ** 53
SEED = 7


def labelled_vectors(rows: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id``, ``label`` and the vector ``v`` of floor(scale * x) for every component x.

    Leaves out rows without id, label or vector and those with a null or
    non-finite component.  Of rows that share an id, the one with the smallest
    label and vector stays.  ``label`` is any number.
    """
    good = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(good, F.lit(False)))
    found = whole.select("vec_id", F.struct(
        F.col("label").cast("long").alias("label"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("v")).alias("row"))
    return found.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*")


def rotation(width: int) -> np.ndarray:
    """The random rotation that all codes share."""
    return np.linalg.qr(np.random.default_rng(SEED).normal(size=(width, width)))[0]


def _matrix(column: pa.ListArray, width: int) -> np.ndarray:
    """Vectors as rows; a shorter one is filled up with zeros."""
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < np.asarray(column.value_lengths())[:, None]] = np.asarray(column.flatten())
    return out


def _packed(bits: np.ndarray) -> np.ndarray:
    """Rows of bits as 64-bit words."""
    data = np.packbits(bits, axis=-1)
    return np.pad(data, [(0, 0)] * (data.ndim - 1) + [(0, -data.shape[-1] % 8)]).view(np.uint64)


def coded(vectors: DataFrame, width: int) -> DataFrame:
    """Add each vector's ``code``, ``along`` (its alignment with the code) and ``across`` (the residual)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = rotation(width)
        for batch in batches:
            turned = _matrix(batch.column(batch.schema.get_field_index("v")), width) @ turn
            code = _packed(turned > 0)
            along = np.abs(turned).sum(axis=1) / np.sqrt(max(width, 1))
            across = np.sqrt(np.maximum((turned ** 2).sum(axis=1) - along ** 2, 0))
            yield pa.record_batch([*batch.columns, pa.array([c.tobytes() for c in code], pa.binary()), along, across],
                                  names=[*batch.schema.names, "code", "along", "across"])

    return vectors.mapInArrow(run, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in vectors.schema)
                              + ", code binary, along double, across double")


class Block:
    """Anchors with ranges of scores, and the best vectors found so far in each range.

    Anchor i has the ranges ``starts[i]`` to ``starts[i + 1]``.
    """

    def __init__(self, labels: np.ndarray, ids: np.ndarray, vectors: np.ndarray, starts: np.ndarray,
                 low: np.ndarray, high: np.ndarray, top: int, same: bool):
        self.labels, self.ids, self.vectors, self.starts = labels, ids, vectors, starts
        self.low, self.high, self.top, self.same = low.copy(), high, top, same
        self.found = [np.zeros(0, np.int64)] * 3  # range, score, vec_id
        turned = vectors @ rotation(vectors.shape[1])
        self.length = np.sqrt((turned ** 2).sum(axis=1))
        least = turned.min(axis=1, initial=0)
        step = (turned.max(axis=1, initial=0) - least) / (2 ** PLANES - 1)
        step[step == 0] = 1
        level = np.rint((turned - least[:, None]) / step[:, None]).astype(np.uint8)
        rounded = least[:, None] + step[:, None] * level
        self.least, self.step, self.sum = least, step, rounded.sum(axis=1)
        self.rounding = np.sqrt(((turned - rounded) ** 2).sum(axis=1))
        self.planes = np.stack([_packed(level >> p & 1) for p in range(PLANES)])

    def intervals(self, a: slice, code: np.ndarray, along: np.ndarray, across: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bounds of the products of anchors ``a`` with vectors, from the vectors' codes alone."""
        weighted = np.zeros((len(self.ids[a]), len(code)))
        for p, plane in enumerate(self.planes[:, a]):
            for w in range(code.shape[1]):
                weighted += np.bitwise_count(plane[:, w, None] & code[None, :, w]) * float(1 << p)
        ones = np.bitwise_count(code).sum(axis=1)
        with_code = 2 * (self.least[a, None] * ones + self.step[a, None] * weighted) - self.sum[a, None]
        with_code /= np.sqrt(max(self.vectors.shape[1], 1))
        off = self.rounding[a, None]
        rest = np.sqrt(np.maximum(self.length[a, None] ** 2 - np.maximum(np.abs(with_code) - off, 0) ** 2, 0))
        slack = 1e-9 * self.length[a, None] * (along + across) + 1e-6  # for rounding in the sums
        middle, error = with_code * along, off * along + rest * across + slack
        return middle - error, middle + error

    def offer(self, labels: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
              code: np.ndarray, along: np.ndarray, across: np.ndarray) -> None:
        """Look through the next vectors for all anchors."""
        for i in range(0, len(self.ids), ANCHORS):
            a = slice(i, min(i + ANCHORS, len(self.ids)))
            few = self.starts[a.start:a.stop + 1]
            wanted = np.minimum.reduceat(self.low, few[:-1]), np.maximum.reduceat(self.high, few[:-1])
            least, most = self.intervals(a, code, along, across)
            near = (most >= wanted[0][:, None]) & (least <= wanted[1][:, None])
            near &= (self.labels[a, None] == labels) == self.same
            near &= self.ids[a, None] != ids
            q, c = np.nonzero(near)
            q += i
            if len(q) > near.size // 8 and self.length[a].max() * np.hypot(along, across).max() < EXACT / 2:
                whole = self.vectors[a].astype(np.float64) @ vectors.T.astype(np.float64)
                score = whole[q - i, c].astype(np.int64)
            else:
                score = np.concatenate([np.zeros(0, np.int64)] + [
                    np.einsum("ij,ij->i", self.vectors[q[k:k + 65536]], vectors[c[k:k + 65536]])
                    for k in range(0, len(q), 65536)])
            self._keep(q, score, ids[c])

    def _keep(self, q: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        """Put scores into the ranges that want them."""
        sizes = self.starts[q + 1] - self.starts[q]
        at = np.repeat(np.arange(len(q)), sizes)
        of = np.arange(len(at)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + self.starts[q][at]
        good = (score[at] >= self.low[of]) & (score[at] <= self.high[of])
        if not good.any():
            return
        of, score, ids = (np.concatenate(x) for x in zip(self.found, (of[good], score[at][good], ids[at][good])))
        order = np.lexsort((ids, -score, of))
        of, score, ids = of[order], score[order], ids[order]
        place = np.arange(len(of)) - np.searchsorted(of, of)
        best = place < self.top
        self.found = [of[best], score[best], ids[best]]
        full = place[best] == self.top - 1
        self.low[of[best][full]] = score[best][full]


def _search(asks: DataFrame, others: DataFrame, width: int, top: int, same: bool) -> DataFrame:
    """The ``top`` vectors of ``others`` for every range of ``asks``, with the asker's label or with another.

    ``asks`` has ``vec_id``, ``label``, ``v`` and ``ranges`` (``of``, ``low``,
    ``high``).  For the ``same`` label, only rows of one label are dealt out together.
    """
    part = (F.col("label") if same else F.lit(0).cast("long")).alias("part")
    asks, others = asks.select(part, "*"), others.select(part, "*")
    cores = others.sparkSession.sparkContext.defaultParallelism
    block = max(1, BLOCK_NUMBERS // max(width, 1))
    n = F.col("n_others")
    lanes = F.greatest(F.ceil(n / LANE), F.least(F.ceil(n / SHORT_LANE), F.lit(cores).cast("long")))
    counted = asks.select("part", F.lit(True).alias("asks")).unionByName(others.select("part", F.lit(False).alias("asks")))
    sizes = stored(counted.groupBy("part").agg(
        F.count_if("asks").alias("n_asks"), F.count_if(~F.col("asks")).alias("n_others")).where("n_asks > 0").select(
        "part", F.ceil(F.col("n_asks") / block).alias("blocks"), lanes.alias("lanes")), "negatives/sizes")
    if same:
        sized = lambda rows: rows.join(sizes, "part")
    else:
        whole = sizes.first() or {"blocks": 1, "lanes": 1}
        sized = lambda rows: rows.withColumns({c: F.lit(whole[c]).cast("long") for c in ("blocks", "lanes")})

    own, every = F.xxhash64("vec_id"), lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    held = sized(asks).select(
        "part", F.pmod(own, "blocks").alias("block"), every("lanes").alias("lane"), F.lit(0).alias("kind"),
        "vec_id", "label", "v", "ranges", *[F.lit(None).cast(t).alias(c) for c, t in
                                            (("code", "binary"), ("along", "double"), ("across", "double"))])
    passing = sized(others).select(
        "part", every("blocks").alias("block"), F.pmod(own, "lanes").alias("lane"), F.lit(1).alias("kind"),
        "vec_id", "label", "v", F.lit(None).cast(asks.schema["ranges"].dataType).alias("ranges"), "code", "along", "across")
    dealt = held.unionByName(passing).repartition("part", "block", "lane").sortWithinPartitions(
        "part", "block", "lane", "kind")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, waiting, block, names = None, [], None, None

        def result() -> Iterator[pa.RecordBatch]:
            if block:
                of, score, ids = block.found
                asker = np.searchsorted(block.starts, of, side="right") - 1
                yield pa.record_batch([pa.array(block.ids[asker]), names.take(pa.array(of)), pa.array(ids), pa.array(score)],
                                      names=["anchor_id", "of", "vec_id", "score"])

        for batch in batches:
            keys = np.stack([np.asarray(batch.column(i)) for i in range(4)])  # part, block, lane, kind
            cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
            for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
                if tuple(keys[:3, a]) != task:
                    yield from result()
                    task, waiting, block = tuple(keys[:3, a]), [], None
                rows = batch.slice(a, b - a)
                ids, labels = np.asarray(rows.column(4)), np.asarray(rows.column(5))
                vectors = _matrix(rows.column(6), width)
                if not keys[3, a]:
                    waiting.append((labels, ids, vectors, rows.column(7)))
                    continue
                if waiting:
                    *parts, lists = zip(*waiting)
                    ranges = pa.chunked_array(lists).combine_chunks()
                    flat, waiting = ranges.flatten(), []
                    names = flat.field(0)
                    starts = np.concatenate([[0], np.cumsum(np.asarray(ranges.value_lengths()))])
                    block = Block(*(np.concatenate(p) for p in parts), starts,
                                  np.asarray(flat.field(1)), np.asarray(flat.field(2)), top, same)
                if block:
                    code = np.frombuffer(b"".join(rows.column(8).to_pylist()), np.uint64).reshape(b - a, -1)
                    along, across = np.asarray(rows.column(9)), np.asarray(rows.column(10))
                    for i in range(0, b - a, OTHERS):
                        s = slice(i, i + OTHERS)
                        block.offer(labels[s], ids[s], vectors[s], code[s], along[s], across[s])
        yield from result()

    found = dealt.mapInArrow(run, "anchor_id long, of long, vec_id long, score long")
    place = F.row_number().over(Window.partitionBy("anchor_id", "of").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= top)


def hard_negatives(rows: DataFrame, anchors: Column | str, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   percent: int = PERCENT) -> DataFrame:
    """Hard negatives of the rows for which ``anchors`` holds, among all ``rows``.

    ``rows`` has ``vec_id``, ``label`` and ``embedding``; ``labelled_vectors``
    tells which take part.  An anchor's positives are the ``positives`` others
    of its label with the highest scores.  For each of them, the negatives are
    the ``negatives`` highest scores among vectors of other labels that are
    neither above the positive's score nor below ``percent`` percent of it.
    Equal scores go to the smaller ``vec_id``; where there are fewer, all are
    returned.  Of vectors of unequal width, the shorter counts as filled up with zeros.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.
    """
    vectors = stored(labelled_vectors(rows), "negatives/vectors")
    width = vectors.agg(F.max(F.size("v"))).first()[0] or 0
    vectors = stored(coded(vectors, width), "negatives/codes")
    chosen = vectors.where(anchors).select("vec_id", "label", "v")

    any_score = F.array(F.struct(F.lit(0).cast("long").alias("of"), F.lit(-2 ** 62).alias("low"), F.lit(2 ** 62).alias("high")))
    near = stored(_search(chosen.withColumn("ranges", any_score), vectors, width, positives, same=True),
                  "negatives/positives")

    score = F.col("score")
    least = F.ceil(score * percent / F.lit(100).cast("decimal(3,0)")).cast("long")
    ranges = near.groupBy("anchor_id").agg(F.collect_list(F.struct(
        F.col("vec_id").alias("of"), least.alias("low"), score.alias("high"))).alias("ranges"))  # one for each positive
    asks = chosen.join(ranges, chosen["vec_id"] == ranges["anchor_id"]).drop("anchor_id")
    found = _search(asks, vectors, width, negatives, same=False)
    pairs = near.select("anchor_id", F.col("vec_id").alias("positive_id"), score.alias("positive_score"))
    return found.select("anchor_id", F.col("of").alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"),
                        score.alias("negative_score")).join(pairs, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
