"""Text quality scores from a support vector machine on naive Bayes features.

A text is described by which n-grams occur in it, in two forms.  N-grams of whole
words show what it says.  N-grams of words reduced to their last two bytes, case
kept, and whether they repeat the word before, show shouting, markup, tables and
loops in any language, also in words that no example holds.  Every n-gram indicator is
scaled by the log ratio of its frequency in good and in bad texts, and a linear
classifier with hinge loss is fitted on the scaled indicators by dual coordinate
descent.  A logistic curve over held-back examples turns its margins into
probabilities.

The model is fitted on a bounded sample of labelled documents; it then scores
every document in one pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlane.llm.text import CASED, slices, word_ids
from starlane.session import read_table

FORM_BUCKETS = 1 << 16  # n-grams of word endings
WORD_BUCKETS = 1 << 22  # n-grams of whole words; about as many as ``SAMPLE`` documents hold
BUCKETS = FORM_BUCKETS + WORD_BUCKETS
LONGEST = 3  # words in an n-gram
SAMPLE = 8_000  # most labelled documents that a model is fitted on
GOOD = 0.3  # least score of a text that counts as good


class Model(NamedTuple):
    """Weight of each n-gram bucket, intercept, and the logistic curve's slope and shift."""

    weights: np.ndarray
    bias: float
    slope: float
    shift: float

    def score(self, sums: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        margin = sums / np.sqrt(np.maximum(sizes, 1)) + self.bias
        return 1 / (1 + np.exp(-np.clip(self.slope * margin + self.shift, -500, 500)))


def _indicators(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-gram buckets of each text: text numbers and buckets, in order of text."""
    words = word_ids(texts, CASED)
    doc = np.repeat(np.arange(len(texts)), words.counts)
    again = np.concatenate([[False], (words.ids[1:] == words.ids[:-1]) & (doc[1:] == doc[:-1])])[:len(doc)]
    sign = words.endings.astype(np.uint64) + np.uint64(1 << 16) * again.astype(np.uint64) + np.uint64(1)
    keys = []
    for tokens, first, size in ((sign, 0, FORM_BUCKETS), (words.ids, FORM_BUCKETS, WORD_BUCKETS)):
        gram = np.zeros(len(doc), np.uint64)
        for n in range(min(LONGEST, len(doc))):
            gram = (gram[:len(doc) - n] + tokens[n:]) * np.uint64(0x9E3779B97F4A7C15)
            gram ^= gram >> np.uint64(29)
            whole = doc[n:] == doc[:len(doc) - n]
            keys.append((doc[n:] * BUCKETS + first + (gram & np.uint64(size - 1)).astype(np.int64))[whole])
    keys = np.unique(np.concatenate(keys)) if keys else np.zeros(0, np.int64)
    return keys // BUCKETS, keys % BUCKETS


def _examples(docs: DataFrame) -> tuple[np.ndarray, list[np.ndarray]]:
    """Labels and n-gram buckets of the sampled documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(1)):
                doc, bucket = _indicators(batch.column(1).slice(a, b - a))
                ends = np.searchsorted(doc, np.arange(b - a + 1))
                rows = [bucket[i:j].astype(np.int32).tobytes() for i, j in zip(ends[:-1], ends[1:])]
                yield pa.record_batch([batch.column(0).slice(a, b - a), pa.array(rows, pa.binary())],
                                      names=["label", "buckets"])

    rows = docs.mapInArrow(run, "label int, buckets binary").toPandas().sort_values(["label", "buckets"])
    rows = rows.sample(frac=1, random_state=1)  # any order of arrival gives the same model
    return rows["label"].to_numpy(dtype=np.int64), [np.frombuffer(b, np.int32) for b in rows["buckets"]]


def _descend(x: list[np.ndarray], y: np.ndarray, ratio: np.ndarray, penalty: float = 1.0,
             rounds: int = 12) -> tuple[np.ndarray, float]:
    """Dual coordinate descent for squared hinge loss over indicators scaled by ``ratio``."""
    values = [ratio[i] / np.sqrt(max(len(i), 1)) for i in x]
    norms = np.array([v @ v for v in values]) + 1 + 0.5 / penalty
    weights, bias, dual = np.zeros(BUCKETS), 0.0, np.zeros(len(x))
    order = np.random.default_rng(1)
    for _ in range(rounds):
        for i in order.permutation(len(x)):
            slope = y[i] * (weights[x[i]] @ values[i] + bias) - 1 + dual[i] * 0.5 / penalty
            new = max(dual[i] - slope / norms[i], 0.0)
            if new != dual[i]:
                weights[x[i]] += (new - dual[i]) * y[i] * values[i]
                bias += (new - dual[i]) * y[i]
                dual[i] = new
    return weights, bias


def _curve(margin: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve that fits labels to margins (Newton steps, smoothed targets)."""
    good = label.sum()
    target = np.where(label == 1, (good + 1) / (good + 2), 1 / (len(label) - good + 2))
    x, at = np.stack([margin, np.ones_like(margin)]), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(at @ x, -500, 500)))
        at = at + np.linalg.solve((x * (p * (1 - p) + 1e-9)) @ x.T + 1e-3 * np.eye(2), x @ (target - p) - 1e-3 * at)
    return float(at[0]), float(at[1])


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model:
    """Fit a model on at most ``sample`` labelled documents, chosen by a hash of their ids.

    ``labels`` holds ``doc_id`` and ``label`` (1 good, 0 bad).  Labels without
    a document are ignored; with labels of one kind only, every text gets
    that kind's smoothed share.
    """
    # At most ``sample`` rows of two numbers, so small enough for every task.
    chosen = labels.where(F.col("label").isNotNull()).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    examples = docs.join(F.broadcast(chosen.select("doc_id", F.col("label").cast("int").alias("label"))), "doc_id")
    label, x = _examples(examples.select("label", "text"))
    good = int(label.sum())
    if good in (0, len(label)):
        return Model(np.zeros(BUCKETS, np.float32), 0.0, 0.0, float(np.log((good + 1) / (len(label) - good + 1))))
    held = np.arange(len(x)) % 5 == 0
    if len(np.unique(label[~held])) < 2:
        held[:] = False
    counts = [np.bincount(np.concatenate([x[i] for i in np.flatnonzero(~held & (label == k))]), minlength=BUCKETS) + 1.0
              for k in (0, 1)]
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    weights, bias = _descend([x[i] for i in np.flatnonzero(~held)], label[~held] * 2 - 1, ratio)
    weights = weights * ratio
    used = np.flatnonzero(held if held.any() else ~held)
    margin = np.array([weights[x[i]].sum() / np.sqrt(max(len(x[i]), 1)) + bias for i in used])
    return Model(weights.astype(np.float32), bias, *_curve(margin, label[used]))


def score_quality(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every document; null and empty texts have no n-grams."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(1)):
                doc, bucket = _indicators(batch.column(1).slice(a, b - a))
                scores = model.score(np.bincount(doc, model.weights[bucket], b - a), np.bincount(doc, minlength=b - a))
                yield pa.record_batch([batch.column(0).slice(a, b - a), pa.array(scores)], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")


def held_out(doc_id: str = "doc_id") -> Column:
    """Documents whose labels are kept from training: a fifth, by their id."""
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(5)) == 0, F.lit(False))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document of the corpus, having learned from four fifths of the labels."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, sf_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    scores = score_quality(docs, fit(docs, labels.where(~held_out())))
    return scores.select("doc_id", held_out().alias("held_out"), "score",
                         F.when(F.col("score") >= GOOD, 1).otherwise(0).alias("predicted"))
