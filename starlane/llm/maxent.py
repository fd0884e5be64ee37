"""Language-model scores from a hashed maximum-entropy model.

The probability of a word is that of its class given the words before it, times
the word's share of its class.  The class factor is a softmax over hashed
features: the previous word, the previous two, and skips over one and two words.
The most frequent words are classes of their own; other words are classed by
their last two bytes, so a class needs no dictionary and new words have one too.
Word shares come from counts over all training texts.

Weights are trained by gradient updates: every task sums the gradient over its
documents, Spark adds those sums up, and the driver moves the weights, whose
number is fixed.  Each update uses another share of the training documents.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlane.llm.tables import stored
from starlane.llm.text import BLANK_SEPARATED, slices, word_ids
from starlane.session import read_table

OWN_CLASS, FORM_CLASSES = 16, 16  # most frequent words with a class each; classes of the others
CLASSES = OWN_CLASS + FORM_CLASSES
BUCKETS = 1 << 13  # hashed features
KNOWN = 1 << 17  # most frequent words whose counts every task holds; others are looked up by a join
UPDATES = 3
STEP = 1.0
TOKENS = 1 << 16  # scored at once
END = np.uint64(1)  # the end of a text, as a token
NONE = np.uint64(2)  # stands before the first token


class Stream(NamedTuple):
    """Tokens of some texts in order, each text with its end token."""

    ids: np.ndarray
    forms: np.ndarray
    doc: np.ndarray
    place: np.ndarray


def _streams(batch: pa.RecordBatch) -> Iterator[tuple[int, int, Stream]]:
    for a, b in slices(batch.column(1)):
        words = word_ids(batch.column(1).slice(a, b - a), BLANK_SEPARATED)
        doc = np.repeat(np.arange(b - a), words.counts + 1)
        place = np.arange(len(doc)) - np.repeat(np.cumsum(words.counts + 1) - words.counts - 1, words.counts + 1)
        word = place < words.counts[doc]
        ids, forms = np.full(len(doc), END), np.zeros(len(doc), np.int64)
        ids[word] = words.ids
        mixed = words.endings.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        forms[word] = (mixed >> np.uint64(40)) % np.uint64(FORM_CLASSES)
        yield a, b, Stream(ids, forms, doc, place)


def count_words(docs: DataFrame) -> DataFrame:
    """Occurrences of every token: ``word`` (its hash), ``form`` (its class by ending) and ``n``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, s in _streams(batch):
                ids, first, n = np.unique(s.ids, return_index=True, return_counts=True)
                yield pa.record_batch([ids.view(np.int64), s.forms[first], n], names=["word", "form", "n"])

    parts = docs.select("doc_id", "text").mapInArrow(run, "word long, form long, n long")
    return stored(parts.groupBy("word").agg(F.first("form").alias("form"), F.sum("n").alias("n")), "maxent/counts")


class Model:
    """Counts of frequent words, class priors and feature weights; its size doesn't depend on the corpus."""

    def __init__(self, counts: DataFrame):
        first = counts.orderBy(F.desc("n"), "word").limit(OWN_CLASS)
        # Frequent words by a threshold, so that no more than ``KNOWN`` rows ever reach the driver.
        level = F.floor(F.log2("n") * 16)
        sizes = counts.groupBy(level.alias("level")).count().toPandas().sort_values("level", ascending=False)
        levels = sizes["level"][sizes["count"].cumsum() <= KNOWN - OWN_CLASS]
        frequent = counts.where(level >= int(levels.min())) if len(levels) else counts.limit(0)
        top = pd.concat([first.toPandas(), frequent.toPandas()]).drop_duplicates("word").reset_index(drop=True)
        own = top["word"][:OWN_CLASS]
        order = np.argsort(top["word"].to_numpy().view(np.uint64))
        self.words = top["word"].to_numpy().view(np.uint64)[order]
        self.counts = top["n"].to_numpy(dtype=np.int64)[order]
        ranks = np.where(np.arange(len(top)) < OWN_CLASS, np.arange(len(top)), -1)
        self.own = ranks[order]
        by_form = {r["form"]: (r["n"], r["v"]) for r in counts.where(~F.col("word").isin(own.tolist())).groupBy(
            "form").agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect()}
        sizes = np.array([by_form.get(k, (0, 0)) for k in range(FORM_CLASSES)], dtype=np.float64).reshape(-1, 2)
        self.tokens = int(sizes[:, 0].sum() + top["n"][:OWN_CLASS].sum())
        self.distinct = int(sizes[:, 1].sum() + len(own))
        self.share = np.log(sizes.sum(axis=1) + 1)  # of a class with n tokens and v words, for (c + 1) / (n + v + 1)
        mass = np.zeros(CLASSES)
        mass[:len(own)] = top["n"][:OWN_CLASS]
        mass[OWN_CLASS:] = sizes[:, 0]
        self.prior = (mass + 1) / (mass.sum() + CLASSES)
        self.weights = np.zeros((BUCKETS, CLASSES), dtype=np.float32)

    def known(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each token: its count, or -1 if not among the frequent ones; its own class, or -1."""
        if not len(self.words):
            return np.full(len(ids), -1), np.full(len(ids), -1)
        at = np.minimum(np.searchsorted(self.words, ids), len(self.words) - 1)
        found = self.words[at] == ids
        return np.where(found, self.counts[at], -1), np.where(found, self.own[at], -1)

    def features(self, s: Stream) -> np.ndarray:
        """Buckets of each token's features, one row per kind."""
        back = [np.where(s.place >= k, np.concatenate([np.full(k, NONE), s.ids[:-k]])[:len(s.ids)], NONE)
                for k in (1, 2, 3)]
        kinds = [back[0], back[0] * np.uint64(0xC2B2AE3D27D4EB4F) + back[1], back[1], back[2]]
        shift = np.uint64(64 - (BUCKETS.bit_length() - 1))
        return np.stack([((x + np.uint64(i)) * np.uint64(0x9E3779B97F4A7C15) >> shift).astype(np.int64)
                         for i, x in enumerate(kinds)])

    def log_classes(self, buckets: np.ndarray) -> np.ndarray:
        """Log probability of every class for each token."""
        scores = np.tile(np.log(self.prior).astype(np.float32), (buckets.shape[1], 1))
        for kind in buckets:
            scores += self.weights[kind]
        scores -= scores.max(axis=1, keepdims=True)
        return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))


def _gradient(docs: DataFrame, model: Model) -> tuple[np.ndarray, np.ndarray]:
    """Observed minus expected classes by feature bucket, and each bucket's tokens, over all ``docs``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, seen = np.zeros(BUCKETS * CLASSES), np.zeros(BUCKETS)
        for batch in batches:
            for _, _, s in _streams(batch):
                _, own = model.known(s.ids)
                label, buckets = np.where(own >= 0, own, OWN_CLASS + s.forms), model.features(s)
                for i in range(0, len(label), TOKENS):
                    part = buckets[:, i:i + TOKENS]
                    error = -np.exp(model.log_classes(part))
                    error[np.arange(len(error)), label[i:i + TOKENS]] += 1
                    for kind in part:
                        cells = (kind[:, None] * CLASSES + np.arange(CLASSES)).ravel()
                        total += np.bincount(cells, error.ravel(), BUCKETS * CLASSES)
                        seen += np.bincount(kind, minlength=BUCKETS)
        used = np.flatnonzero(seen)
        rows = total.reshape(BUCKETS, CLASSES)[used].astype(np.float32)
        yield pa.record_batch([pa.array(used), pa.array(seen[used])] + [pa.array(c) for c in rows.T.copy()],
                              names=["bucket", "seen"] + [f"g{k}" for k in range(CLASSES)])

    schema = "bucket long, seen double, " + ", ".join(f"g{k} float" for k in range(CLASSES))
    sums = docs.select("doc_id", "text").mapInArrow(run, schema).groupBy("bucket").agg(
        F.sum("seen").alias("seen"), *[F.sum(f"g{k}").alias(f"g{k}") for k in range(CLASSES)]).toPandas()
    gradient, seen = np.zeros((BUCKETS, CLASSES)), np.zeros(BUCKETS)
    gradient[sums["bucket"]] = sums[[f"g{k}" for k in range(CLASSES)]].to_numpy()
    seen[sums["bucket"]] = sums["seen"]
    return gradient, seen


def train(docs: DataFrame, counts: DataFrame, updates: int = UPDATES) -> Model:
    """Fit the class factor by ``updates`` gradient steps, each over another share of ``docs``."""
    model = Model(counts)
    for turn in range(updates):
        share = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(updates)) == turn)
        gradient, seen = _gradient(share, model)
        # Scaled by the expected number of each class in a bucket, and shared among the kinds of features.
        move = gradient / (seen[:, None] * model.prior + 5)
        model.weights += (STEP / 4 * np.clip(move, -4, 4)).astype(np.float32)
    return model


def score_texts(docs: DataFrame, counts: DataFrame, model: Model) -> DataFrame:
    """Log10 probability of every text.

    Returns ``doc_id``, ``n_tokens`` (words and the end), ``n_known`` (tokens
    seen in training), ``base_score`` (add-one unigrams) and ``score`` (the
    model).  A null text is an empty one: just its end.  Each row of ``docs``
    gives a row.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, s in _streams(batch):
                n, own = model.known(s.ids)
                label, buckets = np.where(own >= 0, own, OWN_CLASS + s.forms), model.features(s)
                logs = np.empty(len(label))
                for i in range(0, len(label), TOKENS):
                    here = label[i:i + TOKENS]
                    logs[i:i + TOKENS] = model.log_classes(buckets[:, i:i + TOKENS])[np.arange(len(here)), here]
                shared = own < 0  # a word with its own class has all of it
                logs -= np.where(shared, model.share[s.forms], 0)
                found = n >= 0
                word = np.log(np.maximum(n, 0) + 1.0)
                total = lambda x: np.bincount(s.doc, x, b - a)
                rare, sizes = s.ids[~found].view(np.int64), np.bincount(s.doc[~found], minlength=b - a)
                offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                row = (uuid.uuid4().int >> 66) + np.arange(b - a)
                yield pa.record_batch([
                    pa.array(row), batch.column(0).slice(a, b - a), pa.array(np.bincount(s.doc, minlength=b - a)),
                    pa.array(total(found).astype(np.int64)), pa.array(total(word)),
                    pa.array(total(logs + np.where(shared, word, 0))), pa.ListArray.from_arrays(offsets, pa.array(rare))],
                    names=["row", "doc_id", "n_tokens", "n_known", "word_log", "model_log", "rare"])

    local = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "row long, doc_id long, n_tokens long, n_known long, word_log double, model_log double, rare array<long>"),
        "maxent/local")
    rare = local.select("row", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word")
    rare = rare.groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log(F.col("n") + 1.0)).alias("rest"))
    ten = float(np.log(10))
    rest, more = F.coalesce("rest", F.lit(0.0)), F.coalesce("more", F.lit(0))
    total = float(np.log(model.tokens + model.distinct + 1))
    return local.drop("rare").join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + more).alias("n_known"),
        ((F.col("word_log") + rest - F.col("n_tokens") * total) / ten).alias("base_score"),
        ((F.col("model_log") + rest) / ten).alias("score"))


def held_out(doc_id: str = "doc_id") -> Column:
    """Documents kept from training: a seventh, by their id."""
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(7)) == 2, F.lit(False))


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document of the corpus with a model trained on six sevenths of it."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    training = docs.where(~held_out())
    counts = count_words(training)
    model = train(training, counts)
    scores = score_texts(docs, counts, model)
    return scores.select("doc_id", held_out().alias("held_out"), "n_tokens", "n_known",
                         F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
