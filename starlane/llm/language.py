"""Language identification with piece probabilities summed over all segmentations.

Every language has a unigram model over one fixed public vocabulary of word
pieces.  A word can be cut into pieces in many ways; a forward pass adds up the
probabilities of all of them, so a text's score doesn't hang on one segmentation.
Piece probabilities come from a bounded sample of labelled texts per language.

Scoring is one pass without a shuffle.  Words repeat, so each task keeps the
scores of words within a fixed limit; when it is reached, those met in one text only go.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlane.llm.text import slices
from starlane.llm.vocabulary import SPACE, Vocabulary, read_vocabulary
from starlane.session import read_table

SAMPLE = 1_000  # labelled texts per language that the model learns from, about
SMOOTHING = 0.1
LONGEST = 32  # characters in a piece; longer pieces are not used
CACHED = 200_000  # words whose scores a task keeps
UNKNOWN = "und"


class Model:
    """Log prior of each language, and the probability of every piece in it (row 0: any other character)."""

    def __init__(self, languages: list[str], priors: np.ndarray, pieces: list[str], counts: np.ndarray):
        self.languages, self.pieces = languages, pieces
        self.priors = np.log(priors)
        self.probabilities = (counts + SMOOTHING) / (counts.sum(axis=0) + SMOOTHING * len(counts))


class Scorer:
    """Scores words in every language of a model; made anew in each task."""

    def __init__(self, model: Model, cached: int = CACHED):
        self.model, self.cached, self.rows = model, cached, {}
        self.logs = np.zeros((0, len(model.languages)))
        self.uses = np.zeros(0, np.int64)
        self.pieces = ahocorasick.Automaton()
        for i, piece in enumerate(model.pieces):
            if i and len(piece) <= LONGEST:
                self.pieces.add_word(piece, i * (LONGEST + 1) + len(piece))
        self.pieces.make_automaton()

    def forward(self, words: list[str]) -> np.ndarray:
        """Log probability of each word in each language, over all its segmentations.

        All words advance together, one character at a time.  After every
        ``LONGEST`` characters the sums that later pieces can build on are
        scaled by the newest one, so that no word is too long for them.
        """
        parts = [SPACE + word for word in words]
        sizes = np.array([len(p) for p in parts])
        ends = np.cumsum(sizes + 1) - 1  # each word is followed by a line break, which no piece holds
        starts = ends - sizes
        found = np.fromiter(chain.from_iterable(self.pieces.iter("\n".join(parts))), np.int64).reshape(-1, 2)
        stop, piece, size = found[:, 0] + 1, found[:, 1] // (LONGEST + 1), found[:, 1] % (LONGEST + 1)
        single = np.zeros(ends[-1] + 1, dtype=bool)
        single[stop[size == 1]] = True
        single[starts] = True  # a word's start is no character's end
        other = np.flatnonzero(~single)
        stop, piece = np.concatenate([stop, other]), np.concatenate([piece, np.zeros_like(other)])
        start = stop - np.concatenate([size, np.ones_like(other)])
        depth = stop - np.repeat(starts, sizes + 1)[stop]
        order = np.lexsort((stop, depth))
        stop, start, piece = stop[order], start[order], piece[order]
        bounds = np.searchsorted(depth[order], np.arange(1, sizes.max() + 2))
        alpha = np.zeros((ends[-1] + 1, len(self.model.languages)))
        alpha[starts] = 1
        scaled = np.zeros((len(words), len(self.model.languages)))
        for at, (a, b) in enumerate(zip(bounds[:-1], bounds[1:]), 1):
            first = np.flatnonzero(np.concatenate([[True], stop[a + 1:b] != stop[a:b - 1]]))
            alpha[stop[a:b][first]] = np.add.reduceat(
                alpha[start[a:b]] * self.model.probabilities[piece[a:b]], first, axis=0)
            if at % LONGEST == 0:
                longer = np.flatnonzero(sizes > at)
                newest = alpha[starts[longer] + at]
                scaled[longer] += np.log(newest)
                alpha[starts[longer, None] + np.arange(at - LONGEST + 1, at + 1)] /= newest[:, None]
        return np.log(alpha[ends]) + scaled

    def _make_room(self) -> None:
        """Forget words met in only one text since the last time, and all but the most used half of a full cache."""
        order = np.argsort(-self.uses, kind="stable")[:self.cached // 2]
        keep = np.sort(order[self.uses[order] > 1])
        place = np.full(len(self.uses), -1)
        place[keep] = np.arange(len(keep))
        self.rows = {w: k for w, k in zip(self.rows, place.tolist()) if k >= 0}
        self.logs, self.uses = self.logs[keep], np.ones(len(keep), np.int64)

    def texts(self, texts: list[str]) -> np.ndarray:
        """Log probability of each text in each language."""
        if len(self.rows) > self.cached:
            self._make_room()
        rows, split = self.rows, [t.lower().split() for t in texts]
        new = list(dict.fromkeys(w for words in split for w in words if w not in rows))
        for i in range(0, len(new), 20_000):
            part = new[i:i + 20_000]
            rows.update(zip(part, range(len(rows), len(rows) + len(part))))
            self.logs = np.concatenate([self.logs, self.forward(part)])
        self.uses = np.concatenate([self.uses, np.zeros(len(new), np.int64)])
        sums = np.zeros((len(texts), len(self.model.languages)))
        for i, words in enumerate(split):
            if words:
                at = np.fromiter(map(rows.__getitem__, words), np.int64, len(words))
                self.uses[at] += 1
                sums[i] = self.logs[at].sum(axis=0)
        return sums


def learn(docs: DataFrame, vocabulary: Vocabulary, sample: int = SAMPLE) -> Model:
    """Learn from ``text`` and ``lang`` of about ``sample`` documents per language, chosen by a hash of their ids."""
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}  # a row per language
    languages = sorted(sizes)
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, sample / sizes[k]))]) if languages else None
    proto, others = vocabulary.proto, frozenset(vocabulary.bytes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = sentencepiece.SentencePieceProcessor(model_proto=proto)
        for batch in batches:
            langs = np.array(batch.column(0).to_pylist())
            texts = [" ".join(t.lower().split()) for t in batch.column(1).to_pylist()]
            for lang in np.unique(langs):
                ids = np.concatenate([np.zeros(0, np.int64)] + encoder.encode(
                    [texts[i] for i in np.flatnonzero(langs == lang)], num_threads=1))
                piece, n = np.unique(ids.astype(np.int64), return_counts=True)
                yield pa.record_batch([pa.array([str(lang)] * len(piece), pa.string()), piece, n],
                                      names=["lang", "piece", "n"])

    pieces = [""] + [p for p in vocabulary.pieces if p in vocabulary.rank]
    row = {p: i for i, p in enumerate(pieces)}
    counts = np.zeros((len(pieces), len(languages)))
    if languages:
        pick = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.element_at(share, F.col("lang")) * 1_000_000
        found = labelled.where(pick).select("lang", "text").mapInArrow(run, "lang string, piece long, n long")
        for r in found.groupBy("lang", "piece").agg(F.sum("n").alias("n")).toPandas().itertuples():
            at = 0 if r.piece in others else row.get(vocabulary.pieces[r.piece], 0)
            counts[at, languages.index(r.lang)] += r.n
    total = sum(sizes.values())
    return Model(languages, np.array([sizes[k] / total for k in languages]), pieces, counts)


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """Add the most likely language of every text.

    Returns the columns of ``docs`` with ``lang_pred`` and ``lang_score``, the
    language's posterior probability.  A text that is null or has no letter,
    and any text if no language was learned, is ``und`` with score 0.
    """
    names = [c for c in docs.columns if c not in ("lang_pred", "lang_score")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(model)
        for batch in batches:
            for a, b in slices(batch.column(names.index("text"))):
                part = batch.slice(a, b - a)
                texts = [t or "" for t in part.column(names.index("text")).to_pylist()]
                langs, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
                known = [i for i, t in enumerate(texts) if model.languages and any(map(str.isalpha, t))]
                if known:
                    logs = scorer.texts([texts[i] for i in known]) + model.priors
                    best = logs.argmax(axis=1)
                    scores[known] = 1 / np.exp(logs - logs.max(axis=1, keepdims=True)).sum(axis=1)
                    for i, k in zip(known, best):
                        langs[i] = model.languages[k]
                yield pa.record_batch([*part.columns, pa.array(langs, pa.string()), pa.array(scores)],
                                      names=[*names, "lang_pred", "lang_score"])

    frame = docs.select(*names)
    return frame.mapInArrow(run, frame.withColumns({
        "lang_pred": F.lit(None).cast("string"), "lang_score": F.lit(None).cast("double")}).schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """Documents whose language labels are kept from training: a quarter, by their id."""
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document of the corpus, learned from three quarters of the labels."""
    docs = read_table(spark, sf_dir, "documents")
    model = learn(docs.where(~held_out()).select("doc_id", "lang", "text"), read_vocabulary())
    return identify(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))
