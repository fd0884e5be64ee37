"""Benchmark decontamination through a positional inverted index of the corpus.

The index is a stored table.  Each row covers some consecutive documents and
lists, for every term in them, the word positions where it stands, so index and
search spread over documents and no term's list is gathered in one place.  A
search takes phrases of the benchmark in blocks of bounded size: in each row it
starts from the phrase's rarest term there and intersects the lists of the next
rarest ones, shifted by their offsets, until no position is left or all agree.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlane.llm.tables import stored
from starlane.llm.text import ALPHANUMERIC, slices, word_ids
from starlane.session import read_table

WINDOW = 10
INDEX_BYTES = 2 << 20  # text behind one row of the index; a longer document has a row of its own
PHRASE_BYTES = 1 << 20  # benchmark text searched at once
DOCUMENT_ROWS = 2_000  # documents handed to a task at once
INDEX_ROWS = 4  # index rows handed to a task at once, each some megabytes

_INDEX = ("part string, doc_ids binary, no_id binary, doc_ends binary, terms binary, term_ends binary, positions binary")


def build_index(docs: DataFrame) -> DataFrame:
    """Store the postings of every word of ``docs`` (``doc_id``, ``text``) and return the index.

    Words are runs of letters and digits, A-Z in lower case, named by 64-bit hashes.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(1), INDEX_BYTES):
                ids = batch.column(0).slice(a, b - a)
                words = word_ids(batch.column(1).slice(a, b - a), ALPHANUMERIC)
                order = np.argsort(words.ids, kind="stable")
                ordered = words.ids[order]
                last = np.flatnonzero(np.append(ordered[1:] != ordered[:-1], True)) if len(ordered) else order
                columns = [np.asarray(pc.fill_null(ids, 0)), np.asarray(ids.is_null()), np.cumsum(words.counts),
                           ordered[last], (last + 1).astype(np.int32), order.astype(np.int32)]
                yield pa.record_batch([pa.array([uuid.uuid4().hex])] + [pa.array([c.tobytes()]) for c in columns],
                                      names=["part", "doc_ids", "no_id", "doc_ends", "terms", "term_ends", "positions"])

    return stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, _INDEX), "word_index",
                  batch_rows=DOCUMENT_ROWS)


def _phrase_blocks(phrases: DataFrame) -> DataFrame:
    """Benchmark items packed into rows of bounded size: their ids, word counts and word hashes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(1), PHRASE_BYTES):
                words = word_ids(batch.column(1).slice(a, b - a), ALPHANUMERIC)
                yield pa.record_batch([pa.array([batch.column(0).slice(a, b - a).to_pylist()], pa.list_(pa.string())),
                                       pa.array([words.counts.tobytes()]), pa.array([words.ids.tobytes()])],
                                      names=["items", "item_counts", "item_words"])

    return stored(phrases.select(F.col("item_id").cast("string"), "text").mapInArrow(
        run, "items array<string>, item_counts binary, item_words binary"), "phrases")


class Postings:
    """One row of the index: where each term stands in its documents."""

    def __init__(self, doc_ends: bytes, terms: bytes, term_ends: bytes, positions: bytes):
        self.doc_ends = np.frombuffer(doc_ends, np.int64)
        self.doc_starts = np.concatenate([[0], self.doc_ends[:-1]])
        self.terms, self.positions = np.frombuffer(terms, np.uint64), np.frombuffer(positions, np.int32)
        self.ends = np.frombuffer(term_ends, np.int32)
        self.starts = np.concatenate([np.zeros(1, np.int32), self.ends[:-1]])

    def rows_of(self, words: np.ndarray) -> np.ndarray:
        """Each word's row in the term table, or -1 if it doesn't occur."""
        if not len(self.terms):
            return np.full(len(words), -1)
        at = np.minimum(np.searchsorted(self.terms, words), len(self.terms) - 1)
        return np.where(self.terms[at] == words, at, -1)

    def find(self, rows: np.ndarray, slop: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Places of a phrase, given its terms' rows: start and end positions, clipped to the document.

        With ``slop`` every term may stand up to that many words from its place.
        """
        order = np.argsort((self.ends - self.starts)[rows], kind="stable")  # the rarest first
        first = order[0]
        here = self.positions[self.starts[rows[first]]:self.ends[rows[first]]].astype(np.int64)
        doc = np.searchsorted(self.doc_ends, here, side="right")
        low, high = self.doc_starts[doc], self.doc_ends[doc]
        for i in order[1:]:
            postings = self.positions[self.starts[rows[i]]:self.ends[rows[i]]]
            least, most = np.maximum(here + i - first - slop, low), np.minimum(here + i - first + slop, high - 1)
            at = np.searchsorted(postings, least)
            met = (least <= most) & (at < len(postings)) & (postings[np.minimum(at, len(postings) - 1)] <= most)
            here, low, high = here[met], low[met], high[met]
            if not len(here):
                break
        return np.maximum(here - first, low), np.minimum(here - first + len(rows), high)


def _search(postings: Postings, counts: np.ndarray, words: np.ndarray, window: int,
            slop: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All places where a window of an item occurs: item number, start, end."""
    rows = postings.rows_of(words)
    missing = np.concatenate([[0], np.cumsum(rows < 0)])
    ends = np.cumsum(counts)
    items = np.repeat(np.arange(len(counts)), np.where(counts > 0, np.maximum(counts - window + 1, 1), 0))
    order = np.arange(len(items)) - np.searchsorted(items, items)
    start = (ends - counts)[items] + order
    stop = np.minimum(start + window, ends[items])
    found = [(np.zeros(0, np.int64),) * 3]
    for i in np.flatnonzero(missing[start] == missing[stop]):
        a, b = postings.find(rows[start[i]:stop[i]], slop)
        if len(a):
            found.append((np.full(len(a), items[i]), a, b))
    return tuple(np.concatenate(x) for x in zip(*found))


def find_phrases(index: DataFrame, phrases: DataFrame, window: int = WINDOW, slop: int = 0) -> DataFrame:
    """Find every window of ``window`` words of the phrases (``item_id``, ``text``) in the indexed documents.

    A shorter item is one window; one without words has none.  ``slop`` = 0
    finds exact phrases, more finds words near their places.  Returns a row for
    every indexed document: ``doc_id``, ``n_words``, ``items`` (ids of the items
    found, as strings, no repeats, unordered) and ``n_hit`` (words inside any
    place found, each counted once).
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part, ids, no_id, doc_ends, terms, term_ends, positions, names, counts, words = (
                    c[row].as_py() for c in batch.columns)
                postings = Postings(doc_ends, terms, term_ends, positions)
                item, a, b = _search(postings, np.frombuffer(counts, np.int64), np.frombuffer(words, np.uint64),
                                     window, slop)
                n = len(postings.doc_ends)
                doc = np.searchsorted(postings.doc_ends, a, side="right")
                cover = np.zeros(int(postings.doc_ends[-1]) + 1 if n else 1, np.int64)
                np.add.at(cover, a, 1)
                np.add.at(cover, b, -1)
                hit = np.flatnonzero(np.cumsum(cover) > 0)
                hit_ends = np.searchsorted(hit, postings.doc_ends)
                pairs = np.unique(np.stack([doc, item]), axis=1)
                pair_ends = np.searchsorted(pairs[0], np.arange(n), side="right")
                offsets = lambda ends: pa.array(np.concatenate([[0], ends]).astype(np.int32))
                yield pa.record_batch([
                    pa.array([part] * n, pa.string()), pa.array(np.arange(n)),
                    pa.array(np.frombuffer(ids, np.int64), mask=np.frombuffer(no_id, bool)),
                    pa.array(postings.doc_ends - postings.doc_starts),
                    pa.ListArray.from_arrays(offsets(pair_ends), pa.array([names[i] for i in pairs[1]], pa.string())),
                    pa.ListArray.from_arrays(offsets(hit_ends), pa.array(hit))],
                    names=["part", "place", "doc_id", "n_words", "items", "hits"])

    blocks = _phrase_blocks(phrases)
    if blocks.isEmpty():  # documents still get their counts
        blocks = phrases.sparkSession.createDataFrame([([], b"", b"")], blocks.schema)
    # The stated phrases, in blocks of bounded size, meet every row of the index.
    found = stored(index.crossJoin(blocks).mapInArrow(
        run, "part string, place long, doc_id long, n_words long, items array<string>, hits array<long>"),
        "places", batch_rows=INDEX_ROWS)
    return found.groupBy("part", "place").agg(
        F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"),
        F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"),
        F.size(F.array_distinct(F.flatten(F.collect_list("hits")))).cast("long").alias("n_hit")).drop("part", "place")


def contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document of the corpus, the benchmark items it holds passages of."""
    found = find_phrases(build_index(read_table(spark, sf_dir, "documents")), read_table(spark, sf_dir, "benchmark"))
    items = F.array_sort(F.filter("items", lambda x: x.isNotNull()))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))
