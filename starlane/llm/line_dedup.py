"""Removal of lines that many documents share, through levelled runs of line hashes.

The store keeps, for every long line seen, how many documents hold it and the
newest of them, as runs sorted by the line's hash.  Each batch of documents adds
one run; when a level is full its runs are merged into one run of the next level,
so a line's entries sit in few places however many batches have come.  Lines of a
batch then merge-anti-join the runs: what remains are lines that are rare, or
held by no newer document.

All steps are joins, aggregations and column expressions.  Counts are combined
before they are shuffled, and a line that a third of all documents share is one
entry of the store; on the other side of the join it is split at run time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlane.llm.tables import stored
from starlane.llm.text import BLANKS, ascii_lower
from starlane.session import read_table

MIN_CHARS, MIN_DOCS = 40, 5


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _trimmed(line: Column) -> Column:
    return F.btrim(line, F.lit(BLANKS))


class LineRuns:
    """Levelled store of line hashes: sorted runs of (h1, h2, docs, newest).

    ``fanout`` runs of one level are merged into a run of the next.
    """

    def __init__(self, fanout: int = 4):
        self.fanout = fanout
        self.levels: list[list[DataFrame]] = []

    def add(self, lines: DataFrame) -> None:
        """Add a batch of lines (``doc_id``, ``h1``, ``h2``); a document's lines come in one batch."""
        once = lines.groupBy("h1", "h2", "doc_id").agg(F.lit(1).alias("n"))
        run = once.groupBy("h1", "h2").agg(F.sum("n").alias("docs"), F.max("doc_id").alias("newest"))
        self._push(0, run)

    def _push(self, level: int, run: DataFrame) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(stored(run.sortWithinPartitions("h1", "h2"), f"line_runs/level{level}"))
        if len(self.levels[level]) == self.fanout:
            full, self.levels[level] = self.levels[level], []
            self._push(level + 1, self._merged(full))

    @staticmethod
    def _merged(runs: list[DataFrame]) -> DataFrame:
        rows = runs[0]
        for run in runs[1:]:
            rows = rows.unionByName(run)
        return rows.groupBy("h1", "h2").agg(F.sum("docs").alias("docs"), F.max("newest").alias("newest"))

    def shared(self, min_docs: int) -> DataFrame:
        """Lines held by at least ``min_docs`` documents, with the newest holder."""
        common = self._merged([r for level in self.levels for r in level]).where(F.col("docs") >= min_docs)
        return stored(common.sortWithinPartitions("h1", "h2"), "line_runs/shared")

    def surviving(self, lines: DataFrame, min_docs: int) -> DataFrame:
        """Lines that are not shared, or whose newest holder is their own document."""
        a, b = lines.alias("a"), self.shared(min_docs).alias("b")
        return a.join(b, (F.col("a.h1") == F.col("b.h1")) & (F.col("a.h2") == F.col("b.h2"))
                      & (F.col("a.doc_id") < F.col("b.newest")), "left_anti")


def keyed_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Every line of at least ``min_chars`` characters: its document, position and 128-bit key hash."""
    lines = docs.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull()).select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(_lines(F.col("text"))).alias("pos", "line"))
    key = _trimmed(F.col("line"))
    return (lines.where(F.char_length(key) >= min_chars).withColumn("line", ascii_lower(key))
            .select("doc_id", "text_hash", "pos", F.xxhash64("line").alias("h1"),
                    F.xxhash64(F.lit(1), "line").alias("h2")))


def dedup_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS,
                batches: int = 4, fanout: int = 4) -> DataFrame:
    """Drop shared lines from every document but the newest (largest ``doc_id``) that holds them.

    A line's key is the line without blanks at its ends, A-Z in lower case;
    keys of at least ``min_chars`` characters in at least ``min_docs``
    documents are shared.  Returns the columns of ``docs`` with the remaining
    lines as ``text``, plus ``n_lines`` (before) and ``n_dropped``.  A null
    text counts as one empty line and stays null; a document without an id
    keeps all its lines; repeated rows get equal results.
    """
    lines = stored(keyed_lines(docs, min_chars)
                   .withColumn("batch", F.pmod(F.xxhash64("doc_id"), F.lit(batches)).cast("int")),
                   "lines", partition_by="batch")
    runs = LineRuns(fanout)
    for batch in range(batches):
        runs.add(lines.where(F.col("batch") == batch))
    kept = (runs.surviving(lines, min_docs).groupBy("doc_id", "text_hash")
            .agg(F.collect_set("pos").alias("__long")))
    joined = (docs.join(kept, (docs["doc_id"] == kept["doc_id"]) & (F.xxhash64(docs["text"]) == kept["text_hash"]), "left")
              .select(*[docs[c] for c in docs.columns if c not in ("n_lines", "n_dropped")],
                      kept["__long"], _lines(docs["text"]).alias("__lines")))
    short = F.filter(F.transform("__lines", lambda line, i: F.when(F.char_length(_trimmed(line)) < min_chars, i)),
                     lambda i: i.isNotNull())
    every = F.sequence(F.lit(0), F.size("__lines") - 1)
    order = F.when(F.col("doc_id").isNull(), every).otherwise(
        F.sort_array(F.concat(short, F.coalesce("__long", F.array().cast("array<int>")))))
    out = joined.withColumn("__order", order)
    text = F.when(F.col("text").isNotNull(),
                  F.array_join(F.transform("__order", lambda i: F.get("__lines", i)), "\n"))
    return (out.withColumn("text", text)
            .withColumn("n_lines", F.size("__lines").cast("long"))
            .withColumn("n_dropped", (F.size("__lines") - F.size("__order")).cast("long"))
            .drop("__long", "__lines", "__order"))


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document of the corpus: lines, lines dropped as shared, and a digest of what is kept."""
    kept = dedup_lines(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped",
                       F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))
