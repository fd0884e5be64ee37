"""Near-duplicate documents by an inverted join over MinHash signatures.

A document's set is its distinct word shingles.  Each coordinate of its signature is
the least value of one hash function over the set, so two documents agree in a
coordinate with a chance equal to their similarity (intersection over union).
Documents are posted under the values of a few leading coordinates.  Within each
posting list, collisions of whole signatures are counted, and pairs that reach a
threshold link their documents into candidate groups; pairs whose first half leaves
the threshold out of reach are skipped.  Inside the candidate groups, links are then
confirmed on the full sets.

Documents with equal sets are one entry throughout.  A list or group reports each
document's link to its root, not all pairs, and a large one is dealt out in pairs of
parts, so a popular passage or a large group of copies is the work of many tasks.

A pair at the least similarity of 0.85 shares no leading coordinate with a chance of
about 1e-10, and misses the threshold with one of about 1e-8.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlane.llm.components import components, merge
from starlane.llm.tables import stored
from starlane.llm.text import BLANK_SEPARATED, slices, word_ids
from starlane.session import read_table

SHINGLE = 5
PERCENT = 85  # least similarity of linked documents
COORDINATES, POSTED, MATCHES = 64, 12, 36
MOST_POSTED = 2_048  # documents of one posting list compared in one piece
MOST_SHINGLES = 1 << 19  # shingles of one candidate group compared in one piece
TEXT_ROWS = 1_000  # texts handed to a task at once
MIX = np.uint64(0xFF51AFD7ED558CCD)

_random = np.random.default_rng(13)
FACTORS = _random.integers(1 << 62, size=COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
SHIFTS = _random.integers(1 << 63, size=COORDINATES, dtype=np.uint64)


def _mixed(parts: list[np.ndarray | np.uint64]) -> np.ndarray:
    """One hash of several numbers in order."""
    whole = parts[0]
    for part in parts[1:]:
        whole = (whole ^ part) * MIX
        whole = whole ^ (whole >> np.uint64(29))
    return whole


def shingle_sets(texts: pa.Array, shingle: int = SHINGLE) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text, as 64-bit hashes.

    A text with fewer words has its whole sequence as one shingle, one without
    words has none.
    """
    words = word_ids(texts, BLANK_SEPARATED)
    n = len(words.ids) - shingle + 1
    grams = _mixed([np.uint64(shingle), *(words.ids[i:n + i] for i in range(shingle))]) if n > 0 else words.ids[:0]
    end = 0
    for count in words.counts:
        start, end = end, end + count
        if count >= shingle:
            yield np.unique(grams[start:end - shingle + 1])
        elif count:
            yield _mixed([np.full(1, count, np.uint64), *words.ids[start:end]])
        else:
            yield grams[:0]


def signature(shingles: np.ndarray) -> np.ndarray:
    """The least value of each hash function over a set that isn't empty."""
    least = [((shingles[i:i + 4096, None] ^ SHIFTS) * FACTORS).min(axis=0) for i in range(0, len(shingles), 4096)]
    return np.min(least, axis=0)


def prints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``text_hash``, ``size`` of its set, the set's name (``node``, null for
    an empty one), the values it is ``posted`` under and the last byte of every coordinate (``bytes``)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(2)):
                size, node, posted, last = [], [], [], []
                for s in shingle_sets(batch.column(2).slice(a, b - a), shingle):
                    values = signature(s) if len(s) else None
                    size.append(len(s))
                    node.append(xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None)
                    posted.append(values[:POSTED].view(np.int64) if len(s) else None)
                    last.append(values.astype(np.uint8).tobytes() if len(s) else None)
                yield pa.record_batch([
                    batch.column(0).slice(a, b - a), batch.column(1).slice(a, b - a), pa.array(size, pa.int64()),
                    pa.array(node, pa.binary()), pa.array(posted, pa.list_(pa.int64())), pa.array(last, pa.binary())],
                    names=["doc_id", "text_hash", "size", "node", "posted", "bytes"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")
    return rows.mapInArrow(run, "doc_id long, text_hash long, size long, node binary, posted array<long>, bytes binary")


def linked(group: np.ndarray, size: np.ndarray, coordinates: np.ndarray, percent: int, matches: int,
           confirm: Callable[[int, int], bool] | None = None) -> np.ndarray:
    """The first member of each item's group of linked items; only equal neighbours in ``group`` meet.

    Items are compared with the next one, the second next and so on, all at once;
    those in one group already are not compared again.
    """
    root, half = np.arange(len(group)), coordinates.shape[1] // 2
    first, apart = np.arange(len(group)), 1
    while True:
        first = first[:np.searchsorted(first, len(group) - apart)]
        first = first[group[first] == group[first + apart]]
        if not len(first):
            return root
        for i in range(0, len(first), 1 << 17):
            a = first[i:i + (1 << 17)]
            a = a[root[a] != root[a + apart]]
            small, large = np.minimum(size[a], size[a + apart]), np.maximum(size[a], size[a + apart])
            a = a[100 * small >= percent * large]
            count = (coordinates[a, :half] == coordinates[a + apart, :half]).sum(axis=1)
            a, count = (x[count >= matches - half] for x in (a, count))
            count = count + (coordinates[a, half:] == coordinates[a + apart, half:]).sum(axis=1)
            a = a[count >= matches]
            if confirm:
                for k in a.tolist():
                    if root[k] != root[k + apart] and confirm(k, k + apart):
                        merge(root, np.array([k]), np.array([k + apart]))
            else:
                merge(root, a, a + apart)
        apart += 1


def _dealt(rows: DataFrame, key: str, weight: Column, most: int) -> DataFrame:
    """Rows whose ``key`` others have too, in tasks (``task``) of about ``most`` weight or twice that.

    The rows of a heavier key are split into parts, and every two parts meet in a task.
    """
    total = stored(rows.groupBy(F.col(key).alias("of")).agg(
        F.count("*").alias("n"), F.sum(weight).alias("weight")).where("n > 1"), "minhash/totals")
    parts = F.ceil(F.col("weight") / most).cast("int")
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("parts") - 1),
                        lambda other: F.struct(F.least(part, other).alias("i"), F.greatest(part, other).alias("j")))
    split = rows.join(total.select("of", parts.alias("parts")), rows[key] == F.col("of")).withColumn("pair", F.explode(pairs))
    task = F.xxhash64("of", "pair.i", "pair.j").alias("task")
    return split.select(task, *[c for c in rows.columns if c != key])


def _links(dealt: DataFrame, percent: int, matches: int, shingle: int | None = None) -> DataFrame:
    """Links (``a``, ``b``) of the rows of each task; with ``shingle`` confirmed on their ``text``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, COORDINATES), np.uint8), np.zeros(0, object),
                np.zeros(0, object)]
        for batch in _and_end(batches):
            whole = held
            if batch is not None:
                if not batch.num_rows:
                    continue
                sets = np.empty(batch.num_rows, object)
                if shingle:
                    texts, k = batch.column(4), 0
                    for a, b in slices(texts):
                        for s in shingle_sets(texts.slice(a, b - a), shingle):
                            sets[k], k = s, k + 1
                columns = [np.asarray(batch.column(0)), np.asarray(batch.column(1)),
                           np.frombuffer(b"".join(batch.column(2).to_pylist()), np.uint8).reshape(-1, COORDINATES),
                           np.array(batch.column(3).to_pylist(), object), sets]
                rows = [np.concatenate(x) for x in zip(held, columns)]
                # The last task's rows may go on in the next batch.
                cut = int(np.searchsorted(rows[0], rows[0][-1]))
                whole, held = [r[:cut] for r in rows], [r[cut:] for r in rows]
            task, size, coordinates, node, sets = whole

            def confirm(i: int, j: int) -> bool:
                both = len(sets[i]) + len(sets[j])
                common = both - len(np.union1d(sets[i], sets[j]))
                return 100 * common >= percent * (both - common)

            root = linked(task, size, coordinates, percent, matches, confirm if shingle else None)
            more = root != np.arange(len(root))
            yield pa.record_batch([pa.array(node[more].tolist(), pa.binary()), pa.array(node[root[more]].tolist(), pa.binary())],
                                  names=["a", "b"])

    ordered = dealt.repartition("task").sortWithinPartitions("task", "size", "bytes")
    return ordered.mapInArrow(run, "a binary, b binary")


def _and_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def _roots(links: DataFrame) -> DataFrame:
    """Linked nodes with their component's root, roots included."""
    found = components(links)
    return found.unionByName(found.select(F.col("root").alias("node"), "root").distinct())


def minhash_groups(docs: DataFrame, shingle: int = SHINGLE, percent: int = PERCENT, matches: int = MATCHES) -> DataFrame:
    """Group documents whose shingle sets are similar by ``percent`` percent or more, directly or through others.

    Returns per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id``,
    the smallest ``doc_id`` of its group, and ``kept``, true for that document.
    Repeated rows are each returned.  Null, empty and blank texts are linked
    with nothing.  Rows without ``doc_id`` take part, but are kept only if no
    row of their group has one.  ``matches`` fits a similarity of 85 percent;
    take less for a lower one.
    """
    rows = stored(prints(docs, shingle), "minhash/prints", batch_rows=TEXT_ROWS)
    least = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash"))
    sets = stored(rows.where(F.col("node").isNotNull()).groupBy("node").agg(
        least.alias("row"), *[F.first(c).alias(c) for c in ("size", "posted", "bytes")]), "minhash/sets")

    posted = sets.select("size", "bytes", "node", F.explode("posted").alias("value"))
    near = _links(_dealt(posted, "value", F.lit(1), MOST_POSTED), percent, matches)
    groups = stored(_roots(stored(near, "minhash/near")), "minhash/groups")

    chosen = sets.join(groups, "node").select("node", "root", "size", "bytes", "row.doc_id", "row.text_hash")
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    found = chosen.join(texts, (chosen["text_hash"] == F.xxhash64("text")) & chosen["doc_id"].eqNullSafe(texts["id"]))
    members = found.select("root", "size", "bytes", "node", "text")
    sure = _links(_dealt(members, "root", F.col("size"), MOST_SHINGLES), percent, matches, shingle)
    roots = stored(_roots(stored(sure, "minhash/sure")), "minhash/roots")

    named = stored(sets.join(roots, "node", "left").select(
        "node", F.coalesce("root", "node").alias("root"), F.col("row.doc_id").alias("first")), "minhash/named")
    smallest = stored(named.groupBy("root").agg(F.min("first").alias("component_id")), "minhash/smallest")
    by_set = stored(named.join(smallest, "root").select("node", "component_id"), "minhash/components")
    component = F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return rows.join(by_set, "node", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), component.alias("component_id"),
        F.col("doc_id").eqNullSafe(component).alias("kept"))


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole corpus by the similarity of word shingles."""
    return minhash_groups(read_table(spark, sf_dir, "documents"))
