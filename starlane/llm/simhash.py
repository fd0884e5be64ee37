"""Near-duplicate documents by SimHash fingerprints and a binary trie self-join.

Two fingerprints of 64 bits that differ in at most ``k`` bits agree in at least
one of ``k + 1`` equal blocks.  So there is one trie per block, with that block's
bits on top: documents are dealt out by the block's value, and in each such
subtrie the walk starts with its whole error budget left.  The walk visits pairs
of nodes together, adds an error where their branches differ and drops the pair
when the budget is spent.

Equal fingerprints are joined once.  A subtrie reports each document's link to
its group's root, not all pairs, and a large subtrie is dealt out in pairs of
parts, so the work of a popular group is spread and its output stays linear.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlane.llm.components import components, merge
from starlane.llm.tables import stored
from starlane.llm.text import BLANK_SEPARATED
from starlane.session import read_table

SHINGLE, DISTANCE = 3, 3
MOST_IN_TASK = 100_000  # fingerprints of one subtrie walked in one piece
LEAF = 64  # node pairs with at most so many fingerprint pairs are compared directly
FRONTIER = 1 << 18
TEXT_ROWS = 1_000  # texts handed to a task at once
SEED = 42


def fingerprint(text: bytes, shingle: int = SHINGLE) -> int:
    """SimHash of the word shingles of a text: a bit is set if over half of the shingle hashes have it."""
    words = text.translate(BLANK_SEPARATED).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    begins = np.concatenate([[0], ends[:-1] + 1]).tolist()
    ends = ends[min(shingle, len(words)) - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(begins, ends)], dtype=">u8")
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = hashes[i:i + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id`` and ``bits`` (the fingerprint as a signed number); a text without words has 0."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.fill_null(batch.column(1), "").cast(pa.large_binary())
            bits = np.array([fingerprint(t.as_py(), shingle) for t in texts], dtype=np.uint64)
            yield pa.record_batch([batch.column(0), pa.array(bits.view(np.int64))], names=["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, bits long")


def trie_groups(bits: np.ndarray, subtrie: np.ndarray, skip: int, budget: int) -> np.ndarray:
    """Group fingerprints linked within ``budget`` bits, looking only inside each subtrie.

    ``bits`` is sorted within ``subtrie``, whose members agree in their first
    ``skip`` bits.  Returns for every fingerprint the index of its group's first.
    """
    n = len(bits)
    root = np.arange(n)
    near = np.flatnonzero((subtrie[1:] == subtrie[:-1]) & (np.bitwise_count(bits[1:] ^ bits[:-1]) <= budget))
    merge(root, near, near + 1)
    first = np.flatnonzero(np.concatenate([[True], subtrie[1:] != subtrie[:-1]])) if n else np.zeros(0, np.int64)
    last = np.append(first[1:], n)
    # A stack of frontiers; each holds node pairs of one depth: two ranges of fingerprints, and the errors so far.
    stack = [(skip, np.stack([first, last, first, last, np.zeros_like(first)]))]
    while stack:
        depth, pairs = stack.pop()
        a0, a2, b0, b2, errors = pairs
        leaf = ((a2 - a0) * (b2 - b0) <= LEAF) | (depth == 64)
        if leaf.any():
            _compare(bits, root, pairs[:, leaf], budget)
            pairs = pairs[:, ~leaf]
        if not pairs.shape[1]:
            continue
        # Nodes whose fingerprints are all in one group already have nothing to add.
        change = np.flatnonzero(np.concatenate([root[1:] != root[:-1], [True]])) + 1
        a0, a2, b0, b2, errors = pairs
        until = lambda x: change[np.searchsorted(change, x, side="right")]
        done = (until(a0) >= a2) & (until(b0) >= b2) & (root[a0] == root[b0])
        a0, a2, b0, b2, errors = pairs[:, ~done]
        ones = np.concatenate([[0], np.cumsum((bits >> np.uint64(63 - depth)) & np.uint64(1))]).astype(np.int64)
        a1, b1 = a2 - (ones[a2] - ones[a0]), b2 - (ones[b2] - ones[b0])
        same = a0 == b0
        below = np.concatenate([
            np.stack([a0, a1, b0, b1, errors]), np.stack([a1, a2, b1, b2, errors]),
            np.stack([a0, a1, b1, b2, errors + 1]), np.stack([a1, a2, b0, b1, errors + 1])[:, ~same]], axis=1)
        below = below[:, (below[0] < below[1]) & (below[2] < below[3]) & (below[4] <= budget)]
        stack += [(depth + 1, below[:, i:i + FRONTIER]) for i in range(0, below.shape[1], FRONTIER)]
    return root


def _compare(bits: np.ndarray, root: np.ndarray, pairs: np.ndarray, budget: int) -> None:
    """Compare all fingerprints of each node pair and merge the groups of those within budget."""
    a0, a2, b0, b2, _ = pairs
    for i in range(0, len(a0), 1 << 16):
        s = slice(i, i + (1 << 16))
        width, sizes = (b2 - b0)[s], ((a2 - a0) * (b2 - b0))[s]
        at = np.repeat(np.arange(len(sizes)), sizes)
        k = np.arange(len(at)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        a, b = a0[s][at] + k // width[at], b0[s][at] + k % width[at]
        close = (a < b) & (np.bitwise_count(bits[a] ^ bits[b]) <= budget)
        merge(root, a[close], b[close])


def _links(parts: DataFrame, width: int, budget: int) -> DataFrame:
    """Walk the subtries of each task; rows come sorted by subtrie and fingerprint."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.int64)] * 3
        for batch in _and_end(batches):
            if batch is None:
                whole = held
            else:
                rows = [np.concatenate([h, np.asarray(c)]) for h, c in zip(held, batch.columns)]
                # The last subtrie may go on in the next batch.
                cut = int(np.argmax(rows[0] == rows[0][-1])) if len(rows[0]) else 0
                whole, held = [r[:cut] for r in rows], [r[cut:] for r in rows]
            subtrie, bits, turn = whole
            if len(bits):
                root = trie_groups(bits.view(np.uint64), subtrie, width, budget)
                linked = root != np.arange(len(root))
                plain = _turned_back(bits.view(np.uint64), turn.astype(np.uint64) * np.uint64(width)).view(np.int64)
                yield pa.record_batch([pa.array(plain[linked]), pa.array(plain[root[linked]])], names=["a", "b"])

    return parts.mapInArrow(run, "a long, b long")


def _turned_back(bits: np.ndarray, by: np.ndarray) -> np.ndarray:
    return np.where(by == 0, bits, (bits >> by) | (bits << ((np.uint64(64) - by) % np.uint64(64))))


def _and_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def link_fingerprints(bits: DataFrame, distance: int = DISTANCE, most: int = MOST_IN_TASK) -> DataFrame:
    """Links (``a``, ``b``) that join all distinct ``bits`` within ``distance`` of each other into groups."""
    width = 64 // (distance + 1)
    turned = F.expr(f"shiftleft(bits, turn * {width}) | shiftrightunsigned(bits, 64 - turn * {width})")
    rows = bits.select("bits", F.explode(F.sequence(F.lit(0), F.lit(distance))).alias("turn")).select(
        "turn", F.when(F.col("turn") == 0, F.col("bits")).otherwise(turned).alias("bits"))
    rows = rows.withColumn("top", F.shiftrightunsigned("bits", 64 - width))
    sizes = rows.groupBy("turn", "top").count().where(F.col("count") > most)
    rows = rows.join(stored(sizes, "simhash/large"), ["turn", "top"], "left").withColumn(
        "parts", F.ceil(F.coalesce("count", F.lit(1)) / most).cast("int"))
    part = F.pmod(F.xxhash64("bits"), F.col("parts")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("parts") - 1),
                        lambda other: F.struct(F.least(part, other).alias("i"), F.greatest(part, other).alias("j")))
    rows = rows.select("turn", "bits", "top", F.explode(pairs).alias("pair"))
    subtrie = F.xxhash64("turn", "top", "pair.i", "pair.j").alias("subtrie")
    dealt = rows.select(subtrie, "bits", "turn").repartition("subtrie").sortWithinPartitions(
        "subtrie", F.expr("bits < 0"), "bits")  # as unsigned numbers
    return _links(dealt, width, distance)


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns per row of ``docs``: ``doc_id``, ``fingerprint`` (16 hexadecimal
    digits) and ``component_id``, the smallest ``doc_id`` of its group.  Null,
    empty and blank texts share fingerprint 0; repeated rows are each returned.
    """
    prints = stored(fingerprints(docs, shingle), "simhash/prints", batch_rows=TEXT_ROWS)
    distinct = stored(prints.groupBy("bits").agg(F.min("doc_id").alias("first")), "simhash/distinct")
    roots = stored(components(link_fingerprints(distinct.select("bits"), distance)), "simhash/roots")
    groups = distinct.join(roots, distinct["bits"] == roots["node"], "left").select(
        "bits", "first", F.coalesce("root", "bits").alias("root"))
    least = stored(groups.groupBy("root").agg(F.min("first").alias("component_id")), "simhash/least")
    named = stored(groups.join(least, "root").select("bits", "component_id"), "simhash/components")
    return prints.join(named, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole corpus."""
    return near_duplicates(read_table(spark, sf_dir, "documents"))
