"""SentencePiece encoding and decoding by suffix-array matching.

Each batch's distinct words are joined into one text, whose suffixes are sorted.
Every piece of the vocabulary is then found by binary search as one range of that
order: all its occurrences at once.  The occurrences, sorted by position, are the
edges of a lattice, which is relaxed from left to right: at every position exactly
one edge continues the encoding so far, because two neighbouring pieces may stand
together only if no earlier merge would have crossed the border between them.
The result equals merging pairs by rank, as byte-pair SentencePiece models do.

Words repeat, so each task keeps the encodings of recent ones, within a limit.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlane.llm.text import ranges, slices
from starlane.llm.vocabulary import SPACE, Vocabulary, read_vocabulary
from starlane.session import read_table

INDEXED = 1 << 19  # characters indexed at once; a longer word makes a batch of its own
ROWS = 1_000  # texts handed to a task at once
AT_ONCE = 1 << 20  # bytes of text encoded or decoded at once; a longer text is taken alone
CACHED = 200_000  # words whose encodings a task keeps
MEMO = 1 << 20  # remembered pairs of neighbours
NEVER = np.int64(1) << 60


class Merges:
    """How a vocabulary's pieces come about, as arrays over piece ids; its size is the vocabulary's."""

    def __init__(self, vocabulary: Vocabulary):
        self.size = len(vocabulary.pieces)
        self.space = vocabulary.pieces.index(SPACE)
        normal = {i: p for i, p in enumerate(vocabulary.pieces) if p in vocabulary.rank}
        # Runs of blanks merge after everything else, from the left; see ``Encoder._join_blanks``.
        self.runs = {len(p): i for i, p in normal.items() if set(p) == {SPACE}}
        words = {p: i for i, p in normal.items() if len(p) == 1 or set(p) != {SPACE}}
        if any(len(p) > 1 and (SPACE in p[1:] or "\n" in p) for p in words):
            raise ValueError("pieces with inner blanks or line breaks are not supported")
        order = {p: r for r, p in enumerate(sorted(words, key=lambda p: (len(p) > 1, vocabulary.rank[p])))}
        self.rank = np.full(self.size, -1, np.int64)
        self.left, self.right = np.full(self.size, -1, np.int64), np.full(self.size, -1, np.int64)
        pairs, self.words = {}, {}
        for piece, i in words.items():
            self.rank[i] = order[piece] if len(piece) > 1 else -1
            for cut in range(1, len(piece)):
                a, b = words.get(piece[:cut]), words.get(piece[cut:])
                if a is not None and b is not None:
                    pairs[a * self.size + b] = i
            parts = self._merged(piece, order)
            if parts is not None:
                self.words[piece] = i
                if len(piece) > 1:
                    self.left[i], self.right[i] = (words[p] for p in parts)
        self.pairs = np.array(sorted(pairs), dtype=np.int64)
        self.joined = np.array([pairs[k] for k in self.pairs.tolist()], dtype=np.int64)
        self.bytes = vocabulary.bytes
        # Marks that no piece has behind a letter, so a word can be cut there.
        inside = {b for p in words for a, b in zip(p, p[1:]) if a.isalpha()}
        marks = "".join(re.escape(c) for c in ".,;:!?)*%&|" if c not in inside)
        whole = rf" ?[^\W\d_]+(?=[{marks}])|" if marks else ""
        self.units = rf"{whole} ?[^ \n]+| |\n"

    @staticmethod
    def _merged(piece: str, order: dict[str, int]) -> tuple[str, ...] | None:
        """The two parts of a piece's last merge, or None if merging doesn't end in the piece."""
        parts, last = list(piece), ()
        while len(parts) > 1:
            best = min(range(len(parts) - 1), key=lambda i: order.get(parts[i] + parts[i + 1], NEVER))
            if parts[best] + parts[best + 1] not in order:
                return None
            last = (parts[best], parts[best + 1])
            parts[best:best + 2] = ["".join(last)]
        return last

    def stand_together(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether the encoding of piece a's and piece b's text is just a, b.

        Undoes their merges from the latest back.  If the two parts that then
        touch could have merged before the next undone merge, they would have.
        """
        good, live = np.ones(len(a), dtype=bool), np.flatnonzero((a < self.size) & (b < self.size))
        a, b = a[live], b[live]
        next_a, next_b = np.full(len(a), NEVER), np.full(len(a), NEVER)
        while len(live):
            key = a * self.size + b
            at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
            rank = np.where(self.pairs[at] == key, self.rank[self.joined[at]], NEVER)
            crossed = (rank < next_a) & (rank <= next_b) & (rank < NEVER)
            good[live[crossed]] = False
            undo_a = self.rank[a] > self.rank[b]
            go_on = ~crossed & (np.maximum(self.rank[a], self.rank[b]) >= 0)
            next_a, next_b = np.where(undo_a, self.rank[a], next_a), np.where(undo_a, next_b, self.rank[b])
            a, b = np.where(undo_a, self.right[a], a), np.where(undo_a, b, self.left[b])
            live, a, b, next_a, next_b = (x[go_on] for x in (live, a, b, next_a, next_b))
        return good


class Encoder:
    """Encodes texts with a vocabulary's merges."""

    def __init__(self, merges: Merges):
        self.merges = merges
        self.units = re.compile(merges.units)
        self.rows: dict[str, int] = {}
        self.flat, self.ends = np.zeros(0, np.int32), np.zeros(0, np.int64)
        pieces = list(merges.words)
        letters = sorted({c for p in pieces for c in p})
        self.codes = np.ones(0x110000, np.uint16)  # 0: border, 1: a character in no piece
        self.codes[[ord(c) for c in letters]] = np.arange(2, len(letters) + 2)
        self.sizes = np.array([len(p) for p in pieces], dtype=np.int32)
        self.ids = np.array(list(merges.words.values()), dtype=np.int32)
        self.keys = int(self.sizes.max()) // 4 + 1  # room behind the longest piece
        width = self.keys * 4
        table = np.zeros((len(pieces), width), np.uint64)
        for i, p in enumerate(pieces):
            table[i, :len(p)] = self.codes[[ord(c) for c in p]]
        self.low = self._packed(table)
        table[np.arange(width) >= self.sizes[:, None]] = 0xFFFF
        self.high = self._packed(table)
        self.memo_key, self.memo_good = np.full(MEMO, -1, np.int64), np.zeros(MEMO, bool)

    @staticmethod
    def _packed(table: np.ndarray) -> list[np.ndarray]:
        """Four characters to a number, so that numbers compare as the strings do."""
        shifts = np.array([48, 32, 16, 0], dtype=np.uint64)
        return [(table[:, i:i + 4] << shifts).sum(axis=1, dtype=np.uint64) for i in range(0, table.shape[1], 4)]

    def _sorted(self, four: np.ndarray) -> np.ndarray:
        """Suffixes in order of as many characters as the longest piece has, by prefix doubling from four."""
        key, reach = four, 4
        while True:
            order = np.argsort(key)
            if reach >= self.sizes.max():
                return order
            ordered = key[order]
            rank = np.empty(len(key), np.uint64)
            rank[order] = np.cumsum(np.concatenate([[1], ordered[1:] != ordered[:-1]]))
            key = rank << np.uint64(32)
            key[:-reach] |= rank[reach:]
            reach *= 2

    def _search(self, suffixes: list[np.ndarray], order: np.ndarray, wanted: list[np.ndarray]) -> np.ndarray:
        """For each wanted string, how many sorted suffixes come before it."""
        low, high = np.zeros(len(wanted[0]), np.int64), np.full(len(wanted[0]), len(order))
        while (open_ := low < high).any():
            middle = (low + high) // 2
            at = order[np.minimum(middle, len(order) - 1)]
            less, equal = np.zeros(len(at), bool), np.ones(len(at), bool)
            for have, want in zip(suffixes, wanted):
                less |= equal & (have[at] < want)
                equal &= have[at] == want
            low, high = np.where(open_ & less, middle + 1, low), np.where(open_ & ~less, middle, high)
        return low

    def _edges(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every occurrence of every piece: where it starts and ends, and its id."""
        padded = np.concatenate([text, np.zeros(self.keys * 4, np.uint64)])
        four = (padded[:-3] << np.uint64(48)) | (padded[1:-2] << np.uint64(32)) | (padded[2:-1] << np.uint64(16)) | padded[3:]
        suffixes = [four[k * 4:k * 4 + len(text)] for k in range(self.keys)]
        order = self._sorted(suffixes[0])
        first, last = self._search(suffixes, order, self.low), self._search(suffixes, order, self.high)
        count = last - first
        found = np.arange(count.sum(), dtype=np.int32) + np.repeat((first - np.cumsum(count) + count).astype(np.int32), count)
        start = order.astype(np.int32)[found]
        return start, start + np.repeat(self.sizes, count), np.repeat(self.ids, count)

    def _together(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        a, b = a.astype(np.int64), b.astype(np.int64)
        key = a * (self.merges.size + 0x110000) + b
        at = ((key.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)).astype(np.int64)
        good, new = self.memo_good[at], np.flatnonzero(self.memo_key[at] != key)
        if len(new):
            good[new] = fresh = self.merges.stand_together(a[new], b[new])
            # Two new pairs can share a place; both arrays then keep the same, last one.
            self.memo_key[at[new]], self.memo_good[at[new]] = key[new], fresh
        return good

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all words (a blank or none in front) in a row, and where each word's end."""
        sizes = np.array([len(w) for w in words])
        points = np.frombuffer("\0".join(words).replace(" ", SPACE).encode("utf-32-le", "surrogatepass"), np.uint32)
        ends = np.cumsum(sizes + 1) - 1
        starts = ends - sizes
        text = self.codes[points].astype(np.uint64)
        text[ends[:-1]] = 0
        start, stop, piece = self._edges(text)
        single = np.zeros(len(text) + 1, dtype=bool)
        single[start[stop - start == 1]] = True
        single[ends] = True
        other = np.flatnonzero(~single[:len(text)]).astype(np.int32)  # characters without a piece are tokens of their own
        start, stop = np.concatenate([start, other]), np.concatenate([stop, other + 1])
        piece = np.concatenate([piece, self.merges.size + points[other].astype(np.int32)])
        depth = stop - np.repeat(starts.astype(np.int32), sizes + 1)[stop]
        # By position in their words; numbers of 16 bits sort in linear time.
        order = np.argsort(depth.astype(np.uint16) if depth.max(initial=0) < 1 << 16 else depth, kind="stable")
        start, stop, piece, depth = start[order], stop[order], piece[order], depth[order]
        last, back = np.full(ends[-1] + 1, -1, np.int32), np.zeros(ends[-1] + 1, np.int32)
        bounds = np.flatnonzero(np.concatenate([[True], depth[1:] != depth[:-1], [True]]))
        for i, j in zip(bounds[:-1], bounds[1:]):
            before = last[start[i:j]]
            fits = before < 0
            inner = np.flatnonzero(~fits)
            fits[inner] = self._together(before[inner], piece[i:j][inner])
            last[stop[i:j][fits]], back[stop[i:j][fits]] = piece[i:j][fits], start[i:j][fits]
        here, word, found = ends.copy(), np.arange(len(words)), []
        while len(word):
            found.append((word, last[here]))
            here = back[here]
            more = here > starts[word]
            here, word = here[more], word[more]
        word, ids = (np.concatenate(x[::-1]) for x in zip(*found))
        order = np.argsort(word, kind="stable")
        return ids[order], np.cumsum(np.bincount(word, minlength=len(words)))

    def _learn(self, words: list[str]) -> None:
        """Keep the encodings of words, given in the order of their numbers in ``rows``."""
        ids, ends = self.encode_words(words)
        known = ids < self.merges.size
        if not known.all():  # characters without a piece are spelled as bytes
            spelled = [[i] if i < self.merges.size else
                       [self.merges.bytes[b] for b in chr(i - self.merges.size).encode("utf-8", "replace")]
                       for i in ids.tolist()]
            ends = np.concatenate([[0], np.cumsum([len(s) for s in spelled])])[ends]
            ids = np.array([i for s in spelled for i in s])
        self.ends = np.concatenate([self.ends, ends + len(self.flat)])
        self.flat = np.concatenate([self.flat, ids.astype(np.int32)])

    def _join_blanks(self, ids: np.ndarray) -> np.ndarray:
        """Replace neighbouring blanks by the longest pieces for runs of them, from the left."""
        out, run = [], 0
        for i in [*ids.tolist(), -1]:
            if i == self.merges.space:
                run += 1
                continue
            while run:
                size = max(n for n in self.merges.runs if n <= run)
                out.append(self.merges.runs[size])
                run -= size
            out.append(i)
        return np.array(out[:-1], dtype=np.int32)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Piece ids of each text."""
        if len(self.rows) > CACHED:
            self.rows, self.flat, self.ends = {}, self.flat[:0], self.ends[:0]
        known, add = len(self.rows), self.rows.setdefault
        # Numbers instead of words: a text's words as strings would take many times its size.
        split = [np.array([add(w, len(self.rows)) for w in self.units.findall(" " + t.replace(SPACE, " "))], np.int32)
                 if t else np.zeros(0, np.int32) for t in texts]
        batch, size = [], 0
        for word in islice(self.rows, known, None):
            batch.append(word)
            size += len(word)
            if size > INDEXED:
                self._learn(batch)
                batch, size = [], 0
        if batch:
            self._learn(batch)
        starts = np.concatenate([np.zeros(1, np.int64), self.ends[:-1]])
        out = []
        for rows in split:
            sizes = self.ends[rows] - starts[rows]
            ids = self.flat[np.arange(sizes.sum()) + np.repeat(starts[rows] - np.cumsum(sizes) + sizes, sizes)]
            blank = ids == self.merges.space
            out.append(self._join_blanks(ids) if (blank[1:] & blank[:-1]).any() else ids)
        return out


class Decoder:
    """What each piece writes, as one run of bytes: its text, or one byte; control pieces write nothing."""

    def __init__(self, vocabulary: Vocabulary):
        written = [p.replace(SPACE, " ").encode() if p in vocabulary.rank else b"" for p in vocabulary.pieces]
        for value, i in enumerate(vocabulary.bytes):
            written[i] = bytes([value])
        self.sizes = np.array([len(w) for w in written])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(written), np.uint8)

    def decode(self, lists: pa.ListArray) -> pa.Array:
        """The text of each list of ids, without the blank that encoding puts in front."""
        ids, counts = np.asarray(lists.flatten()), np.asarray(lists.value_lengths().fill_null(0))
        starts, sizes, ends = self.starts[ids], self.sizes[ids], np.cumsum(counts)
        first = (ends - counts)[counts > 0]
        first = first[(sizes[first] > 0) & (self.bytes[np.minimum(starts[first], len(self.bytes) - 1)] == 0x20)]
        starts[first] += 1
        sizes[first] -= 1
        total = np.concatenate([[0], np.cumsum(sizes)])
        data = self.bytes[np.arange(total[-1]) + np.repeat(starts - total[:-1], sizes)]
        offsets = pa.array(total[np.concatenate([[0], ends])]).buffers()[1]
        raw = pa.Array.from_buffers(pa.large_binary(), len(lists), [None, offsets, pa.py_buffer(data)])
        try:
            texts = raw.cast(pa.string())
        except pa.ArrowInvalid:  # some bytes form no character
            texts = pa.array([x.as_py().decode("utf-8", "replace") for x in raw], pa.string())
        return pc.if_else(lists.is_valid(), texts, None)


Batches = Iterator[pa.RecordBatch]


def _encoding(vocabulary: Vocabulary) -> Callable[[Batches], Batches]:
    """A task that adds ``token_ids`` to batches with a ``text``."""
    merges = Merges(vocabulary)

    def run(batches: Batches) -> Batches:
        encoder = Encoder(merges)  # gone with the task, so that idle workers hold no memory
        for batch in batches:
            for a, b in slices(batch.column("text"), AT_ONCE):
                part = batch.slice(a, b - a)
                texts = part.column("text").to_pylist()
                ids = encoder.encode([t or "" for t in texts])
                ends = np.concatenate([[0], np.cumsum([len(i) for i in ids])]).astype(np.int32)
                lists = pa.ListArray.from_arrays(ends, pa.array(np.concatenate([np.zeros(0, np.int32), *ids])),
                                                 mask=pa.array([t is None for t in texts]))
                yield pa.record_batch([*part.columns, lists], names=[*part.schema.names, "token_ids"])

    return run


def _decoding(vocabulary: Vocabulary) -> Callable[[Batches], Batches]:
    """A task that adds ``decoded`` to batches with ``token_ids``."""
    decoder = Decoder(vocabulary)

    def run(batches: Batches) -> Batches:
        for batch in batches:
            for a, b in ranges(batch.column("token_ids").value_lengths(), AT_ONCE // 2):
                part = batch.slice(a, b - a)
                yield pa.record_batch([*part.columns, decoder.decode(part.column("token_ids"))],
                                      names=[*part.schema.names, "decoded"])

    return run


def encode_texts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``token_ids``, the pieces of ``text``: null for a null text, empty for an empty one.

    Equal to the vocabulary's own encoding with a blank put before the text.
    """
    frame = docs.drop("token_ids")
    return frame.mapInArrow(_encoding(vocabulary),
                            frame.withColumn("token_ids", F.lit(None).cast("array<int>")).schema)


def decode_texts(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``decoded``, the text that ``token_ids`` stand for; null for null.

    Gives back the encoded text, but for U+2581, which pieces use for the
    blank.  Bytes that form no character become U+FFFD.
    """
    frame = encoded.drop("decoded")
    return frame.mapInArrow(_decoding(vocabulary), frame.withColumn("decoded", F.lit(None).cast("string")).schema)


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add both ``token_ids`` and ``decoded``, in one Python process a task instead of two."""
    encode, decode = _encoding(vocabulary), _decoding(vocabulary)
    frame = docs.drop("token_ids", "decoded")
    return frame.mapInArrow(lambda batches: decode(encode(batches)), frame.withColumns({
        "token_ids": F.lit(None).cast("array<int>"), "decoded": F.lit(None).cast("string")}).schema)


def corpus_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document of the corpus as piece ids, and the text decoded from them."""
    vocabulary = read_vocabulary()
    encoded = encode_texts(read_table(spark, sf_dir, "documents").select("doc_id", "text"), vocabulary)
    return decode_texts(encoded.drop("text"), vocabulary).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids", "decoded")
