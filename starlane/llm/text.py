"""Words of whole texts: column expressions, and vectorised word ids for Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BLANKS = " \t\n\x0b\x0c\r"
SLICE_BYTES = 1 << 20


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only, so other scripts keep their letters."""
    return F.translate(text, UPPER, LOWER)


def _byte_table(separators: bytes, lower: bool = True) -> bytes:
    table = bytearray(range(256))
    for up, low in zip(UPPER.encode(), LOWER.encode()):
        table[up] = low if lower else up
    for b in separators:
        table[b] = 0x20
    return bytes(table)


#: Lower-case A-Z; words are whatever stands between blanks.
BLANK_SEPARATED = _byte_table(BLANKS.encode())
#: The same words with their capitals.
CASED = _byte_table(BLANKS.encode(), lower=False)
#: Lower-case A-Z; words are runs of letters and digits (every non-ASCII character counts as one).
ALPHANUMERIC = _byte_table(bytes(b for b in range(128) if not chr(b).isalnum()))


class Words(NamedTuple):
    """The words of some texts, in order: 64-bit ids and last two bytes, and how many each text has."""

    ids: np.ndarray
    endings: np.ndarray
    counts: np.ndarray


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``most`` bytes each; a longer text makes a range of its own."""
    return ranges(pc.binary_length(texts), most)


def ranges(lengths: pa.Array, most: int) -> Iterator[tuple[int, int]]:
    """Row ranges whose lengths sum to ``most`` or less, or of one longer row; null counts as nothing."""
    sizes = np.asarray(pc.fill_null(lengths, 0), dtype=np.int64)
    ends = np.cumsum(sizes)
    start = 0
    while start < len(sizes):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
        yield start, stop
        start = stop


def word_ids(texts: pa.Array, table: bytes) -> Words:
    """Split each text into words by ``table`` and name every word by a 64-bit hash of its bytes.

    A null text has no words.  Different words of up to eight bytes and equal length never share an id.
    """
    column = pc.fill_null(texts, "").cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    first, last = int(offsets[0]), int(offsets[-1])
    raw = (data.slice(first, last - first).to_pybytes() if data else b"").translate(table)
    offsets = offsets - first
    if not raw:
        return Words(np.zeros(0, np.uint64), np.zeros(0, np.uint16), np.zeros(len(column), np.int64))
    padded = np.frombuffer(raw + b" " * 8, dtype=np.uint8)
    inside = padded[:len(raw)] != 0x20
    edge = np.zeros(len(raw) + 1, dtype=bool)  # where a text begins
    edge[offsets] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | edge[1:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | edge[1:-1]
    begin = np.flatnonzero(starts)
    length = np.flatnonzero(ends) + 1 - begin
    last = begin + length - 1
    endings = padded[last].astype(np.uint16) | (np.where(length > 1, padded[last - 1], 0).astype(np.uint16) << 8)
    return Words(_hash(padded, begin, length), endings, np.diff(np.searchsorted(begin, offsets)))


def _hash(data: np.ndarray, begin: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Mix each word eight bytes at a time; words over 64 bytes are hashed one by one."""
    eights = np.ndarray((len(data) - 7,), dtype="<u8", buffer=data, strides=(1,))
    ids = length.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)  # else NULs at the end would not count
    rows, done = np.flatnonzero(length <= 64), 0
    while len(rows):
        rest = np.minimum(length[rows] - done, 8).astype(np.uint64)
        piece = eights[begin[rows] + done] & (np.uint64(0xFFFFFFFFFFFFFFFF) >> (np.uint64(64) - rest * np.uint64(8)))
        mixed = (ids[rows] ^ piece) * np.uint64(0xFF51AFD7ED558CCD)
        ids[rows] = mixed ^ (mixed >> np.uint64(32))
        done += 8
        rows = rows[length[rows] > done]
    for i in np.flatnonzero(length > 64):
        ids[i] = xxhash.xxh3_64_intdigest(data[begin[i]:begin[i] + length[i]])
    return ids
