"""Joining texts that differ by a few single-character edits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _piece(text: str, length: Column, i: int, parts: int, shift: int = 0) -> Column:
    """Hash of segment ``i`` of a text of ``length`` that is cut into ``parts``, read from ``text`` ``shift`` places on.

    The segment's number and the length are part of the hash.  NULL if
    ``text`` has no such place.
    """
    start = F.floor(F.lit(i) * length / parts).cast("int")
    size = F.floor(F.lit(i + 1) * length / parts).cast("int") - start
    found = (length >= 0) & (start + shift >= 0) & (start + shift + size <= F.char_length(text))
    return F.when(found, F.xxhash64(length, F.lit(i), F.substring(text, start + shift + 1, size)))


def edit_candidates(left: DataFrame, right: DataFrame, text: str, most: int) -> DataFrame:
    """Pairs of rows whose ``text`` may be within ``most`` edits: all that are, and a few others.

    Every text of ``right`` is cut into ``most`` + 1 segments.  Edits leave at
    least one segment whole.  Of these there is one with at most i edits before
    segment i and at most ``most`` - i after it, so it has moved by no more
    places than that, counted from either end.

    Rows meet on the hash of such a segment; equal hashes of different texts
    only add pairs.  Both sides keep their columns but ``text``, so these need
    different names; pairs are distinct.  Lengths are in code points.

    The join is the only step that moves pieces.  A check of the pairs on their
    columns is done there too, so that only pairs which pass are moved on.
    """
    parts, own = most + 1, F.char_length(text)
    cut = [_piece(text, own, i, parts) for i in range(parts)]
    places = [_piece(text, own + longer, i, parts, shift)
              for longer in range(-most, most + 1) for i in range(parts)
              for shift in range(max(-i, i - most - longer), min(i, most - i - longer) + 1)]

    def pieces(rows: DataFrame, hashes: list[Column]) -> DataFrame:
        each = F.explode(F.array_distinct(F.array_compact(F.array(*hashes))))
        return rows.select(*[c for c in rows.columns if c != text], each.alias("_piece"))

    return pieces(left, places).join(pieces(right, cut), "_piece").drop("_piece").distinct()
