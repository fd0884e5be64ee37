"""Spelling matches against a comparison of every missing track with the whole catalog."""

import random

import pytest

from starlane.operators.fuzzy import edit_candidates
from starlane.plans import matching
from tests.conftest import duck, odd_dir, sf


def _edits(a, b, most=2):
    """Single-character edits between two texts, or more than ``most``."""
    if abs(len(a) - len(b)) > most:
        return most + 1
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        if min(row) > most:
            return most + 1
    return row[-1]


@pytest.mark.parametrize("where", ["sf0.001", "odd"])
def test_near_matches_of_missing_tracks(spark, where):
    d = odd_dir() if where == "odd" else sf(where)
    con = duck(d)
    catalog = con.execute("SELECT DISTINCT artist_name, title FROM song_catalog WHERE artist_name IS NOT NULL AND title IS NOT NULL").fetchall()
    played = con.execute("SELECT artist, song, COUNT(*) FROM listen_events WHERE page = 'NextSong' AND artist IS NOT NULL "
                         "AND song IS NOT NULL GROUP BY 1, 2").fetchall()
    plain = lambda t: t.strip(" ").lower()
    known = [(plain(a), plain(t), a, t) for a, t in catalog]
    expected = []
    for artist, song, plays in played:
        if (artist, song) not in set(catalog):
            a, s = plain(artist), plain(song)
            near = [(e, ca, ct) for pa, pt, ca, ct in known if abs(len(a) - len(pa)) + abs(len(s) - len(pt)) <= 2
                    and (e := _edits(a, pa)) <= 2 and (e := e + _edits(s, pt)) <= 2]
            if near:
                e, ca, ct = min(near)
                expected.append((artist, song, ca, ct, e, plays))
    got = matching.catalog_near_matches(spark, d)
    assert sorted(map(tuple, got.collect())) == sorted(expected) and expected


def test_candidates_hold_every_text_within_the_edits(spark):
    rng = random.Random(4)
    words = ["".join(rng.choices("abé", k=rng.randint(0, 9))) for _ in range(250)]
    left = spark.createDataFrame([(i, w) for i, w in enumerate(words)], "a int, t string")
    right = spark.createDataFrame([(i, w) for i, w in enumerate(words)], "b int, t string")
    for most in (0, 1, 3):
        got = {tuple(r) for r in edit_candidates(left, right, "t", most).collect()}
        assert {(i, j) for i, x in enumerate(words) for j, y in enumerate(words) if _edits(x, y, most) <= most} <= got


def test_a_segment_that_moved_too_far_is_no_candidate(spark):
    left = spark.createDataFrame([(1, "zabcyyyyy"), (2, "abcyyyyyy")], "a int, t string")
    right = spark.createDataFrame([(1, "abcdefghi")], "b int, t string")
    assert [tuple(r) for r in edit_candidates(left, right, "t", 2).collect()] == [(2, 1)]
