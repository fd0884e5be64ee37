"""Activity-log queries against their DuckDB SQL, on sf0.01 and on odd rows."""

import pytest

from starlane.plans import activity as A
from tests.conftest import duck, odd_dir, sf
from tests.oracle import assert_same

CASES = [
    (A.pages_not_visited, A.PAGES_NOT_VISITED_SQL, False),
    (A.users_by_gender, A.USERS_BY_GENDER_SQL, False),
    (A.top_artists, A.TOP_ARTISTS_SQL, True),
    (A.top_artists_ties, A.TOP_ARTISTS_TIES_SQL, False),
    (A.songs_between_home, A.SONGS_BETWEEN_HOME_SQL, False),
    (A.songs_between_home_rows, A.SONGS_BETWEEN_HOME_ROWS_SQL, False),
    (A.lower_song_titles, A.LOWER_SONG_TITLES_SQL, False),
    (A.log_load_manifest, A.LOAD_MANIFEST_SQL, False),
    (A.songplay_dense_ids, A.SONGPLAY_DENSE_IDS_SQL, False),
    (A.late_arrivals, A.LATE_ARRIVALS_SQL, False),
    (A.unmatched_plays, A.UNMATCHED_PLAYS_SQL, False),
    (A.daily_active_users, A.DAILY_ACTIVE_USERS_SQL, False),
    (A.session_summary, A.SESSION_SUMMARY_SQL, False),
]


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, fn, sql, ordered, where):
    d = odd_dir() if where == "odd" else sf(where)
    assert_same(fn(spark, d), duck(d), sql, ordered=ordered)
