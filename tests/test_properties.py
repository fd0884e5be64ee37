"""Results do not depend on input partitioning or on replaying input."""

import pytest

from starlane.operators.keyed import last_per_key
from starlane.plans import sessions, star
from tests.conftest import odd_dir


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("build", [star.dim_users_upsert_of, star.dim_time_upsert_of,
                                   sessions.session_item_of, sessions.song_listeners_of])
def test_same_result_under_any_partitioning(spark, build):
    log = spark.read.parquet(f"{odd_dir()}/listen_events.parquet")
    if build in (sessions.session_item_of, sessions.song_listeners_of):
        log = sessions.with_artist(log)
    assert _rows(build(log)) == _rows(build(log.repartition(13, "sessionId")))


def test_catalog_dimensions_ignore_record_order(spark):
    cat = spark.read.parquet(f"{odd_dir()}/song_catalog.parquet")
    shuffled = cat.orderBy("duration").repartition(5)
    assert _rows(star.dim_songs_upsert_of(cat)) == _rows(star.dim_songs_upsert_of(shuffled))
    assert _rows(star.dim_artists_upsert_of(cat)) == _rows(star.dim_artists_upsert_of(shuffled))


def test_replaying_loaded_rows_changes_no_keyed_table(spark):
    events = sessions.with_artist(spark.read.parquet(f"{odd_dir()}/listen_events.parquet"))
    # The earliest file is loaded a second time.
    first = events.agg({"log_file": "min"}).first()[0]
    both = events.unionByName(events.where(events.log_file == first))
    for build in (sessions.session_item_of, sessions.session_playlist_of, sessions.song_listeners_of):
        assert _rows(build(events)) == _rows(build(both))


def test_last_per_key_is_last_in_order(spark):
    # Made-up rows: the order column decides the survivor, whatever the input order.
    df = spark.createDataFrame([(1, "old", 1), (1, "new", 2), (2, None, 5), (2, "x", 4)],
                               "k int, v string, o int")
    got = dict(map(tuple, last_per_key(df, ["k"], ["o"], ["v"]).collect()))
    assert got == {1: "new", 2: None}
