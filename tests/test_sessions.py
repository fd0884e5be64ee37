"""Stored session tables, lookups in them and user merges against DuckDB SQL."""

import glob
import re

import pytest

from starlane.plans import sessions
from starlane.schemas import LOG_EVENT_CSV
from starlane.sources.sinks import csv_sink
from tests.conftest import  sf


def test_lookups_read_only_the_bucket_of_their_key(spark, scratch_dir):
    # Made-up plays of 40 sessions.
    rows = [(f"f{s}", 1000 + i, i, s, str(s % 7), f"song {i}", "band", 1.5, "Ada", "L") for s in range(40) for i in range(5)]
    events = spark.createDataFrame(rows, "log_file string, ts long, itemInSession long, sessionId long, userId string, "
                                         "song string, artist string, length double, firstName string, lastName string")
    tables = sessions.store_session_tables(events, scratch_dir)
    answers = {
        "item": sessions.session_song(tables["session_item"], 12, 3),
        "playlist": sessions.session_songs(tables["session_playlist"], 5, 12),
        "listeners": sessions.listeners_of_song(tables["song_listeners"], "song 4"),
    }
    automatic = "spark.sql.sources.bucketing.autoBucketedScan.enabled"
    spark.conf.set(automatic, "false")  # otherwise plans don't name the buckets they read
    try:
        for answer in answers.values():
            plan = answer.select("*")._jdf.queryExecution().executedPlan().toString()
            assert re.search(r"SelectedBucketsCount: 1 out of \d+", plan), plan
    finally:
        spark.conf.unset(automatic)
    assert [tuple(r) for r in answers["item"].collect()] == [("band", "song 3", 1.5)]
    assert [r.song for r in answers["playlist"].collect()] == [f"song {i}" for i in range(5)]
    assert [r.user_id for r in answers["listeners"].collect()] == list(range(7))


def test_lookups_in_empty_tables(spark, scratch_dir):
    none = spark.read.parquet(f"{sf('sf0.001')}/listen_events.parquet").where("false")
    assert sessions.answer_lookups(sessions.store_session_tables(none, scratch_dir)).count() == 0


def test_stored_tables_keep_the_last_event_and_a_compressed_datafile(spark, scratch_dir):
    # Made-up events of one day: one item of a session is logged twice, and one event has no artist.
    row = {"sessionId": 7, "userId": "3", "firstName": "Ada", "lastName": "L", "artist": "A", "length": 1.5}
    events = [row | {"itemInSession": 1, "song": "old", "ts": 10}, row | {"itemInSession": 1, "song": "new", "ts": 20},
              row | {"itemInSession": 2, "song": "x", "ts": 30, "artist": None}]
    root = f"{scratch_dir}/one_day"
    days = spark.createDataFrame([[e.get(f.name) for f in LOG_EVENT_CSV.fields] for e in events], LOG_EVENT_CSV)
    csv_sink(days, f"{root}/data", quote_all=False)
    counts = sessions.session_tables_job(spark, f"{root}/data", f"{root}/tables")
    assert {r.table_name: r.row_count for r in counts.collect()} == {
        "event_datafile": 2, "session_item": 1, "session_playlist": 1, "song_listeners": 2}
    assert [r.song for r in spark.table("session_item").collect()] == ["new"]
    files = glob.glob(f"{root}/tables/event_datafile/*/part-*")
    assert files and all(f.endswith(".csv.gz") for f in files)
