"""Incremental loads: restarts add only new files, never repeat or lose one."""

import json
import os

import pytest
from pyspark.sql import types as T

from starlane.streaming import incremental

SCHEMA = T.StructType([T.StructField("page", T.StringType()), T.StructField("level", T.StringType()),
                       T.StructField("ts", T.LongType())])


def _write(folder, name, rows):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as f:
        for r in rows:
            f.write(json.dumps(r) + "\n")


def test_incremental_load_appends_each_file_once(spark, scratch_dir):
    src, out = os.path.join(scratch_dir, "arrivals"), os.path.join(scratch_dir, "loaded")
    ckpt = os.path.join(scratch_dir, "loaded_ckpt")
    # Made-up log files arriving in two waves; the first file holds a repeated row.
    day1 = [{"page": "NextSong", "level": "free", "ts": 1}] * 2 + [{"page": "Home", "level": "free", "ts": 2}]
    _write(src, "a.json", day1)
    _write(src, "b.json", [{"page": "NextSong", "level": "paid", "ts": 3}])
    assert incremental.incremental_load(spark, src, SCHEMA, out, ckpt, max_files_per_trigger=1).count() == 4
    # A run with nothing new adds nothing.
    assert incremental.incremental_load(spark, src, SCHEMA, out, ckpt).count() == 4
    _write(src, "c.json", [{"page": "NextSong", "level": "paid", "ts": 86_400_000 + 5}])
    assert incremental.incremental_load(spark, src, SCHEMA, out, ckpt).count() == 5


def test_daily_plays_absorb_late_files(spark, scratch_dir):
    src = os.path.join(scratch_dir, "daily_src")
    root, ckpt = os.path.join(scratch_dir, "daily_tables"), os.path.join(scratch_dir, "daily_ckpt")
    # Made-up plays: the second file brings a late play for the first day.
    _write(src, "d1.json", [{"page": "NextSong", "level": "free", "ts": 1000},
                            {"page": "NextSong", "level": "free", "ts": 86_400_000 + 1}])
    first = incremental.daily_plays(spark, src, SCHEMA, "daily_plays_t", root, ckpt)
    assert sorted((str(r.play_date), r.level, r.plays) for r in first.collect()) == [
        ("1970-01-01", "free", 1), ("1970-01-02", "free", 1)]
    _write(src, "d2.json", [{"page": "NextSong", "level": "free", "ts": 2000},
                            {"page": "Home", "level": "free", "ts": 3000}])
    again = incremental.daily_plays(spark, src, SCHEMA, "daily_plays_t", root, ckpt)
    assert sorted((str(r.play_date), r.level, r.plays) for r in again.collect()) == [
        ("1970-01-01", "free", 2), ("1970-01-02", "free", 1)]


def test_songplays_append_resolves_songs_and_keeps_ids_unique(spark, scratch_dir):
    from starlane.schemas import LOG_EVENT_WITH_FILE, SONG

    src = os.path.join(scratch_dir, "play_src")
    root, ckpt = os.path.join(scratch_dir, "play_tables"), os.path.join(scratch_dir, "play_ckpt")

    def play(uid, ts, song, artist, length):
        return {"page": "NextSong", "userId": uid, "ts": ts, "song": song, "artist": artist,
                "length": length, "level": "free", "sessionId": 1, "itemInSession": ts, "log_file": "f"}

    # Made-up catalog and plays: one exact match, one wrong length, one logged-out play.
    catalog = spark.createDataFrame(
        [(1, "AR1", None, None, "", "Band", "SO1", "Tune", 200.5, 2001)], SONG)
    _write(src, "p1.json", [play("7", 1, "Tune", "Band", 200.5), play("7", 2, "Tune", "Band", 199.0),
                            play("", 3, "Tune", "Band", 200.5)])
    first = incremental.songplays_append(spark, src, LOG_EVENT_WITH_FILE, catalog, "plays_t", root, ckpt)
    assert sorted(((r.user_id, r.song_id) for r in first.collect()), key=repr) == [(7, "SO1"), (7, None)]
    _write(src, "p2.json", [play("8", 4, "Tune", "Band", 200.5)])
    again = incremental.songplays_append(spark, src, LOG_EVENT_WITH_FILE, catalog, "plays_t", root, ckpt)
    rows = again.collect()
    assert sorted(((r.user_id, r.song_id) for r in rows), key=repr) == [(7, "SO1"), (7, None), (8, "SO1")]
    assert len({r.songplay_id for r in rows}) == 3


def test_guarded_load_sets_torn_lines_aside_and_survives_a_stop_between_its_writes(spark, scratch_dir, monkeypatch):
    src = os.path.join(scratch_dir, "guarded_src")
    root, ckpt = os.path.join(scratch_dir, "guarded_tables"), os.path.join(scratch_dir, "guarded_ckpt")
    load = lambda: incremental.guarded_load(spark, src, SCHEMA, "guarded_t", root, ckpt)
    os.makedirs(src)
    assert [t.count() for t in load()] == [0, 0]
    # Made-up log lines: whole, cut short, empty, two records on one line, a wrong type.
    whole = ['{"page": "Home", "level": "free", "ts": 1}', '{"ts": 2}', '  {"page": "x", "ts": 3, "more": [1, {}]} ']
    torn = ['{"page": "Home", "le', "", '{"ts": 4}{"ts": 5}', '{"ts": "soon"}', "null"]
    with open(os.path.join(src, "a.json"), "w") as f:
        f.write("\n".join([whole[0], torn[0], torn[1], whole[1], torn[2]]) + "\n")
    write = incremental.replace_partition

    def stop(df, name, *args):
        if name.endswith("_quarantine"):
            raise RuntimeError("stopped")  # made-up loss of the driver between the two writes
        write(df, name, *args)

    monkeypatch.setattr(incremental, "replace_partition", stop)
    with pytest.raises(Exception, match="stopped"):
        load()
    monkeypatch.undo()
    good, bad = load()
    assert sorted(r.ts for r in good.collect()) == [1, 2]
    assert sorted(r.line for r in bad.collect()) == sorted(torn[:3])
    with open(os.path.join(src, "b.json"), "w") as f:
        f.write("\n".join([whole[2], *torn[3:]]))
    os.utime(os.path.join(src, "b.json"), (0, 0))  # older than any file before it
    for _ in range(2):  # the second run finds nothing new
        good, bad = load()
        assert sorted((r.ts, r.page) for r in good.collect()) == [(1, "Home"), (2, None), (3, "x")]
        assert sorted(r.line for r in bad.collect()) == sorted(torn)
    counts = {os.path.basename(r.source_file): (r.n_loaded, r.n_quarantined)
              for r in incremental.loaded_lines(good, bad).collect()}
    assert counts == {"a.json": (2, 3), "b.json": (1, 2)}
