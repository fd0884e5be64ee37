"""Session tables: daily activity CSVs consolidated, then one keyed table per question.

Each question gets a table keyed for its lookup: by (session, item), by
(user, session) with items in order, and by (song, user).  Tables are bucketed on
one column of their key, so a lookup reads the one bucket that can hold it.  When several
events share a key, the last one in log order wins (a keyed store's insert
semantics), with log order = (daily file, ts, itemInSession, values).  The
choice is a ``max_by`` aggregation per key, combined map-side.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlane.operators.ids import dense_ids
from starlane.operators.keyed import key_lookup, last_per_key
from starlane.operators.quality import row_counts
from starlane.plans.library import store_query_table
from starlane.schemas import LOG_EVENT_CSV
from starlane.session import read_table, run_dir
from starlane.sources.readers import csv_scan
from starlane.sources.sinks import csv_sink, new_version

CONSOLIDATED_COLUMNS = ["artist", "firstName", "gender", "itemInSession", "lastName", "length",
                        "level", "location", "sessionId", "song", "userId"]


def with_artist(events: DataFrame) -> DataFrame:
    """Rows whose artist is neither NULL nor '' (the page is not tested)."""
    return events.where(F.col("artist").isNotNull() & (F.col("artist") != F.lit("")))


def read_daily_csv(spark: SparkSession, root: str) -> DataFrame:
    """Every daily CSV of the tree, with the file each row came from as ``log_file``."""
    rows = csv_scan(spark, root, LOG_EVENT_CSV, glob="{*.csv,*.csv.gz}")
    return rows.withColumn("log_file", F.col("_metadata.file_path"))


def consolidate_events(spark: SparkSession, root: str, out_csv: str | None = None,
                       compression: str | None = None) -> DataFrame:
    """Daily CSVs to the consolidated events: rows with an artist, eleven columns.

    ``log_file`` and ``ts`` are kept beside the eleven columns to order
    events for the keyed tables.  With ``out_csv`` the eleven columns are also
    written as UTF-8 CSV with a header and every field quoted, plain unless
    ``compression`` names a codec.
    """
    events = with_artist(read_daily_csv(spark, root)).select(*CONSOLIDATED_COLUMNS, "log_file", "ts")
    if out_csv:
        csv_sink(events.select(*CONSOLIDATED_COLUMNS), out_csv, compression=compression)
    return events


def _log_order(values):
    return ["log_file", "ts", "itemInSession", *values]


def session_item_of(events: DataFrame) -> DataFrame:
    """Artist, song and length heard at each (session, item position)."""
    e = events.select(F.col("sessionId").alias("session_id"), F.col("itemInSession").alias("item_in_session"),
                      "artist", "song", "length", "log_file", "ts", "itemInSession")
    values = ["artist", "song", "length"]
    return last_per_key(e, ["session_id", "item_in_session"],
                        _log_order(["session_id", "item_in_session", *values]), values)


def _known_user_events(events: DataFrame) -> DataFrame:
    return (events.where(F.col("userId").isNotNull() & (F.col("userId") != F.lit("")))
            .withColumn("user_id", F.col("userId").try_cast("bigint")))


def session_playlist_of(events: DataFrame) -> DataFrame:
    """Artist, song and listener name per (user, session, item)."""
    e = _known_user_events(events).select(
        "user_id", F.col("sessionId").alias("session_id"), F.col("itemInSession").alias("item_in_session"),
        "artist", "song", F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"),
        "log_file", "ts", "itemInSession")
    keys = ["user_id", "session_id", "item_in_session"]
    values = ["artist", "song", "first_name", "last_name"]
    return last_per_key(e, keys, _log_order([*keys, *values]), values)


def song_listeners_of(events: DataFrame) -> DataFrame:
    """Each distinct listener (user id and name) of each song title."""
    e = _known_user_events(events).where(F.col("song").isNotNull()).select(
        "song", "user_id", F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"),
        "log_file", "ts", "itemInSession")
    keys = ["song", "user_id"]
    values = ["first_name", "last_name"]
    return last_per_key(e, keys, _log_order([*keys, *values]), values)


#: Of each stored table, the column that deals rows into buckets, and the order within them.
LAYOUT = {"session_item": (["session_id"], ["item_in_session"]),
          "session_playlist": (["session_id"], ["user_id", "item_in_session"]),
          "song_listeners": (["song"], ["user_id"])}


def store_session_tables(events: DataFrame, root: str) -> dict[str, DataFrame]:
    """Build and store the three keyed tables under ``root``, by name."""
    tables = {"session_item": session_item_of(events), "session_playlist": session_playlist_of(events),
              "song_listeners": song_listeners_of(events)}
    return {name: store_query_table(table, name, root, *LAYOUT[name]) for name, table in tables.items()}


def session_tables_job(spark: SparkSession, csv_root: str, out_root: str) -> DataFrame:
    """Consolidate the daily CSVs, then build and store the three keyed tables.

    Tables are replaced on every run; replaying files already loaded yields
    the same keys and the same last-wins values.  Returns row counts.
    """
    datafile = new_version(out_root, "event_datafile")
    events = consolidate_events(spark, csv_root, datafile, compression="gzip")
    consolidated = spark.read.option("header", "true").csv(datafile)
    events = events.cache()
    tables = store_session_tables(events, out_root)
    counts = row_counts({"event_datafile": consolidated, **tables}).cache()
    counts.count()
    events.unpersist()
    return counts


# --- lookups in the stored tables ------------------------------------------------------------

def session_song(session_item: DataFrame, session_id: int, item_in_session: int) -> DataFrame:
    """Artist, song and length heard at one item of a session."""
    found = key_lookup(session_item, ["item_in_session"], session_id=session_id, item_in_session=item_in_session)
    return found.select("artist", "song", "length")


def session_songs(session_playlist: DataFrame, user_id: int, session_id: int) -> DataFrame:
    """Songs of one user's session in order, with the listener's name."""
    found = key_lookup(session_playlist, ["item_in_session"], session_id=session_id, user_id=user_id)
    return found.select("item_in_session", "artist", "song", "first_name", "last_name")


def listeners_of_song(song_listeners: DataFrame, song: str) -> DataFrame:
    """Everyone who heard a song, by user id."""
    found = key_lookup(song_listeners, ["user_id"], song=song)
    return found.select("user_id", "song", "first_name", "last_name")


def _largest_key(table: DataFrame, keys: list[str]):
    """The key with most rows (ties: the smallest), or None for an empty table."""
    counts = table.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return counts.orderBy(F.desc("_n"), *keys).first()


def answer_lookups(tables: dict[str, DataFrame]) -> DataFrame:
    """Three sample answers: the longest playlist, its last item, and the most heard song's listeners.

    One row per row of an answer: ``question``, its ``position`` in order, and
    the columns that the answer lists; the others are NULL.
    """
    columns = {"artist": "string", "song": "string", "length": "double", "first_name": "string", "last_name": "string"}

    def numbered(question: str, answer: DataFrame, order: str | None) -> DataFrame:
        rows = dense_ids(answer, "position", [order]) if order else answer.withColumn("position", F.lit(1))
        return rows.select(F.lit(question).alias("question"), F.col("position").cast("int").alias("position"), *[
            F.col(c) if c in answer.columns else F.lit(None).cast(t).alias(c) for c, t in columns.items()])

    item, playlist, listeners = (tables[name] for name in LAYOUT)
    longest = _largest_key(playlist, ["user_id", "session_id"])
    heard = _largest_key(listeners, ["song"])
    answers = [numbered("listeners", listeners_of_song(listeners, heard["song"] if heard else None), "user_id")]
    user, session = (longest["user_id"], longest["session_id"]) if longest else (None, None)
    songs = session_songs(playlist, user, session)
    last = songs.agg(F.max("item_in_session")).first()[0]
    answers += [numbered("playlist", songs, "item_in_session"), numbered("item", session_song(item, session, last), None)]
    return reduce(DataFrame.unionByName, answers)


# --- registered queries over the input tables ---------------------------------------------------
#
# The consolidated rows equal the log rows that carry an artist, so these read
# the log table directly, where the file name and ts give the log order.

def _events(spark, sf_dir):
    return with_artist(read_table(spark, sf_dir, "listen_events"))


def session_item(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The (session, item) table, stored bucketed by session and sorted for look-ups."""
    return store_query_table(session_item_of(_events(spark, sf_dir)), "session_item",
                             run_dir(spark, "session_item"), *LAYOUT["session_item"])


def session_playlist(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The (user, session, item) table, stored bucketed by session."""
    return store_query_table(session_playlist_of(_events(spark, sf_dir)), "session_playlist",
                             run_dir(spark, "session_playlist"), *LAYOUT["session_playlist"])


def song_listeners(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The (song, user) table, stored bucketed by song."""
    return store_query_table(song_listeners_of(_events(spark, sf_dir)), "song_listeners",
                             run_dir(spark, "song_listeners"), *LAYOUT["song_listeners"])


def session_lookups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store the three keyed tables, then look up a session's songs, one item and a song's listeners."""
    return answer_lookups(store_session_tables(_events(spark, sf_dir), run_dir(spark, "session_lookups")))


# --- the same results in DuckDB SQL ----------------------------------------------------------------

def _last_sql(keys: str, values: str, where: str = "") -> str:
    order = ", ".join(f"{c} DESC NULLS LAST" for c in
                      ["log_file", "ts", "itemInSession"] + [k.strip() for k in keys.split(",")]
                      + [v.strip() for v in values.split(",")])
    return (f"SELECT {keys}, {values} FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY {keys} "
            f"ORDER BY {order}) AS rn FROM e {where}) WHERE rn = 1")


_EVENTS_SQL = """e AS (SELECT *, sessionId AS session_id, itemInSession AS item_in_session,
  TRY_CAST(userId AS BIGINT) AS user_id, firstName AS first_name, lastName AS last_name
  FROM listen_events WHERE artist IS NOT NULL AND artist <> '')"""

SESSION_ITEM_SQL = f"WITH {_EVENTS_SQL} " + _last_sql("session_id, item_in_session", "artist, song, length")
SESSION_PLAYLIST_SQL = f"WITH {_EVENTS_SQL} " + _last_sql(
    "user_id, session_id, item_in_session", "artist, song, first_name, last_name",
    "WHERE userId IS NOT NULL AND userId <> ''")
SONG_LISTENERS_SQL = f"WITH {_EVENTS_SQL} " + _last_sql(
    "song, user_id", "first_name, last_name", "WHERE userId IS NOT NULL AND userId <> '' AND song IS NOT NULL")
SESSION_LOOKUPS_SQL = f"""
WITH i AS ({SESSION_ITEM_SQL}), p AS ({SESSION_PLAYLIST_SQL}), l AS ({SONG_LISTENERS_SQL}),
longest AS (SELECT user_id, session_id, MAX(item_in_session) AS item_in_session FROM p GROUP BY 1, 2
            ORDER BY COUNT(*) DESC, user_id, session_id LIMIT 1),
heard AS (SELECT song FROM l GROUP BY 1 ORDER BY COUNT(*) DESC, song LIMIT 1)
SELECT 'playlist' AS question, ROW_NUMBER() OVER (ORDER BY p.item_in_session)::INT AS position, artist, song,
       NULL::DOUBLE AS length, first_name, last_name FROM p JOIN longest USING (user_id, session_id)
UNION ALL SELECT 'item', 1, artist, song, length, NULL, NULL FROM i JOIN longest USING (session_id, item_in_session)
UNION ALL SELECT 'listeners', ROW_NUMBER() OVER (ORDER BY user_id)::INT, NULL, song, NULL, first_name, last_name
FROM l JOIN heard USING (song)
"""
