"""Questions about listening activity, answered from the raw activity log.

A play is a log row with ``page = 'NextSong'``.  Every query here is a
filter, a partial/final aggregation and at most one join against another
aggregate, so the log is scanned once per query with only the columns used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlane.functions import epoch_ms_to_timestamp, lower_text_udf
from starlane.operators.ids import dense_ids
from starlane.operators.relational import rows_at_max
from starlane.operators.segments import stretch_sizes
from starlane.session import read_table
from starlane.sources.readers import load_manifest


def is_play():
    return F.col("page") == F.lit("NextSong")


def is_home():
    return F.col("page") == F.lit("Home")


def plays(log: DataFrame) -> DataFrame:
    return log.where(is_play())


# --- pages a user never visited -------------------------------------------------

def pages_not_visited_of(log: DataFrame, user_id: str = "") -> DataFrame:
    """Distinct pages of the log that ``user_id`` never visited (NULL page is not a page)."""
    pages = log.where(F.col("page").isNotNull()).select("page").distinct()
    visited = log.where(F.col("userId") == F.lit(user_id)).select("page").distinct()
    return pages.join(visited, "page", "left_anti")


def pages_not_visited(spark: SparkSession, sf_dir: str) -> DataFrame:
    return pages_not_visited_of(read_table(spark, sf_dir, "listen_events"))


PAGES_NOT_VISITED_SQL = """
SELECT DISTINCT page FROM listen_events
WHERE page IS NOT NULL
  AND page NOT IN (SELECT page FROM listen_events WHERE userId = '' AND page IS NOT NULL)
"""


# --- distinct users of one gender ------------------------------------------------

def users_by_gender_of(log: DataFrame, gender: str = "F") -> DataFrame:
    return (log.where(F.col("gender") == F.lit(gender))
            .agg(F.count_distinct("userId").alias("n_users")))


def users_by_gender(spark: SparkSession, sf_dir: str) -> DataFrame:
    return users_by_gender_of(read_table(spark, sf_dir, "listen_events"))


USERS_BY_GENDER_SQL = """
SELECT COUNT(DISTINCT userId) AS n_users FROM listen_events WHERE gender = 'F'
"""


# --- most played artists ----------------------------------------------------------

def artist_plays(log: DataFrame) -> DataFrame:
    """Plays per artist name (exact text); repeated rows count."""
    return (plays(log).where(F.col("artist").isNotNull())
            .groupBy("artist").agg(F.count(F.lit(1)).alias("plays")))


def top_artists_of(log: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` most played artists; equal counts are ordered by name."""
    return artist_plays(log).orderBy(F.desc("plays"), F.asc("artist")).limit(k)


def top_artists(spark: SparkSession, sf_dir: str) -> DataFrame:
    return top_artists_of(read_table(spark, sf_dir, "listen_events"))


TOP_ARTISTS_SQL = """
SELECT artist, COUNT(*) AS plays FROM listen_events
WHERE page = 'NextSong' AND artist IS NOT NULL
GROUP BY artist ORDER BY plays DESC, artist LIMIT 1
"""


def top_artists_ties(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every artist whose play count equals the maximum."""
    return rows_at_max(artist_plays(read_table(spark, sf_dir, "listen_events")), "plays")


TOP_ARTISTS_TIES_SQL = """
WITH c AS (SELECT artist, COUNT(*) AS plays FROM listen_events
           WHERE page = 'NextSong' AND artist IS NOT NULL GROUP BY artist)
SELECT artist, plays FROM c WHERE plays = (SELECT MAX(plays) FROM c)
"""


# --- songs between Home visits ------------------------------------------------------

def songs_between_home_of(log: DataFrame, frame: str = "range") -> DataFrame:
    """Mean number of plays per stretch of a user's history cut at Home visits.

    ``range``: a Home in the same millisecond as a play closes the play's
    stretch.  ``rows``: events are ordered by (ts, itemInSession, sessionId)
    and only Homes strictly later close it.  Stretches without plays do not
    count; the open stretch after the last Home does.
    """
    if frame == "range":
        order, inclusive = ["ts"], True
    elif frame == "rows":
        order, inclusive = ["ts", "itemInSession", "sessionId"], False
    else:
        raise ValueError(f"unknown frame {frame!r}")
    sizes = stretch_sizes(log, "userId", order, is_marker=is_home(), is_member=is_play(),
                          inclusive=inclusive)
    return sizes.agg(F.avg("members").cast("double").alias("avg_songs"))


def songs_between_home(spark: SparkSession, sf_dir: str) -> DataFrame:
    return songs_between_home_of(read_table(spark, sf_dir, "listen_events"), "range")


def songs_between_home_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    return songs_between_home_of(read_table(spark, sf_dir, "listen_events"), "rows")


SONGS_BETWEEN_HOME_SQL = """
WITH s AS (
  SELECT page, userId,
         SUM(CASE WHEN page = 'Home' THEN 1 ELSE 0 END) OVER (
           PARTITION BY userId ORDER BY ts DESC
           RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stretch
  FROM listen_events WHERE page IN ('NextSong', 'Home'))
SELECT AVG(n)::DOUBLE AS avg_songs
FROM (SELECT userId, stretch, COUNT(*) AS n FROM s WHERE page = 'NextSong' GROUP BY userId, stretch)
"""

SONGS_BETWEEN_HOME_ROWS_SQL = """
WITH s AS (
  SELECT page, userId,
         COALESCE(SUM(CASE WHEN page = 'Home' THEN 1 ELSE 0 END) OVER (
           PARTITION BY userId ORDER BY ts DESC, itemInSession DESC, sessionId DESC
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS stretch
  FROM listen_events WHERE page IN ('NextSong', 'Home'))
SELECT AVG(n)::DOUBLE AS avg_songs
FROM (SELECT userId, stretch, COUNT(*) AS n FROM s WHERE page = 'NextSong' GROUP BY userId, stretch)
"""


# --- per-value user code ---------------------------------------------------------------

def lower_song_titles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every catalog title with its Unicode lower-case form, by a vectorised user function."""
    songs = read_table(spark, sf_dir, "song_catalog")
    return songs.select("song_id", "title", lower_text_udf("title").alias("title_lower"))


LOWER_SONG_TITLES_SQL = """
SELECT song_id, title, lower(title) AS title_lower FROM song_catalog
"""


# --- load audit ---------------------------------------------------------------------------

def log_load_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Files of the log load and the rows each contributed."""
    return load_manifest(read_table(spark, sf_dir, "listen_events"), "log_file")


LOAD_MANIFEST_SQL = """
SELECT log_file AS file, COUNT(*) AS n_rows FROM listen_events GROUP BY log_file
"""


# --- consecutive play ids --------------------------------------------------------------

def songplay_dense_ids_of(log: DataFrame, row_position: list | None = None) -> DataFrame:
    """Number plays 1..N in event order; the numbering does not depend on layout.

    ``row_position`` (columns giving each row's place in the input, such as
    its file and row index) lets even identical plays spread over tasks.
    """
    pos = [c.alias(f"_pos{i}") for i, c in enumerate(row_position or [])]
    p = plays(log).select(
        *pos,
        epoch_ms_to_timestamp("ts").alias("start_time"),
        F.col("userId").alias("user_id"),
        F.col("sessionId").alias("session_id"),
        F.col("itemInSession").alias("item_in_session"),
        "song", "artist", "ts", "log_file")
    order = ["ts", "session_id", "item_in_session", "log_file", "user_id", "song", "artist"]
    tiebreak = [F.col(f"_pos{i}") for i in range(len(pos))] or None
    numbered = dense_ids(p, "songplay_id", order, tiebreak=tiebreak)
    return numbered.select("songplay_id", "start_time", "user_id", "session_id",
                           "item_in_session", "song", "artist")


def songplay_dense_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    log = read_table(spark, sf_dir, "listen_events")
    return songplay_dense_ids_of(log, [log["_metadata.file_path"], log["_metadata.row_index"]])


SONGPLAY_DENSE_IDS_SQL = """
SELECT ROW_NUMBER() OVER (ORDER BY ts NULLS FIRST, sessionId NULLS FIRST, itemInSession NULLS FIRST,
                          log_file NULLS FIRST, userId NULLS FIRST, song NULLS FIRST,
                          artist NULLS FIRST) AS songplay_id,
       epoch_ms(ts) AS start_time, userId AS user_id, sessionId AS session_id,
       itemInSession AS item_in_session, song, artist
FROM listen_events WHERE page = 'NextSong'
"""


# --- load and catalog audits, daily activity ---------------------------------------------

def _file_date():
    return F.to_date(F.regexp_extract("log_file", r"(\d{4}-\d{2}-\d{2})-events", 1))


def late_arrivals_of(log: DataFrame) -> DataFrame:
    """Rows that arrived in a file dated after their own UTC day, per (file, event day).

    These are the earlier days a file patches, i.e. the days whose counts an
    incremental load must revise when the file arrives.
    """
    day = F.to_date(epoch_ms_to_timestamp("ts"))
    late = log.select("log_file", _file_date().alias("file_date"), day.alias("event_date")) \
        .where(F.col("event_date") < F.col("file_date"))
    return (late.groupBy("log_file", "file_date", "event_date")
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .withColumn("lag_days", F.datediff("file_date", "event_date")))


def late_arrivals(spark: SparkSession, sf_dir: str) -> DataFrame:
    return late_arrivals_of(read_table(spark, sf_dir, "listen_events"))


LATE_ARRIVALS_SQL = r"""
WITH r AS (
  SELECT log_file, CAST(regexp_extract(log_file, '(\d{4}-\d{2}-\d{2})-events', 1) AS DATE) AS file_date,
         CAST(epoch_ms(ts) AS DATE) AS event_date
  FROM listen_events)
SELECT log_file, file_date, event_date, COUNT(*) AS n_rows,
       CAST(date_diff('day', event_date, file_date) AS INT) AS lag_days
FROM r WHERE event_date < file_date GROUP BY 1, 2, 3
"""


def unmatched_plays_of(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Played (artist, song) pairs with no catalog record of that title and artist name.

    Plays are counted per pair first, so the anti join sees one row per pair.
    """
    counts = (plays(log).where(F.col("song").isNotNull() & F.col("artist").isNotNull())
              .groupBy("artist", "song").agg(F.count(F.lit(1)).alias("plays")))
    known = catalog.select(F.col("artist_name").alias("artist"), F.col("title").alias("song"))
    return counts.join(known, ["artist", "song"], "left_anti")


def unmatched_plays(spark: SparkSession, sf_dir: str) -> DataFrame:
    return unmatched_plays_of(read_table(spark, sf_dir, "listen_events"),
                              read_table(spark, sf_dir, "song_catalog"))


UNMATCHED_PLAYS_SQL = """
SELECT artist, song, COUNT(*) AS plays FROM listen_events e
WHERE page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM song_catalog c WHERE c.artist_name = e.artist AND c.title = e.song)
GROUP BY artist, song
"""


def daily_active_users_of(log: DataFrame) -> DataFrame:
    """Distinct listeners (known user ids with a play) per UTC day and level."""
    p = plays(log).where(F.col("userId").isNotNull() & (F.col("userId") != F.lit("")))
    return (p.groupBy(F.to_date(epoch_ms_to_timestamp("ts")).alias("day"), "level")
            .agg(F.count_distinct("userId").alias("users")))


def daily_active_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    return daily_active_users_of(read_table(spark, sf_dir, "listen_events"))


DAILY_ACTIVE_USERS_SQL = """
SELECT CAST(epoch_ms(ts) AS DATE) AS day, level, COUNT(DISTINCT userId) AS users
FROM listen_events WHERE page = 'NextSong' AND userId IS NOT NULL AND userId <> ''
GROUP BY 1, 2
"""


def session_summary_of(log: DataFrame) -> DataFrame:
    """One row per (user, session): events, plays, first and last event time, length in seconds.

    A partial/final aggregation on (userId, sessionId); the logged-out id ''
    and a NULL user id are ordinary values.
    """
    ts = epoch_ms_to_timestamp("ts")
    out = log.groupBy(F.col("userId").alias("user_id"), F.col("sessionId").alias("session_id")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(is_play()).alias("plays"),
        F.min(ts).alias("first_event"),
        F.max(ts).alias("last_event"),
        ((F.max("ts") - F.min("ts")) / 1000.0).alias("length_s"))
    return out


def session_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    return session_summary_of(read_table(spark, sf_dir, "listen_events"))


SESSION_SUMMARY_SQL = """
SELECT userId AS user_id, sessionId AS session_id, COUNT(*) AS events,
       COUNT(*) FILTER (WHERE page = 'NextSong') AS plays,
       epoch_ms(MIN(ts)) AS first_event, epoch_ms(MAX(ts)) AS last_event,
       (MAX(ts) - MIN(ts)) / 1000.0 AS length_s
FROM listen_events GROUP BY userId, sessionId
"""
