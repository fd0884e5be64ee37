"""Star schema of song plays: songs, artists, users, time and play facts.

Three profiles build the star from the same raw song catalog and activity
log and deliberately give different answers:

``upsert``     keyed inserts: one row per key, the first record wins (names
               and gender from a user's first play, level from the last);
               every play is kept and resolved on title, artist and exact
               duration, with NULL ids when nothing matches.
``warehouse``  staged copies (text cut to 256 bytes, ts as a timestamp),
               then distinct rows; plays join every song with the same title
               and artist name, unmatched plays are dropped.
``lake``       distinct rows written as Parquet, partitioned; plays are
               distinct to the second and join songs on title and artist.

All keyed choices are ``min_by``/``max_by`` aggregations with an explicit
total order, so they combine map-side and do not depend on file order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlane.functions import (
    calendar_parts,
    epoch_ms_to_second,
    epoch_ms_to_timestamp,
    truncate_utf8,
    weekday_label,
)
from starlane.operators.ids import unique_ids
from starlane.operators.keyed import first_per_key
from starlane.operators.relational import lookup_join, skew_join
from starlane.session import read_table, run_dir
from starlane.sources.sinks import replace_table

VARCHAR_BYTES = 256

# Catalog records in arrival order for first-wins keys (NULLs first).
SONG_ORDER = ["song_id", "title", "artist_name", "year", "duration", "artist_id",
              "artist_location", "artist_latitude", "artist_longitude"]
# Plays in arrival order for first/last-wins user attributes (NULLs first).
USER_EVENT_ORDER = ["ts", "sessionId", "itemInSession", "log_file", "firstName", "lastName",
                    "gender", "level"]

FACT_COLUMNS = ["songplay_id", "start_time", "user_id", "level", "song_id", "artist_id",
                "session_id", "location", "user_agent"]


def plays_of(log: DataFrame) -> DataFrame:
    """Play events: log rows with page = 'NextSong'."""
    return log.where(F.col("page") == F.lit("NextSong"))


def known_users(log: DataFrame) -> DataFrame:
    """Rows whose user id is neither NULL nor the empty id of logged-out visitors."""
    return log.where(F.col("userId").isNotNull() & (F.col("userId") != F.lit("")))


def user_id_bigint() -> F.Column:
    """The text user id as a 64-bit integer (NULL when it is not a number)."""
    return F.col("userId").try_cast("bigint")


# --- staging ----------------------------------------------------------------------------

def stage_songs(catalog: DataFrame) -> DataFrame:
    """The catalog as staged: text cut to 256 bytes on whole characters, counts as int."""
    return catalog.select(
        F.col("num_songs").cast("int").alias("num_songs"),
        truncate_utf8("artist_id", VARCHAR_BYTES).alias("artist_id"),
        F.col("artist_latitude").cast("double").alias("artist_latitude"),
        F.col("artist_longitude").cast("double").alias("artist_longitude"),
        truncate_utf8("artist_location", VARCHAR_BYTES).alias("artist_location"),
        truncate_utf8("artist_name", VARCHAR_BYTES).alias("artist_name"),
        truncate_utf8("song_id", VARCHAR_BYTES).alias("song_id"),
        truncate_utf8("title", VARCHAR_BYTES).alias("title"),
        F.col("duration").cast("double").alias("duration"),
        F.col("year").cast("int").alias("year"),
    )


def stage_events(log: DataFrame, *others: str) -> DataFrame:
    """The log as staged: one column per JSON field, ts as a UTC timestamp, user id as bigint.

    Columns named in ``others`` are kept as they are.
    """
    uid = F.when(F.col("userId") != F.lit(""), user_id_bigint())
    return log.select(
        "artist", "auth",
        F.col("firstName").alias("first_name"), "gender",
        F.col("itemInSession").alias("item_in_session"),
        F.col("lastName").alias("last_name"), "length", "level", "location", "method", "page",
        "registration", F.col("sessionId").alias("session_id"), "song",
        F.col("status").cast("int").alias("status"),
        epoch_ms_to_timestamp("ts").alias("ts"),
        F.col("userAgent").alias("user_agent"),
        uid.alias("user_id"), *others,
    )


# --- upsert profile -----------------------------------------------------------------------

def dim_songs_upsert_of(catalog: DataFrame) -> DataFrame:
    keyed = catalog.where(F.col("song_id").isNotNull())
    return first_per_key(keyed, ["song_id"], SONG_ORDER, ["title", "artist_id", "year", "duration"])


def dim_artists_upsert_of(catalog: DataFrame) -> DataFrame:
    keyed = catalog.where(F.col("artist_id").isNotNull())
    first = first_per_key(keyed, ["artist_id"], SONG_ORDER,
                          ["artist_name", "artist_location", "artist_latitude", "artist_longitude"])
    return first.select("artist_id", F.col("artist_name").alias("name"),
                        F.col("artist_location").alias("location"),
                        F.col("artist_latitude").alias("latitude"),
                        F.col("artist_longitude").alias("longitude"))


def dim_users_upsert_of(log: DataFrame) -> DataFrame:
    p = known_users(plays_of(log)).withColumn("user_id", user_id_bigint())
    order = F.struct(*[F.col(c) for c in USER_EVENT_ORDER])
    agg = p.groupBy("user_id").agg(
        F.min_by(F.struct("firstName", "lastName", "gender"), order).alias("_first"),
        F.max_by(F.col("level"), order).alias("level"))
    return agg.select("user_id", F.col("_first.firstName").alias("first_name"),
                      F.col("_first.lastName").alias("last_name"),
                      F.col("_first.gender").alias("gender"), "level")


def _time_rows(start_times: DataFrame, weekday_style: str) -> DataFrame:
    ts = F.col("start_time")
    parts = calendar_parts(ts)
    return start_times.select("start_time", *[c.alias(n) for n, c in parts.items()],
                              weekday_label(ts, weekday_style).alias("weekday"))


def dim_time_upsert_of(log: DataFrame) -> DataFrame:
    """One row per distinct play time (milliseconds kept), with calendar parts."""
    times = plays_of(log).select("ts").distinct().select(epoch_ms_to_timestamp("ts").alias("start_time"))
    return _time_rows(times, "full")


def song_lookup_upsert(catalog: DataFrame) -> DataFrame:
    """Songs of the song dimension with the name of their artist in the artist dimension."""
    songs = dim_songs_upsert_of(catalog)
    artists = dim_artists_upsert_of(catalog).select("artist_id", "name")
    return songs.join(artists, "artist_id").select("title", "name", "duration", "song_id", "artist_id")


def fact_songplays_upsert_of(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every play of a known user; song and artist ids of one exact match, else NULL."""
    p = known_users(plays_of(log)).select(
        epoch_ms_to_timestamp("ts").alias("start_time"), user_id_bigint().alias("user_id"), "level",
        F.col("sessionId").alias("session_id"), "location", F.col("userAgent").alias("user_agent"),
        "song", "artist", "length")
    resolved = lookup_join(p, song_lookup_upsert(catalog), ["song", "artist", "length"],
                           ["title", "name", "duration"], ["song_id", "artist_id"])
    return unique_ids(resolved, "songplay_id").select(*FACT_COLUMNS)


# --- warehouse profile ----------------------------------------------------------------------

def dim_songs_warehouse_of(staged_songs: DataFrame) -> DataFrame:
    return (staged_songs.where(F.col("song_id").isNotNull())
            .select("song_id", "title", "year", "duration", "artist_id").distinct())


def dim_artists_warehouse_of(staged_songs: DataFrame) -> DataFrame:
    return (staged_songs.where(F.col("artist_id").isNotNull())
            .select("artist_id", F.col("artist_name").alias("name"),
                    F.col("artist_location").alias("location"),
                    F.col("artist_latitude").alias("latitude"),
                    F.col("artist_longitude").alias("longitude")).distinct())


def dim_users_warehouse_of(staged_events: DataFrame) -> DataFrame:
    return (staged_events.where((F.col("page") == "NextSong") & F.col("user_id").isNotNull())
            .select("user_id", "first_name", "last_name", "gender", "level").distinct())


def fact_songplays_warehouse_of(staged_events: DataFrame, staged_songs: DataFrame) -> DataFrame:
    """Distinct plays joined to every staged song with the same title and artist name."""
    p = staged_events.where((F.col("page") == "NextSong") & F.col("user_id").isNotNull()).select(
        F.col("ts").alias("start_time"), "user_id", "level", "session_id", "location",
        "user_agent", "song", "artist")
    s = staged_songs.select("title", "artist_name", "song_id", "artist_id").distinct()
    joined = skew_join(p, s, ["song", "artist"], ["title", "artist_name"])
    facts = joined.select(*FACT_COLUMNS[1:]).distinct()
    return unique_ids(facts, "songplay_id").select(*FACT_COLUMNS)


def dim_time_warehouse_of(facts: DataFrame) -> DataFrame:
    return _time_rows(facts.select("start_time").distinct(), "digit0")


# --- lake profile -------------------------------------------------------------------------

def dim_songs_lake_of(catalog: DataFrame) -> DataFrame:
    return catalog.select("song_id", "title", "artist_id", "artist_name", "year", "duration").distinct()


def dim_artists_lake_of(catalog: DataFrame) -> DataFrame:
    return catalog.select("artist_id", "artist_name", "artist_location", "artist_longitude",
                          "artist_latitude").distinct()


def dim_users_lake_of(log: DataFrame) -> DataFrame:
    return plays_of(log).select("userId", "firstName", "lastName", "gender", "level").distinct()


def dim_time_lake_of(log: DataFrame) -> DataFrame:
    """One row per distinct play second, with calendar parts."""
    secs = plays_of(log).select(F.floor(F.col("ts") / 1000).alias("_s")).distinct()
    ts = epoch_ms_to_second(F.col("_s") * 1000)
    t = secs.select(ts.alias("timestamp"))
    c = F.col("timestamp")
    return t.select("timestamp", F.hour(c).alias("hour"), F.dayofmonth(c).alias("day"),
                    F.weekofyear(c).alias("week"), weekday_label(c, "number1").alias("weekday"),
                    weekday_label(c, "abbrev").alias("weekday_name"),
                    F.month(c).alias("month"), F.year(c).alias("year"))


LAKE_FACT_COLUMNS = FACT_COLUMNS + ["title", "artist_name", "year", "month"]


def fact_songplays_lake_of(log: DataFrame, songs: DataFrame) -> DataFrame:
    """Distinct plays (to the second) joined to songs on title and artist name."""
    p = plays_of(log).select(
        F.col("artist").alias("artist_name"), "level", "location",
        F.col("sessionId").alias("session_id"), F.col("song").alias("title"),
        F.col("userAgent").alias("user_agent"), F.col("userId").alias("user_id"),
        epoch_ms_to_second("ts").alias("start_time")).distinct()
    s = songs.select("song_id", "title", "artist_id", "artist_name").distinct()
    joined = skew_join(p, s, ["title", "artist_name"], ["title", "artist_name"])
    facts = joined.select(*LAKE_FACT_COLUMNS[1:-2], F.year("start_time").alias("year"),
                          F.month("start_time").alias("month"))
    # Both sides are distinct, so the joined rows are too.
    return unique_ids(facts, "songplay_id").select(*LAKE_FACT_COLUMNS)


# --- registered queries over the input tables ---------------------------------------------------

def _log(spark, sf_dir):
    return read_table(spark, sf_dir, "listen_events")


def _catalog(spark, sf_dir):
    return read_table(spark, sf_dir, "song_catalog")


def dim_songs_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    return dim_songs_upsert_of(_catalog(spark, sf_dir))


def dim_artists_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    return dim_artists_upsert_of(_catalog(spark, sf_dir))


def dim_users_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    return dim_users_upsert_of(_log(spark, sf_dir))


def dim_time_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    return dim_time_upsert_of(_log(spark, sf_dir))


def fact_songplays_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    return fact_songplays_upsert_of(_log(spark, sf_dir), _catalog(spark, sf_dir))


def dim_songs_warehouse(spark: SparkSession, sf_dir: str) -> DataFrame:
    return dim_songs_warehouse_of(stage_songs(_catalog(spark, sf_dir)))


def dim_artists_warehouse(spark: SparkSession, sf_dir: str) -> DataFrame:
    return dim_artists_warehouse_of(stage_songs(_catalog(spark, sf_dir)))


def dim_users_warehouse(spark: SparkSession, sf_dir: str) -> DataFrame:
    return dim_users_warehouse_of(stage_events(_log(spark, sf_dir)))


def fact_songplays_warehouse(spark: SparkSession, sf_dir: str) -> DataFrame:
    return fact_songplays_warehouse_of(stage_events(_log(spark, sf_dir)),
                                       stage_songs(_catalog(spark, sf_dir)))


def dim_time_warehouse(spark: SparkSession, sf_dir: str) -> DataFrame:
    return dim_time_warehouse_of(fact_songplays_warehouse(spark, sf_dir))


def dim_songs_lake(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct songs, stored partitioned by year and artist id, read back."""
    out = run_dir(spark, "dim_songs_lake")
    return replace_table(dim_songs_lake_of(_catalog(spark, sf_dir)), "songs", out,
                         partition_by=["year", "artist_id"], many_folders=True)


def dim_artists_lake(spark: SparkSession, sf_dir: str) -> DataFrame:
    out = run_dir(spark, "dim_artists_lake")
    return replace_table(dim_artists_lake_of(_catalog(spark, sf_dir)), "artists", out)


def dim_users_lake(spark: SparkSession, sf_dir: str) -> DataFrame:
    out = run_dir(spark, "dim_users_lake")
    return replace_table(dim_users_lake_of(_log(spark, sf_dir)), "users", out)


def dim_time_lake(spark: SparkSession, sf_dir: str) -> DataFrame:
    out = run_dir(spark, "dim_time_lake")
    return replace_table(dim_time_lake_of(_log(spark, sf_dir)), "time", out,
                         partition_by=["year", "month"])


def fact_songplays_lake(spark: SparkSession, sf_dir: str) -> DataFrame:
    out = run_dir(spark, "fact_songplays_lake")
    facts = fact_songplays_lake_of(_log(spark, sf_dir), dim_songs_lake_of(_catalog(spark, sf_dir)))
    return replace_table(facts, "songplays", out, partition_by=["year", "month"])


def star_top_artists(spark: SparkSession, sf_dir: str, k: int = 10) -> DataFrame:
    """Plays per artist name through the warehouse star, top ``k`` (ties by name)."""
    staged = stage_songs(_catalog(spark, sf_dir))
    facts = fact_songplays_warehouse_of(stage_events(_log(spark, sf_dir)), staged)
    artists = dim_artists_warehouse_of(staged).select("artist_id", F.col("name").alias("artist_name"))
    # Facts are counted per artist id before the join, so a very popular artist is one row.
    per_id = facts.groupBy("artist_id").agg(F.count(F.lit(1)).alias("_n"))
    counts = (per_id.join(artists, "artist_id")
              .groupBy("artist_name").agg(F.sum("_n").alias("plays")))
    return counts.orderBy(F.desc("plays"), F.asc("artist_name")).limit(k)


def plays_by_weekday_hour(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Plays per weekday and hour of the upsert star's facts.

    Each fact joins exactly one time row (the time dimension holds every play
    time, one row per time) and the count needs nothing else from the facts,
    so the weekday and hour are taken from the fact's own start time instead of
    joining two fact-sized tables.
    """
    p = known_users(plays_of(_log(spark, sf_dir))).select(epoch_ms_to_timestamp("ts").alias("t"))
    counts = p.groupBy(weekday_label(F.col("t"), "full").alias("weekday"),
                       F.hour("t").alias("hour")).agg(F.count(F.lit(1)).alias("plays"))
    return counts.orderBy(F.desc("plays"), "weekday", "hour")


# --- the same results in DuckDB SQL ----------------------------------------------------------------

_SONG_ORDER_SQL = ", ".join(f"{c} NULLS FIRST" for c in SONG_ORDER)
_USER_ORDER_SQL = ", ".join(f"{c} NULLS FIRST" for c in USER_EVENT_ORDER)

DIM_SONGS_UPSERT_SQL = f"""
SELECT song_id, title, artist_id, year, duration FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY song_id ORDER BY {_SONG_ORDER_SQL}) AS rn
  FROM song_catalog WHERE song_id IS NOT NULL) WHERE rn = 1
"""

DIM_ARTISTS_UPSERT_SQL = f"""
SELECT artist_id, artist_name AS name, artist_location AS location,
       artist_latitude AS latitude, artist_longitude AS longitude FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY artist_id ORDER BY {_SONG_ORDER_SQL}) AS rn
  FROM song_catalog WHERE artist_id IS NOT NULL) WHERE rn = 1
"""

DIM_USERS_UPSERT_SQL = f"""
WITH p AS (SELECT *, CAST(userId AS BIGINT) AS uid FROM listen_events
           WHERE page = 'NextSong' AND userId IS NOT NULL AND userId <> ''),
f AS (SELECT uid, firstName, lastName, gender,
             ROW_NUMBER() OVER (PARTITION BY uid ORDER BY {_USER_ORDER_SQL}) AS rn FROM p),
l AS (SELECT uid, level,
             ROW_NUMBER() OVER (PARTITION BY uid ORDER BY {_USER_ORDER_SQL.replace('NULLS FIRST', 'DESC NULLS LAST')}) AS rn
      FROM p)
SELECT f.uid AS user_id, firstName AS first_name, lastName AS last_name, gender, level
FROM f JOIN l ON f.uid = l.uid AND l.rn = 1 WHERE f.rn = 1
"""

DIM_TIME_UPSERT_SQL = """
SELECT t AS start_time, hour(t)::INT AS hour, day(t)::INT AS day, weekofyear(t)::INT AS week,
       month(t)::INT AS month, year(t)::INT AS year, dayname(t) AS weekday
FROM (SELECT DISTINCT epoch_ms(ts) AS t FROM listen_events WHERE page = 'NextSong')
"""


def _cut256_sql(c: str) -> str:
    """DuckDB expression: longest whole-character prefix of ``c`` within 256 UTF-8 bytes."""
    return (f"CASE WHEN {c} IS NULL OR strlen({c}) <= 256 THEN {c} ELSE left({c}, CAST(list_max("
            f"list_filter(range(0, length({c}) + 1), lambda i: strlen(left({c}, CAST(i AS INT))) <= 256))"
            f" AS INT)) END")


_STAGED_SONGS_SQL = f"""
staged AS (
  SELECT {_cut256_sql('song_id')} AS song_id, {_cut256_sql('title')} AS title,
         {_cut256_sql('artist_id')} AS artist_id, {_cut256_sql('artist_name')} AS artist_name,
         {_cut256_sql('artist_location')} AS artist_location, artist_latitude, artist_longitude,
         duration, CAST(year AS INT) AS year
  FROM song_catalog)
"""

DIM_SONGS_WAREHOUSE_SQL = f"""
WITH {_STAGED_SONGS_SQL}
SELECT DISTINCT song_id, title, year, duration, artist_id FROM staged WHERE song_id IS NOT NULL
"""

DIM_ARTISTS_WAREHOUSE_SQL = f"""
WITH {_STAGED_SONGS_SQL}
SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
       artist_latitude AS latitude, artist_longitude AS longitude
FROM staged WHERE artist_id IS NOT NULL
"""

DIM_USERS_WAREHOUSE_SQL = """
SELECT DISTINCT CAST(userId AS BIGINT) AS user_id, firstName AS first_name,
       lastName AS last_name, gender, level
FROM listen_events WHERE page = 'NextSong' AND userId IS NOT NULL AND userId <> ''
"""

FACT_SONGPLAYS_WAREHOUSE_SQL = f"""
WITH {_STAGED_SONGS_SQL}
SELECT DISTINCT epoch_ms(e.ts) AS start_time, CAST(e.userId AS BIGINT) AS user_id, e.level,
       s.song_id, s.artist_id, e.sessionId AS session_id, e.location, e.userAgent AS user_agent
FROM listen_events e JOIN staged s ON e.song = s.title AND e.artist = s.artist_name
WHERE e.page = 'NextSong' AND e.userId IS NOT NULL AND e.userId <> ''
"""

DIM_TIME_WAREHOUSE_SQL = f"""
WITH {_STAGED_SONGS_SQL},
f AS (SELECT DISTINCT epoch_ms(e.ts) AS t
      FROM listen_events e JOIN staged s ON e.song = s.title AND e.artist = s.artist_name
      WHERE e.page = 'NextSong' AND e.userId IS NOT NULL AND e.userId <> '')
SELECT t AS start_time, hour(t)::INT AS hour, day(t)::INT AS day, weekofyear(t)::INT AS week,
       month(t)::INT AS month, year(t)::INT AS year, CAST(dayofweek(t) AS VARCHAR) AS weekday
FROM f
"""

DIM_SONGS_LAKE_SQL = """
SELECT DISTINCT song_id, title, artist_id, artist_name, year, duration FROM song_catalog
"""

DIM_ARTISTS_LAKE_SQL = """
SELECT DISTINCT artist_id, artist_name, artist_location, artist_longitude, artist_latitude
FROM song_catalog
"""

DIM_USERS_LAKE_SQL = """
SELECT DISTINCT userId, firstName, lastName, gender, level FROM listen_events WHERE page = 'NextSong'
"""

DIM_TIME_LAKE_SQL = """
SELECT t AS timestamp, hour(t)::INT AS hour, day(t)::INT AS day, weekofyear(t)::INT AS week,
       (dayofweek(t) + 1)::INT AS weekday, strftime(t, '%a') AS weekday_name,
       month(t)::INT AS month, year(t)::INT AS year
FROM (SELECT DISTINCT epoch_ms((ts // 1000) * 1000) AS t FROM listen_events WHERE page = 'NextSong')
"""

STAR_TOP_ARTISTS_SQL = f"""
WITH {_STAGED_SONGS_SQL},
f AS (SELECT DISTINCT epoch_ms(e.ts) AS start_time, CAST(e.userId AS BIGINT) AS user_id, e.level,
             s.song_id, s.artist_id, e.sessionId, e.location, e.userAgent
      FROM listen_events e JOIN staged s ON e.song = s.title AND e.artist = s.artist_name
      WHERE e.page = 'NextSong' AND e.userId IS NOT NULL AND e.userId <> ''),
a AS (SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude
      FROM staged WHERE artist_id IS NOT NULL)
SELECT a.artist_name, COUNT(*) AS plays FROM f JOIN a ON f.artist_id = a.artist_id
GROUP BY a.artist_name ORDER BY plays DESC, a.artist_name LIMIT 10
"""

PLAYS_BY_WEEKDAY_HOUR_SQL = """
SELECT dayname(epoch_ms(ts)) AS weekday, hour(epoch_ms(ts))::INT AS hour, COUNT(*) AS plays
FROM listen_events WHERE page = 'NextSong' AND userId IS NOT NULL AND userId <> ''
GROUP BY 1, 2 ORDER BY plays DESC, weekday, hour
"""

# Fact tables: ids are unique but otherwise open, so the SQL leaves them out.
FACT_SONGPLAYS_UPSERT_SQL = f"""
WITH songs AS (
  SELECT song_id, title, artist_id, duration FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY song_id ORDER BY {_SONG_ORDER_SQL}) AS rn
    FROM song_catalog WHERE song_id IS NOT NULL) WHERE rn = 1),
artists AS (
  SELECT artist_id, artist_name AS name FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY artist_id ORDER BY {_SONG_ORDER_SQL}) AS rn
    FROM song_catalog WHERE artist_id IS NOT NULL) WHERE rn = 1),
lookup AS (
  SELECT s.title, a.name, s.duration, MIN(s.song_id) AS song_id
  FROM songs s JOIN artists a ON s.artist_id = a.artist_id GROUP BY 1, 2, 3)
SELECT epoch_ms(e.ts) AS start_time, CAST(e.userId AS BIGINT) AS user_id, e.level,
       l.song_id, s.artist_id, e.sessionId AS session_id, e.location, e.userAgent AS user_agent
FROM listen_events e
LEFT JOIN lookup l ON e.song = l.title AND e.artist = l.name AND e.length = l.duration
LEFT JOIN songs s ON s.song_id = l.song_id
WHERE e.page = 'NextSong' AND e.userId IS NOT NULL AND e.userId <> ''
"""

FACT_SONGPLAYS_LAKE_SQL = """
WITH p AS (
  SELECT DISTINCT artist AS artist_name, level, location, sessionId AS session_id, song AS title,
         userAgent AS user_agent, userId AS user_id, epoch_ms((ts // 1000) * 1000) AS start_time
  FROM listen_events WHERE page = 'NextSong'),
s AS (SELECT DISTINCT song_id, title, artist_id, artist_name FROM song_catalog)
SELECT DISTINCT p.start_time, p.user_id, p.level, s.song_id, s.artist_id, p.session_id,
       p.location, p.user_agent, p.title, p.artist_name,
       year(p.start_time)::INT AS year, month(p.start_time)::INT AS month
FROM p JOIN s ON p.title = s.title AND p.artist_name = s.artist_name
"""
