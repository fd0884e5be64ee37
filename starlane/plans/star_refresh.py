"""Keeping the upsert star and a daily summary current from deliveries.

A delivery brings log rows or catalog records.  The tables then equal those
that a rebuild over everything delivered so far would give, but only the days
whose plays change are written:

* Songs, artists and users are decided by a first or last record.  The records
  that decide are stored, so a delivery is compared with these alone.
* Plays are stored by UTC day, with the names they were resolved by.  A later
  catalog record rewrites the days with plays that it resolves otherwise.
* The ids that names resolve to are stored too, and so are a delivery's plays
  once they have theirs: checks, summary and facts read them from there.
* Log rows carry the name of their delivery, so one that comes again is
  recognised, and one that comes again corrected takes its own place.

What decides (the stored records) is replaced last: a run that fails halfway
leaves them as they were, and delivering again finishes the work.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starlane.functions import epoch_ms_to_timestamp
from starlane.operators.ids import unique_ids
from starlane.operators.keyed import first_per_key, last_per_key
from starlane.operators.relational import lookup_join
from starlane.plans import star as S
from starlane.sources.sinks import replace_partitions, replace_table, reset_tables

SUMMARY = T.StructType([T.StructField("play_date", T.DateType()), *[
    T.StructField(c, T.LongType()) for c in ("plays", "matched_plays", "listeners")]])

_NAMES = ["song", "artist", "length"]
_FOUND = ["song_id", "artist_id"]
_PLAY = [c for c in S.FACT_COLUMNS if c not in ("songplay_id", *_FOUND)] + _NAMES


def _day(time: Column) -> Column:
    """The partition of a play: its UTC day as text; plays without a time have one of their own."""
    return F.coalesce(F.to_date(time).cast("string"), F.lit("none"))


def deciding_records(catalog: DataFrame) -> DataFrame:
    """The catalog records that decide a song or an artist: at most one for each."""
    records = catalog.select(*S.SONG_ORDER)
    firsts = [first_per_key(records.where(F.col(key).isNotNull()), [key], S.SONG_ORDER).select(*S.SONG_ORDER)
              for key in ("song_id", "artist_id")]
    return firsts[0].unionByName(firsts[1]).distinct()


def deciding_plays(log: DataFrame) -> DataFrame:
    """The plays that decide a user's names and level: the first and the last of each user."""
    columns = ["page", "userId", *S.USER_EVENT_ORDER]
    plays = S.known_users(S.plays_of(log)).select(*columns, S.user_id_bigint().alias("user_id"))
    ends = [pick(plays, ["user_id"], S.USER_EVENT_ORDER, columns).select(*columns) for pick in (first_per_key, last_per_key)]
    return ends[0].unionByName(ends[1]).distinct()


def _resolved(catalog: DataFrame) -> DataFrame:
    """The song and artist id that plays get, by title, artist name and duration."""
    return (S.song_lookup_upsert(catalog).groupBy("title", "name", "duration")
            .agg(F.min(F.struct(*_FOUND)).alias("found")).select("title", "name", "duration", "found.*"))


def _fingerprints(plays: DataFrame) -> DataFrame:
    """Row count and two sums of row hashes per day, equal for equal multisets of plays."""
    row, part = F.xxhash64(*_PLAY, *_FOUND), F.lit(1 << 31)
    return plays.groupBy("day").agg(F.count(F.lit(1)).alias("n"), F.sum(F.pmod(row, part)).alias("low"),
                                    F.sum(F.pmod(F.shiftrightunsigned(row, 31), part)).alias("high"))


@dataclass
class StarRefresh:
    """An upsert star in catalog database ``database``, stored under ``root``.

    Tables: ``songs``, ``artists``, ``users``, ``time``, ``songplays`` and
    ``daily_summary`` (plays, matched plays and listeners of each UTC day).
    Deliveries to one star must not run at the same time.
    """

    spark: SparkSession
    database: str
    root: str

    def __post_init__(self) -> None:
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`")

    def _table(self, name: str, like: DataFrame | T.StructType) -> DataFrame:
        """A stored table, created without rows on first use."""
        full = f"{self.database}.{name}"
        if not self.spark.catalog.tableExists(full):
            reset_tables(self.spark, {full: like if isinstance(like, T.StructType) else like.schema}, self.root)
        return self.spark.table(full)

    def _store(self, rows: DataFrame, name: str) -> DataFrame:
        return replace_table(rows, f"{self.database}.{name}", self.root)

    def _plays(self) -> DataFrame | None:
        name = f"{self.database}.plays_by_day"
        return self.spark.table(name) if self.spark.catalog.tableExists(name) else None

    def _matches(self) -> DataFrame:
        """The stored ids by title, artist name and duration; taken from the deciding records on first use."""
        name = f"{self.database}.song_matches"
        if self.spark.catalog.tableExists(name):
            return self.spark.table(name)
        records = self._table("deciding_records", T.StructType([
            T.StructField(c, T.LongType() if c == "year" else T.DoubleType() if c in (
                "duration", "artist_latitude", "artist_longitude") else T.StringType()) for c in S.SONG_ORDER]))
        return self._store(_resolved(records), "song_matches")

    def summary(self) -> DataFrame:
        return self._table("daily_summary", SUMMARY)

    def _rewrite_days(self, plays: DataFrame, days: list[str]) -> None:
        """Replace all plays of ``days`` and their lines of the summary.

        The summary goes first: if the run fails in between, the plays still
        show that the days are to be done.
        """
        of_days = plays.groupBy(F.to_date("start_time").alias("play_date")).agg(
            F.count(F.lit(1)).alias("plays"), F.count("song_id").alias("matched_plays"),
            F.count_distinct("user_id").alias("listeners"))
        others = self.summary().where(~_day(F.col("play_date")).isin(days))
        self._store(others.unionByName(of_days), "daily_summary")
        replace_partitions(plays, f"{self.database}.plays_by_day", self.root, ["day"], [{"day": d} for d in days])
        self.spark.sql(f"CREATE OR REPLACE VIEW `{self.database}`.songplays AS "
                       f"SELECT {', '.join(S.FACT_COLUMNS)} FROM `{self.database}`.plays_by_day")

    def deliver_songs(self, catalog: DataFrame) -> None:
        """Add catalog records; plays delivered earlier are matched again where the records change their match."""
        before = self._table("deciding_records", catalog.select(*S.SONG_ORDER))
        after = self._store(deciding_records(before.unionByName(catalog.select(*S.SONG_ORDER))), "next_records")
        if after.subtract(before).isEmpty():
            return
        plays, old = self._plays(), self._matches()
        new = self._store(_resolved(after), "next_matches")
        if plays is not None:
            names = new.subtract(old).unionByName(old.subtract(new)).select("title", "name", "duration").distinct()
            hit = plays.join(names, [plays["song"] == names["title"], plays["artist"] == names["name"],
                                     plays["length"] == names["duration"]], "left_semi")
            days = [r.day for r in hit.select("day").distinct().collect()]
            if days:
                again = lookup_join(plays.where(F.col("day").isin(days)).drop(*_FOUND), new, _NAMES,
                                    ["title", "name", "duration"], _FOUND)
                self._rewrite_days(self._store(again.select(*plays.columns), "next_songplays"), days)
        self._store(S.dim_songs_upsert_of(after), "songs")
        self._store(S.dim_artists_upsert_of(after), "artists")
        self._store(new, "song_matches")
        self._store(after, "deciding_records")

    def deliver_log(self, log: DataFrame, delivery: str) -> None:
        """Add the log rows of ``delivery``, or replace its plays if it came before."""
        times = S.dim_time_upsert_of(log)
        known = self._table("time", times).select(F.col("start_time").alias("known"))
        fresh = self._store(times.join(known, times["start_time"].eqNullSafe(known["known"]), "left_anti"), "next_times")
        if not fresh.isEmpty():
            fresh.write.insertInto(f"{self.database}.time")

        ends = deciding_plays(log)
        before = self._table("deciding_plays", ends)
        after = self._store(deciding_plays(before.unionByName(ends)), "next_plays")
        if not after.subtract(before).isEmpty():
            self._store(S.dim_users_upsert_of(after), "users")
            self._store(after, "deciding_plays")

        self._deliver_plays(log, delivery)

    def _deliver_plays(self, log: DataFrame, delivery: str) -> None:
        plays = S.known_users(S.plays_of(log)).select(
            epoch_ms_to_timestamp("ts").alias("start_time"), S.user_id_bigint().alias("user_id"), "level",
            F.col("sessionId").alias("session_id"), "location", F.col("userAgent").alias("user_agent"), *_NAMES)
        plays = lookup_join(plays, self._matches(), _NAMES, ["title", "name", "duration"], _FOUND)
        plays = self._store(plays.withColumns({"delivery": F.lit(delivery), "day": _day(F.col("start_time"))}),
                            "next_songplays")
        stored, first_id = self._plays(), 0
        prints = _fingerprints(plays)
        if stored is not None:
            same = _fingerprints(stored.where(F.col("delivery") == delivery))
            prints = prints.subtract(same).unionByName(same.subtract(prints))
            first_id = (stored.agg(F.max("songplay_id")).first()[0] or 0) + 1
        days = [r.day for r in prints.select("day").distinct().collect()]
        if not days:
            return
        rows = unique_ids(plays.where(F.col("day").isin(days)), "songplay_id").withColumn(
            "songplay_id", F.col("songplay_id") + F.lit(first_id))
        if stored is not None:
            rows = rows.unionByName(stored.where(F.col("day").isin(days) & (F.col("delivery") != delivery)))
        self._rewrite_days(rows, days)
