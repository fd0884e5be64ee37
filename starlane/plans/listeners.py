"""What listeners do over time: artists heard together, subscription spells, monthly retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlane.functions import epoch_ms_to_timestamp
from starlane.operators.baskets import items_together
from starlane.operators.ids import dense_ids
from starlane.operators.segments import value_runs
from starlane.plans.star import USER_EVENT_ORDER, known_users, plays_of, user_id_bigint
from starlane.session import read_table


def artists_played_together_of(log: DataFrame, k: int = 10) -> DataFrame:
    """For each artist, the ``k`` other artists that share most sessions with it (ties by name).

    Pairs of artists are counted by number, which takes less room than names.
    Artists are numbered by name, so numbers settle ties as names do.
    """
    plays = known_users(plays_of(log)).where(F.col("artist") != "").select("userId", "sessionId", "artist")
    names = dense_ids(plays.select("artist").distinct(), "number", ["artist"])
    together = items_together(plays.join(names, "artist"), ["userId", "sessionId"], "number")
    # Each task keeps its own first k of an artist before the shuffle.
    place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("baskets"), "other"))
    first = together.withColumn("rank", place).where(F.col("rank") <= k)
    others = names.select(F.col("number").alias("other"), F.col("artist").alias("other_artist"))
    return first.join(names.withColumnRenamed("number", "item"), "item").join(others, "other").select(
        "artist", "rank", "other_artist", F.col("baskets").alias("sessions"))


def subscription_history_of(log: DataFrame, partitions: int | None = None) -> DataFrame:
    """Spells of equal subscription level in each user's plays, with the time each began and ended."""
    plays = known_users(plays_of(log)).withColumn("user_id", user_id_bigint())
    runs = value_runs(plays, "user_id", USER_EVENT_ORDER, "level", partitions)
    spells = runs.select("user_id", F.col("run").cast("int").alias("spell"), "level",
                         epoch_ms_to_timestamp("first.ts").alias("valid_from"), F.col("members").alias("plays"))
    following = spells.select(F.col("user_id").alias("_user"), (F.col("spell") - 1).alias("_spell"),
                              F.col("valid_from").alias("valid_to"))
    same = spells["user_id"].eqNullSafe(following["_user"]) & (spells["spell"] == following["_spell"])
    return spells.join(following, same, "left").select(
        "user_id", "spell", "level", "valid_from", "valid_to", "plays")


def listener_retention_of(log: DataFrame) -> DataFrame:
    """Listeners of each monthly cohort who played in each later month.

    The log is aggregated once, to the set of months of each listener; sets
    merge before the shuffle and never hold more than the log's months.
    """
    plays = known_users(plays_of(log)).select(
        user_id_bigint().alias("user_id"), F.trunc(epoch_ms_to_timestamp("ts"), "month").alias("month"))
    months = plays.groupBy("user_id").agg(F.collect_set("month").alias("months"))
    active = months.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    offset = F.months_between("month", "cohort_month").cast("int")
    return active.groupBy("cohort_month", offset.alias("month_offset")).agg(F.count(F.lit(1)).alias("listeners"))


# --- registered queries over the input tables ---------------------------------------------------

def artists_played_together(spark: SparkSession, sf_dir: str) -> DataFrame:
    return artists_played_together_of(read_table(spark, sf_dir, "listen_events"))


def subscription_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    return subscription_history_of(read_table(spark, sf_dir, "listen_events"))


def listener_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    return listener_retention_of(read_table(spark, sf_dir, "listen_events"))


# --- the same results in DuckDB SQL ----------------------------------------------------------------

_PLAYS_SQL = """p AS (SELECT *, TRY_CAST(userId AS BIGINT) AS user_id FROM listen_events
  WHERE page = 'NextSong' AND userId IS NOT NULL AND userId <> '')"""

ARTISTS_PLAYED_TOGETHER_SQL = f"""
WITH {_PLAYS_SQL},
b AS (SELECT DISTINCT userId, sessionId, artist FROM p WHERE artist IS NOT NULL AND artist <> ''),
c AS (SELECT x.artist, y.artist AS other_artist, COUNT(*) AS sessions FROM b x JOIN b y
      ON x.userId = y.userId AND x.sessionId = y.sessionId AND x.artist <> y.artist GROUP BY 1, 2),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY artist ORDER BY sessions DESC, other_artist)::INT AS rank FROM c)
SELECT artist, rank, other_artist, sessions FROM r WHERE rank <= 10
"""

_ORDER_SQL = ", ".join(f"{c} NULLS FIRST" for c in USER_EVENT_ORDER)

SUBSCRIPTION_HISTORY_SQL = f"""
WITH {_PLAYS_SQL},
n AS (SELECT user_id, level, ts, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY {_ORDER_SQL}) AS n FROM p),
s AS (SELECT *, CASE WHEN n = 1 OR level IS DISTINCT FROM LAG(level) OVER (PARTITION BY user_id ORDER BY n)
              THEN 1 ELSE 0 END AS starts FROM n),
r AS (SELECT *, SUM(starts) OVER (PARTITION BY user_id ORDER BY n)::INT AS spell FROM s),
g AS (SELECT user_id, spell, ANY_VALUE(level) AS level, epoch_ms(arg_min(ts, n)) AS valid_from, COUNT(*) AS plays
      FROM r GROUP BY 1, 2)
SELECT user_id, spell, level, valid_from,
       LEAD(valid_from) OVER (PARTITION BY user_id ORDER BY spell) AS valid_to, plays FROM g
"""

LISTENER_RETENTION_SQL = f"""
WITH {_PLAYS_SQL},
m AS (SELECT DISTINCT user_id, date_trunc('month', epoch_ms(ts))::DATE AS month FROM p),
c AS (SELECT *, MIN(month) OVER (PARTITION BY user_id) AS cohort_month FROM m)
SELECT cohort_month, datediff('month', cohort_month, month)::INT AS month_offset, COUNT(*) AS listeners
FROM c GROUP BY 1, 2
"""
