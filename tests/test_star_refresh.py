"""After every delivery the refreshed star equals one built anew from all that was delivered."""

from pyspark.sql import functions as F

from starlane.plans import star as S
from starlane.plans.star_refresh import StarRefresh
from starlane.session import read_table
from tests.conftest import odd_dir


def _same(a, b):
    b = b.select(*a.columns)
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def _check(star, log, catalog):
    table = lambda name: star.spark.table(f"{star.database}.{name}")
    for name, build, rows in (("songs", S.dim_songs_upsert_of, catalog), ("artists", S.dim_artists_upsert_of, catalog),
                              ("users", S.dim_users_upsert_of, log), ("time", S.dim_time_upsert_of, log)):
        assert _same(build(rows), table(name)), name
    facts = S.fact_songplays_upsert_of(log, catalog)
    assert _same(facts.drop("songplay_id"), table("songplays").drop("songplay_id"))
    assert table("songplays").groupBy("songplay_id").count().where("count > 1").isEmpty()
    days = facts.groupBy(F.to_date("start_time").alias("play_date")).agg(
        F.count(F.lit(1)).alias("plays"), F.count("song_id").alias("matched_plays"),
        F.count_distinct("user_id").alias("listeners"))
    assert _same(days, star.summary())


def _files(star):
    return {name: set(star.spark.table(f"{star.database}.{name}").inputFiles())
            for name in ("songs", "artists", "users", "time", "plays_by_day", "daily_summary")}


def test_deliveries_in_any_order_equal_a_rebuild(spark, tmp_path):
    log, catalog = (read_table(spark, odd_dir(), name) for name in ("listen_events", "song_catalog"))
    late, newest = F.col("log_file").contains("/2023/"), F.coalesce(F.col("year") == 0, F.lit(False))
    star = StarRefresh(spark, "refresh_test", str(tmp_path))

    star.deliver_songs(catalog.where(~newest))
    star.deliver_log(log.where(~late), "2024")
    _check(star, log.where(~late), catalog.where(~newest))

    before = _files(star)
    star.deliver_log(log.where(late), "2023")
    untouched = spark.table("refresh_test.plays_by_day").inputFiles()
    assert before["plays_by_day"] & set(untouched)  # days without late plays keep their files
    star.deliver_songs(catalog.where(newest))
    _check(star, log, catalog)

    before = _files(star)
    star.deliver_log(log.where(late), "2023")
    star.deliver_songs(catalog.where(newest))
    assert _files(star) == before  # nothing is written for what came before


def test_a_corrected_delivery_takes_its_own_place(spark, tmp_path):
    log, catalog = (read_table(spark, odd_dir(), name) for name in ("listen_events", "song_catalog"))
    star = StarRefresh(spark, "refresh_again", str(tmp_path))
    star.deliver_log(log, "all")
    star.deliver_songs(catalog)
    doubled = log.unionByName(log.where("sessionId % 2 = 0"))
    star.deliver_log(doubled, "all")
    _check(star, doubled, catalog)


def test_plays_are_matched_once_in_a_delivery(spark, tmp_path):
    log, catalog = (read_table(spark, odd_dir(), name) for name in ("listen_events", "song_catalog"))
    plans = []

    class Watched(StarRefresh):
        def _rewrite_days(self, plays, days):
            plans.append(plays._jdf.queryExecution().optimizedPlan().toString())
            super()._rewrite_days(plays, days)

    star = Watched(spark, "refresh_once", str(tmp_path))
    star.deliver_log(log, "all")
    star.deliver_songs(catalog)
    assert len(plans) == 2 and not any("Join" in plan for plan in plans)
    _check(star, log, catalog)


def test_a_star_without_stored_matches_gets_them_from_its_records(spark, tmp_path):
    log, catalog = (read_table(spark, odd_dir(), name) for name in ("listen_events", "song_catalog"))
    star = StarRefresh(spark, "refresh_older", str(tmp_path))
    star.deliver_songs(catalog)
    spark.sql("DROP TABLE refresh_older.song_matches")
    star.deliver_log(log, "all")
    _check(star, log, catalog)
