"""The three star profiles against their DuckDB SQL, on sf0.01 and on odd rows."""

import pytest
from pyspark.sql import functions as F

from starlane.plans import star as S
from tests.conftest import duck, odd_dir, sf
from tests.oracle import assert_same

CASES = [
    (S.dim_songs_upsert, S.DIM_SONGS_UPSERT_SQL),
    (S.dim_artists_upsert, S.DIM_ARTISTS_UPSERT_SQL),
    (S.dim_users_upsert, S.DIM_USERS_UPSERT_SQL),
    (S.dim_time_upsert, S.DIM_TIME_UPSERT_SQL),
    (S.dim_songs_warehouse, S.DIM_SONGS_WAREHOUSE_SQL),
    (S.dim_artists_warehouse, S.DIM_ARTISTS_WAREHOUSE_SQL),
    (S.dim_users_warehouse, S.DIM_USERS_WAREHOUSE_SQL),
    (S.dim_time_warehouse, S.DIM_TIME_WAREHOUSE_SQL),
    (S.dim_songs_lake, S.DIM_SONGS_LAKE_SQL),
    (S.dim_artists_lake, S.DIM_ARTISTS_LAKE_SQL),
    (S.dim_users_lake, S.DIM_USERS_LAKE_SQL),
    (S.dim_time_lake, S.DIM_TIME_LAKE_SQL),
    (S.star_top_artists, S.STAR_TOP_ARTISTS_SQL),
    (S.plays_by_weekday_hour, S.PLAYS_BY_WEEKDAY_HOUR_SQL),
]

FACTS = [
    (S.fact_songplays_upsert, S.FACT_SONGPLAYS_UPSERT_SQL),
    (S.fact_songplays_warehouse, S.FACT_SONGPLAYS_WAREHOUSE_SQL),
    (S.fact_songplays_lake, S.FACT_SONGPLAYS_LAKE_SQL),
]


def _dir(where):
    return odd_dir() if where == "odd" else sf(where)


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_dimension_matches_sql(spark, fn, sql, where):
    d = _dir(where)
    ordered = fn in (S.star_top_artists, S.plays_by_weekday_hour)
    assert_same(fn(spark, d), duck(d), sql, ordered=ordered)


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", FACTS, ids=[c[0].__name__ for c in FACTS])
def test_facts_match_sql_and_ids_are_unique(spark, fn, sql, where):
    d = _dir(where)
    facts = fn(spark, d).cache()
    assert facts.select("songplay_id").distinct().count() == facts.count()
    assert facts.where(F.col("songplay_id").isNull()).count() == 0
    assert_same(facts.drop("songplay_id"), duck(d), sql)
