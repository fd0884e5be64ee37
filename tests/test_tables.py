"""Trip, sales and album-library queries against DuckDB SQL."""

import pytest
from pyspark.sql import functions as F

from starlane.plans import library as L
from starlane.plans import sales as S
from starlane.plans import trips as T
from tests.conftest import duck, odd_dir, sf
from tests.oracle import assert_same

CASES = [
    (T.station_traffic, T.STATION_TRAFFIC_SQL),
    (T.station_traffic_window, T.STATION_TRAFFIC_WINDOW_SQL),
    (T.older_riders, T.OLDER_RIDERS_SQL),
    (T.younger_riders, T.YOUNGER_RIDERS_SQL),
    (T.rider_extremes, T.RIDER_EXTREMES_SQL),
    (T.lifetime_rides, T.LIFETIME_RIDES_SQL),
    (T.city_station_counts, T.CITY_STATION_COUNTS_SQL),
    (T.bike_duration_facts, T.BIKE_DURATION_FACTS_SQL),
    (T.trip_station_orphans, T.TRIP_STATION_ORPHANS_SQL),
    (S.normalize_1nf_albums, S.NORMALIZE_1NF_ALBUMS_SQL),
    (S.normalize_2nf_transactions, S.NORMALIZE_2NF_TRANSACTIONS_SQL),
    (S.denormalize_sales, S.DENORMALIZE_SALES_SQL),
    (S.cashier_totals, S.CASHIER_TOTALS_SQL),
    (S.customer_spend, S.CUSTOMER_SPEND_SQL),
    (S.large_purchases, S.LARGE_PURCHASES_SQL),
    (L.library_by_year, L.LIBRARY_BY_YEAR_SQL),
    (L.library_by_artist, L.LIBRARY_BY_ARTIST_SQL),
    (L.library_by_album, L.LIBRARY_BY_ALBUM_SQL),
    (L.library_artist_key, L.LIBRARY_ARTIST_KEY_SQL),
    (L.library_full_key, L.LIBRARY_FULL_KEY_SQL),
]


def _dir(where):
    return odd_dir() if where == "odd" else sf(where)


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, fn, sql, where):
    d = _dir(where)
    assert_same(fn(spark, d), duck(d), sql)


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_third_normal_form_joins_back(spark, where):
    d = _dir(where)
    out = S.normalize_3nf_cashiers(spark, d).cache()
    tx = S._tx(spark, d)
    assert out.count() == tx.count()
    assert out.select("transaction_id").distinct().count() == out.count()
    # Equal names share an id and different names get different ids.
    names = tx.select("transaction_id", "cashier_name").join(out, "transaction_id")
    per_name = names.groupBy("cashier_name").agg(F.count_distinct("employee_id").alias("n"))
    assert per_name.where("n != 1").count() == 0
    per_id = names.groupBy("employee_id").agg(F.count_distinct("cashier_name").alias("n"))
    assert per_id.where("n != 1").count() == 0


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_second_normal_form_joins_back_to_first(spark, where):
    d = _dir(where)
    header, lines = S.normalize_2nf(S._tx(spark, d))
    joined = lines.join(header, "transaction_id").select(
        "transaction_id", "customer_name", "cashier_name", "year", "album_name")
    first = S.normalize_1nf_albums(spark, d)
    assert sorted(map(tuple, joined.collect()), key=repr) == sorted(map(tuple, first.collect()), key=repr)


def test_keyed_lookup_reads_in_clustering_order(spark, scratch_dir):
    albums = spark.read.parquet(f"{sf('sf0.01')}/album_library.parquet")
    stored = L.store_query_table(L.by_year(albums), "albums_by_year", f"{scratch_dir}/by_year",
                                 ["year"], ["artist_name"])
    year = albums.select(F.min("year")).first()[0]
    got = [r.artist_name for r in L.albums_of_year(stored, year).collect()]
    assert got == sorted(got) and len(got) > 0
