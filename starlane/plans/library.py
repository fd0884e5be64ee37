"""Album library served as query-shaped keyed tables.

Each access pattern gets its own table with its own key: one row per key
(one of the key's rows survives, the same one on every run), stored
bucketed on the leading key column and sorted by the clustering columns so
that a key's rows sit together in clustering order.  Different keys keep
different survivors, which is the point of the weak-key example.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starlane.operators.keyed import any_per_key, key_lookup
from starlane.session import read_table
from starlane.sources.sinks import clustered_sink


def query_table(df: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """One row per key; the survivor's values all come from one input row."""
    return any_per_key(df, keys, values).select(*keys, *values)


def store_query_table(table: DataFrame, name: str, root: str, partition_key: Sequence[str],
                      clustering: Sequence[str], buckets: int | None = None) -> DataFrame:
    """Store a keyed table (a new version under ``root``) bucketed on its partition key and
    sorted by its clustering columns."""
    if buckets is None:
        buckets = int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return clustered_sink(table, name, root, buckets, partition_key,
                          list(partition_key) + list(clustering))


def by_year(albums: DataFrame) -> DataFrame:
    return query_table(albums, ["year", "artist_name"], ["album_name"])


def by_artist(albums: DataFrame) -> DataFrame:
    return query_table(albums, ["artist_name", "year"], ["album_name"])


def by_album(albums: DataFrame) -> DataFrame:
    return query_table(albums, ["album_name", "artist_name"], ["year"])


def artist_key(albums: DataFrame) -> DataFrame:
    return query_table(albums, ["artist_name"], ["year", "album_name", "city"])


def full_key(albums: DataFrame) -> DataFrame:
    return query_table(albums, ["year", "artist_name", "album_name"], ["city"])


def albums_of_year(table: DataFrame, year: int) -> DataFrame:
    """Lookup on the by-year table: that year's albums ordered by artist."""
    return key_lookup(table, ["artist_name"], year=year)


def library_by_year(spark: SparkSession, sf_dir: str) -> DataFrame:
    return by_year(read_table(spark, sf_dir, "album_library"))


def library_by_artist(spark: SparkSession, sf_dir: str) -> DataFrame:
    return by_artist(read_table(spark, sf_dir, "album_library"))


def library_by_album(spark: SparkSession, sf_dir: str) -> DataFrame:
    return by_album(read_table(spark, sf_dir, "album_library"))


def library_artist_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    return artist_key(read_table(spark, sf_dir, "album_library"))


def library_full_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    return full_key(read_table(spark, sf_dir, "album_library"))


# Reference SQL (DuckDB): the survivor is the smallest value tuple, NULLs first.
def _survivor_sql(keys: str, values: str) -> str:
    order = ", ".join(f"{v.strip()} NULLS FIRST" for v in values.split(","))
    return (f"SELECT {keys}, {values} FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY {keys} "
            f"ORDER BY {order}) AS rn FROM album_library) WHERE rn = 1")


LIBRARY_BY_YEAR_SQL = _survivor_sql("year, artist_name", "album_name")
LIBRARY_BY_ARTIST_SQL = _survivor_sql("artist_name, year", "album_name")
LIBRARY_BY_ALBUM_SQL = _survivor_sql("album_name, artist_name", "year")
LIBRARY_ARTIST_KEY_SQL = _survivor_sql("artist_name", "year, album_name, city")
LIBRARY_FULL_KEY_SQL = _survivor_sql("year, artist_name, album_name", "city")
