"""Quality gates over the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starlane.operators.quality import check_columns, check_has_rows as has_rows
from starlane.operators.quality import check_primary_keys as primary_keys
from starlane.operators.quality import gate
from starlane.session import read_table

INPUT_TABLES = ["listen_events", "song_catalog", "access_lines", "forum_posts", "rental_payments",
                "bike_stations", "bike_trips", "album_purchases", "album_library"]

# Tables that should be keyed, with their key column.
TABLE_KEYS = {"song_catalog": "song_id", "bike_trips": "trip_id", "rental_payments": "payment_id",
              "album_purchases": "transaction_id", "bike_stations": "id"}

# Catalog spec: required columns; every text column is limited to 256 bytes.
CATALOG_REQUIRED = ["song_id", "title", "artist_id", "artist_name", "duration", "year"]
CATALOG_TEXT_BYTES = 256


def check_has_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Row count per input table; raises after reporting if any table is empty."""
    report = has_rows({t: read_table(spark, sf_dir, t) for t in INPUT_TABLES})
    return gate(report, label="non-empty inputs")


def check_primary_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    return primary_keys({t: (read_table(spark, sf_dir, t), k) for t, k in TABLE_KEYS.items()})


def check_catalog_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    return check_columns(read_table(spark, sf_dir, "song_catalog"), CATALOG_REQUIRED, CATALOG_TEXT_BYTES)


CHECK_HAS_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS row_count, COUNT(*) > 0 AS passed FROM {t}"
    for t in INPUT_TABLES)

CHECK_PRIMARY_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST({k} AS VARCHAR) AS key_value, COUNT(*) AS n_rows FROM {t} "
    f"GROUP BY {k} HAVING {k} IS NULL OR COUNT(*) > 1" for t, k in TABLE_KEYS.items())

_CATALOG_COLUMNS = [("num_songs", False), ("artist_id", True), ("artist_latitude", False),
                    ("artist_longitude", False), ("artist_location", True), ("artist_name", True),
                    ("song_id", True), ("title", True), ("duration", False), ("year", False)]

CHECK_CATALOG_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, COUNT(*) FILTER (WHERE {c} IS NULL) AS nulls, "
    + (f"COUNT(*) FILTER (WHERE strlen({c}) > 256)" if text else "0::BIGINT") + " AS too_long, "
    + (f"COUNT(*) FILTER (WHERE strlen({c}) > 256) = 0" if text else "TRUE")
    + (f" AND COUNT(*) FILTER (WHERE {c} IS NULL) = 0" if c in CATALOG_REQUIRED else "")
    + " AS passed FROM song_catalog" for c, text in _CATALOG_COLUMNS)
