"""Played tracks matched to the catalog despite spelling differences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlane.operators.fuzzy import edit_candidates
from starlane.session import read_table


def catalog_near_matches_of(log: DataFrame, catalog: DataFrame, most: int = 2) -> DataFrame:
    """For played tracks that the catalog lacks, the catalog track with the fewest spelling edits.

    Artist and title are compared in lower case and without outer spaces;
    together they may differ by ``most`` edits.  Ties go to the first catalog
    artist and title.  ``plays`` counts what the match would recover.
    """
    plain = lambda c: F.lower(F.trim(c))
    both = lambda artist, title: F.concat(plain(artist), F.lit("\n"), plain(title)).alias("_text")
    tracks = catalog.select(F.col("artist_name").alias("catalog_artist"), F.col("title").alias("catalog_title")).dropna().distinct()
    played = log.where((F.col("page") == "NextSong") & F.col("artist").isNotNull() & F.col("song").isNotNull())
    counts = played.groupBy("artist", "song").agg(F.count(F.lit(1)).alias("plays"))
    missing = counts.join(tracks, (F.col("artist") == F.col("catalog_artist")) & (F.col("song") == F.col("catalog_title")),
                          "left_anti")
    near = edit_candidates(missing.select("*", both("artist", "song")),
                           tracks.select("*", both("catalog_artist", "catalog_title")), "_text", most)
    apart = lambda a, b: F.levenshtein(plain(a), plain(b), most)  # -1 if more than that
    near = near.withColumns({"_a": apart("artist", "catalog_artist"), "_t": apart("song", "catalog_title")})
    edits = F.col("_a") + F.col("_t")
    found = near.where((F.col("_a") >= 0) & (F.col("_t") >= 0) & (edits <= most))
    best = found.groupBy("artist", "song", "plays").agg(
        F.min(F.struct(edits.alias("edits"), "catalog_artist", "catalog_title")).alias("m"))
    return best.select("artist", "song", "m.catalog_artist", "m.catalog_title", "m.edits", "plays")


def catalog_near_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    return catalog_near_matches_of(read_table(spark, sf_dir, "listen_events"), read_table(spark, sf_dir, "song_catalog"))
