"""From raw documents to training tokens.

Each stage takes (spark, docs, sf_dir) and returns documents for the next one;
between stages they are stored, so a lost executor costs at most one stage's work.
Stages decide about rows, not ids: rows that share a ``doc_id`` or have none are told
apart.  As texts are large, stages let the session hand at most ``TEXT_ROWS`` rows at
once to Python tasks.
Run it with ``run(spark, tables_dir)``, where the folder holds ``documents`` and
``benchmark`` as Parquet.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlane.llm import decontamination, language, line_dedup, pieces, simhash
from starlane.llm.tables import BATCH_ROWS, stored
from starlane.llm.vocabulary import read_vocabulary
from starlane.session import read_table

LEAST_LANGUAGE_SCORE = 0.5
TEXT_ROWS = 1_000  # documents handed to a Python task at once


def _few_at_once(spark: SparkSession) -> None:
    """Limit the rows that Python tasks of this session get at once."""
    spark.conf.set(BATCH_ROWS, min(TEXT_ROWS, int(spark.conf.get(BATCH_ROWS))))


def _numbered(docs: DataFrame) -> DataFrame:
    """Documents with a number of their own (``_row``) that stays the same whenever they are read.

    It comes from a row's place in its Parquet file; rows from elsewhere are numbered and stored.
    """
    try:
        return docs.withColumn("_row", F.xxhash64("_metadata.file_path") + F.col("_metadata.row_index"))
    except AnalysisException:
        return stored(docs.withColumn("_row", F.monotonically_increasing_id()), "pipeline/numbered")


def _texts(rows: DataFrame) -> DataFrame:
    """Texts named by row number, as the operators take them."""
    return rows.select(F.col("_row").alias("doc_id"), "text")


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in a recognised language; those without letters or with no likely language go."""
    _few_at_once(spark)
    known = language.identify(docs, language.learn(docs, read_vocabulary()))
    sure = (F.col("lang_pred") != language.UNKNOWN) & (F.col("lang_score") >= LEAST_LANGUAGE_SCORE)
    return known.where(sure).select(*docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take lines that many documents share out of all but the newest of them."""
    kept = line_dedup.dedup_lines(docs)
    return kept.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: that with the smallest id, or any if none has one."""
    rows = _numbered(docs)
    groups = simhash.near_duplicates(_texts(rows)).select(F.col("doc_id").alias("_row"), F.col("component_id").alias("_group"))
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    members = rows.select("_row", "doc_id").join(groups, "_row")
    first = members.groupBy("_group").agg(F.min(order)["_row"].alias("_first"), F.count("*").alias("n")).where("n > 1")
    copies = stored(members.join(first, "_group").where("_row != _first").select("_row"), "pipeline/copies")
    return rows.join(copies, "_row", "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that hold a passage of the benchmark."""
    rows = _numbered(docs)
    found = decontamination.find_phrases(decontamination.build_index(_texts(rows)), read_table(spark, sf_dir, "benchmark"))
    leaks = stored(found.where(F.col("n_hit") > 0).select(F.col("doc_id").alias("_row")), "pipeline/leaks")
    return rows.join(leaks, "_row", "left_anti").select(*docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's ``token_ids``, and whether decoding them gives back its text (``lossless``)."""
    _few_at_once(spark)
    coded = pieces.encode_and_decode(docs, read_vocabulary())
    return coded.withColumn("lossless", F.col("decoded").eqNullSafe(F.col("text"))).drop("decoded")


STAGES = [
    ("language identification", identify_languages),
    ("line dedup", drop_shared_lines),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the encoded documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline/{name.replace(' ', '_')}")
    return docs
