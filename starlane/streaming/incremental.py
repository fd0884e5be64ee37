"""Incremental loads of arriving log files with Structured Streaming.

Each job reads a folder (or glob) of JSON files with a declared schema as a
file stream and runs with ``trigger(availableNow=True)``: every run processes
the files that arrived since the last committed batch and stops.  Progress
lives in the checkpoint folder, so a stopped or failed run resumes after the
last committed file and a file is never loaded twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starlane.functions import epoch_ms_to_timestamp
from starlane.operators.ids import dense_ids
from starlane.operators.relational import lookup_join
from starlane.plans.star import FACT_COLUMNS, song_lookup_upsert
from starlane.sources.sinks import ensure_partitioned, replace_partition, replace_table

# Ids of one micro-batch start at batch_id << 42: room for 2^42 plays per batch and 2^21 batches.
_BATCH_ID_SHIFT = 42


def file_stream(spark: SparkSession, source: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the JSON files under ``source`` (a folder or glob), oldest first.

    A file counts however old it is when it arrives, and a torn line fails
    the batch instead of becoming a row of NULLs; ``guarded_load`` sets torn
    lines aside and goes on.
    """
    reader = _reader(spark, max_files_per_trigger).schema(schema).option("mode", "FAILFAST")
    return reader.json(source).select(*schema.fieldNames())


def _reader(spark: SparkSession, max_files_per_trigger: int | None):
    """A reader of every file once, oldest first, however old a file is when it arrives."""
    reader = spark.readStream.option("latestFirst", "false").option("maxFileAge", "36500d")
    return reader.option("maxFilesPerTrigger", str(max_files_per_trigger)) if max_files_per_trigger else reader


def _run(writer) -> None:
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def incremental_load(spark: SparkSession, source: str, schema: T.StructType, table: str,
                     checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Append the rows of newly arrived files to the Parquet table at ``table``.

    The file sink commits each batch's files in its own log together with the
    checkpoint, so readers never see a half-written batch and a restarted run
    neither loses nor repeats a file.  Returns the table as stored.
    """
    stream = file_stream(spark, source, schema, max_files_per_trigger)
    _run(stream.writeStream.format("parquet").option("path", table)
         .option("checkpointLocation", checkpoint).outputMode("append"))
    return spark.read.schema(schema).parquet(table)


def split_whole_lines(lines: DataFrame, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """JSON lines (column ``value``) that hold exactly one whole record, as rows, and all others as text.

    A line is set aside if it is cut short, is empty, has anything after its
    record, or holds a value of another type than ``schema`` names.  Other
    columns of ``lines`` stay on both sides.
    """
    rest = [c for c in lines.columns if c != "value"]
    read = T.StructType([*schema.fields, T.StructField("_torn", T.StringType())])
    parsed = lines.withColumns({
        "_row": F.from_json("value", read, {"columnNameOfCorruptRecord": "_torn"}),
        "_records": F.json_array_length(F.concat(F.lit("["), F.col("value"), F.lit("]")))})
    whole = F.coalesce(F.col("_row").isNotNull() & F.col("_row._torn").isNull() & (F.col("_records") == 1), F.lit(False))
    return (parsed.where(whole).select(*[F.col("_row")[f].alias(f) for f in schema.fieldNames()], *rest),
            parsed.where(~whole).select(F.col("value").alias("line"), *rest))


def guarded_load(spark: SparkSession, source: str, schema: T.StructType, name: str, root: str, checkpoint: str,
                 stage: Callable[[DataFrame], DataFrame] = lambda rows: rows,
                 max_files_per_trigger: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Load newly arrived JSON files: whole lines into table ``name``, all others into ``<name>_quarantine``.

    ``stage`` shapes the rows of whole lines; it gets ``schema``'s columns and
    ``source_file``, the path of each line's file.  The quarantine has the
    ``line`` as text and its ``source_file``.

    Both tables hold one partition per batch.  A batch counts as done only
    after both are written; one that fails in between is read again from the
    same files and replaces its own partitions, so nothing is lost or repeated.
    Returns both tables, empty ones if no file has come yet.
    """
    torn = f"{name}_quarantine"
    nothing = spark.createDataFrame([], "value string, source_file string")
    shapes = [df.schema for df in _staged(nothing, schema, stage)]
    for table, shape in zip((name, torn), shapes):
        ensure_partitioned(spark, table, root, shape, {"batch": 0})

    def load(batch: DataFrame, batch_id: int) -> None:
        lines = batch.persist(StorageLevel.DISK_ONLY)
        try:
            for rows, table in zip(_staged(lines, schema, stage), (name, torn)):
                replace_partition(rows, table, root, {"batch": batch_id})
        finally:
            lines.unpersist()

    lines = _reader(spark, max_files_per_trigger).text(source).select(
        "value", F.col("_metadata.file_path").alias("source_file"))
    _run(lines.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint))
    for table in (name, torn):
        spark.catalog.refreshTable(table)
    return tuple(spark.table(t).select(*shape.fieldNames()) for t, shape in zip((name, torn), shapes))


def _staged(lines: DataFrame, schema: T.StructType, stage) -> tuple[DataFrame, DataFrame]:
    whole, torn = split_whole_lines(lines, schema)
    return stage(whole), torn


def loaded_lines(staged: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Lines per ``source_file``: ``n_loaded`` whole ones and ``n_quarantined`` others."""
    both = staged.select("source_file", F.lit(1).alias("whole")).unionByName(
        quarantined.select("source_file", F.lit(0).alias("whole")))
    return both.groupBy("source_file").agg(F.count_if(F.col("whole") == 1).alias("n_loaded"),
                                           F.count_if(F.col("whole") == 0).alias("n_quarantined"))


def daily_plays(spark: SparkSession, source: str, schema: T.StructType, name: str, root: str,
                checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Plays per (UTC day, level), kept correct when late files bring earlier days.

    The counts are a streaming aggregation whose state (one row per day and
    level) lives in the checkpoint; every batch publishes the complete counts
    as a new version of table ``name``, so a late play updates its own day and
    a restart resumes from the saved state without counting a file twice.
    """
    ev = file_stream(spark, source, schema, max_files_per_trigger)
    plays = ev.where(F.col("page") == F.lit("NextSong"))
    counts = (plays.groupBy(F.to_date(epoch_ms_to_timestamp("ts")).alias("play_date"), "level")
              .agg(F.count(F.lit(1)).alias("plays")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        replace_table(batch, name, root)

    _run(counts.writeStream.outputMode("complete").foreachBatch(publish)
         .option("checkpointLocation", checkpoint))
    # Batches publish through the stream's own session; drop this session's cached location.
    spark.catalog.refreshTable(name)
    return spark.table(name)


def songplays_append(spark: SparkSession, source: str, schema: T.StructType, catalog: DataFrame,
                     name: str, root: str, checkpoint: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Append play facts of newly arrived log files, resolved against the catalog dimensions.

    ``name`` is this stream's table: one table per ``checkpoint``.

    Each batch's plays are resolved like the upsert star's facts and stored
    as partition ``batch=<id>`` of table ``name``; a batch replayed after a
    failure is written again and its partition re-pointed, so it is never
    counted twice.  Ids are consecutive within a batch in event order and
    offset by the batch id, so a replay yields the same ids and no two
    batches share one.
    """
    lookup = song_lookup_upsert(catalog).cache()
    ev = file_stream(spark, source, schema, max_files_per_trigger)

    def append(batch: DataFrame, batch_id: int) -> None:
        p = batch.where((F.col("page") == "NextSong") & F.col("userId").isNotNull()
                        & (F.col("userId") != F.lit("")))
        p = p.select(
            epoch_ms_to_timestamp("ts").alias("start_time"),
            F.col("userId").try_cast("bigint").alias("user_id"), "level",
            F.col("sessionId").alias("session_id"), "location",
            F.col("userAgent").alias("user_agent"), "song", "artist", "length",
            "ts", "itemInSession", "log_file", "userId")
        resolved = lookup_join(p, lookup, ["song", "artist", "length"],
                               ["title", "name", "duration"], ["song_id", "artist_id"])
        order = ["ts", "session_id", "itemInSession", "log_file", "userId", "song", "artist",
                 "level", "location", "user_agent", "length"]
        numbered = dense_ids(resolved, "_n", order)
        out = numbered.withColumn("songplay_id", F.col("_n") + F.lit(batch_id << _BATCH_ID_SHIFT))
        replace_partition(out.select(*FACT_COLUMNS), name, root, {"batch": batch_id})

    _run(ev.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint))
    lookup.unpersist()
    spark.catalog.refreshTable(name)
    return spark.table(name).select(*FACT_COLUMNS)
