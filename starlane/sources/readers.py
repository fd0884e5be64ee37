"""Readers for file trees: JSON lines, delimited text, raw text lines, Parquet.

Every reader takes a declared schema where one is known, reads a whole tree
(nested year/month folders included) and never infers types from data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def json_scan(spark: SparkSession, path: str, schema: T.StructType | None = None,
              glob: str | None = None, failfast: bool = False) -> DataFrame:
    """JSON lines from a file, folder or nested tree; all files of the tree are read.

    With ``failfast`` a torn line fails the read instead of becoming a row of NULLs.
    """
    reader = (spark.read.option("recursiveFileLookup", "true")
              .option("mode", "FAILFAST" if failfast else "PERMISSIVE"))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def csv_scan(spark: SparkSession, path: str | list[str], schema: T.StructType, sep: str = ",",
             header: bool = True, failfast: bool = False, glob: str | None = None) -> DataFrame:
    """Delimited text with a declared schema, by column position; gzip files are read too.

    Quotes are doubled inside quoted fields, values are not trimmed, an
    unquoted empty field is NULL and a quoted empty field is ''.  With
    ``failfast`` a malformed row fails the read instead of becoming NULLs.
    """
    reader = (spark.read.schema(schema)
              .option("sep", sep).option("header", str(header).lower())
              .option("quote", '"').option("escape", '"')
              .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
              .option("recursiveFileLookup", "true")
              # No text equals NUL, so only an unquoted empty field reads as NULL.
              .option("nullValue", "\u0000")
              .option("mode", "FAILFAST" if failfast else "PERMISSIVE"))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.csv(path)


def text_scan(spark: SparkSession, path: str) -> DataFrame:
    """One row per line (column ``value``) of plain or gzip text files."""
    return spark.read.option("recursiveFileLookup", "true").text(path)


def with_source_file(df: DataFrame, name: str = "source_file") -> DataFrame:
    """Add the path of the file each row was read from."""
    return df.withColumn(name, F.col("_metadata.file_path"))


def load_manifest(df: DataFrame, file_col: str) -> DataFrame:
    """Audit table of a load: each file and the number of rows it contributed."""
    return (df.groupBy(F.col(file_col).alias("file"))
            .agg(F.count(F.lit(1)).alias("n_rows")))


def csv_scan_untyped(spark: SparkSession, path: str, sep: str = ",", header: bool = True,
                     infer: bool = False) -> DataFrame:
    """Delimited text without a declared schema: every column text, or types inferred.

    Inference costs an extra pass over the data; declare a schema where one is known.
    """
    return (spark.read.option("sep", sep).option("header", str(header).lower())
            .option("escape", '"').option("inferSchema", str(infer).lower())
            .option("recursiveFileLookup", "true").csv(path))


def parquet_scan(spark: SparkSession, path: str, columns: list[str] | None = None,
                 schema: T.StructType | None = None) -> DataFrame:
    """A (partitioned) Parquet table with its partition columns; only ``columns`` are read."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    df = reader.parquet(path)
    return df.select(*columns) if columns else df


def csv_skip_lines(spark: SparkSession, path: str, schema: T.StructType, skip_rows: int,
                   sep: str = ",") -> DataFrame:
    """Delimited files whose first ``skip_rows`` lines are headers, parsed with ``schema``.

    One header line is the reader's own option.  For more, lines are dropped by
    their place in the file: they are the first of the split that starts it.
    So a large file is still read by several tasks, and the table of where each
    file starts has one row per file, like the driver's own file listing.
    A malformed row fails the read.
    """
    if skip_rows <= 1:
        return csv_scan(spark, path, schema, sep=sep, header=skip_rows == 1, failfast=True)
    lines = text_scan(spark, path).select("value", F.col("_metadata.file_path").alias("_file"),
                                          F.col("_metadata.file_block_start").alias("_at"))
    lines = lines.withColumn("_n", F.monotonically_increasing_id())
    starts = lines.where("_at = 0").groupBy("_file").agg(F.min("_n").alias("_first"))
    body = lines.join(F.broadcast(starts), "_file").where(
        ((F.col("_at") > 0) | (F.col("_n") - F.col("_first") >= skip_rows)) & (F.col("value") != ""))
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    options = {"sep": sep, "escape": '"', "mode": "FAILFAST", "nullValue": "\u0000"}
    return body.select(F.from_csv("value", ddl, options).alias("r")).select("r.*")


def json_paths_scan(spark: SparkSession, path: str, columns: list[tuple[str, str, str]]) -> DataFrame:
    """JSON lines staged one column per JSON path, in the given column order.

    ``columns`` holds (column name, path such as ``$.userId``, Spark type).
    Top-level keys are read in one parse per line with ``json_tuple``; a
    value that does not convert to its type becomes NULL.
    """
    lines = text_scan(spark, path)
    keys = [p[2:] if p.startswith("$.") and "." not in p[2:] and "[" not in p else None
            for _, p, _ in columns]
    top = [k for k in keys if k is not None]
    parsed = lines.select("value", F.json_tuple("value", *top).alias(*[f"_j{i}" for i in range(len(top))])) \
        if top else lines
    out, j = [], 0
    for (name, p, typ), key in zip(columns, keys):
        if key is not None:
            raw = F.col(f"_j{j}")
            j += 1
        else:
            raw = F.get_json_object("value", p)
        out.append(raw.try_cast(typ).alias(name))
    return parsed.select(*out)
