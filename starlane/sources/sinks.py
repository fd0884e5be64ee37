"""Writers: plain and partitioned Parquet, quoted CSV, replaceable and bucketed tables.

No writer deletes data.  Plain sinks refuse to write into an existing folder;
a table is replaced by writing a new version into a fresh folder and pointing
the catalog table (or one of its partitions) at it, so readers of the old
version keep their files and a failed write never damages the table.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starlane.sources.readers import csv_skip_lines

# Smaller files than with the default codec, at about the same speed.
_CODEC = "zstd"
_LISTED = "spark.sql.hive.manageFilesourcePartitions"


def new_version(root: str, name: str) -> str:
    """A fresh folder for the next version of table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}/v-{uuid.uuid4().hex}"


def parquet_sink(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write an unpartitioned Parquet table into a new folder (or append with ``mode='append'``)."""
    df.write.mode(mode).parquet(path, compression=_CODEC)


def partitioned_sink(df: DataFrame, path: str, by: Sequence[str], mode: str = "errorifexists",
                     many_folders: bool = False) -> None:
    """Write a Parquet table partitioned by ``by`` into a new folder.

    Rows are range-partitioned on the partition columns and then on a hash of
    each row, so each task writes a contiguous run of partition folders (few
    files per folder) and a large partition value, such as one month of
    facts, is split over many tasks instead of one.

    Adaptive execution gives a task as many ranges as fit its size in bytes.
    With ``many_folders`` (few rows in each) it is the folders that take the
    time, so every range stays a task of its own.
    """
    # A deterministic spread: a lost shuffle output is recomputed, never re-routed.
    rest = [F.col(c) for c in df.columns if c not in by]
    keys = [*[F.col(c) for c in by], *([F.xxhash64(*rest)] if rest else [])]
    tasks = [int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))] if many_folders else []
    ranged = df.repartitionByRange(*tasks, *keys)
    ranged.sortWithinPartitions(*by).write.mode(mode).partitionBy(*by).parquet(path, compression=_CODEC)


def csv_sink(df: DataFrame, path: str, sep: str = ",", quote_all: bool = True,
             header: bool = True, compression: str | None = None, mode: str = "errorifexists") -> None:
    """UTF-8 CSV with a header, every field quoted, quotes doubled, no trimming.

    With ``quote_all`` a NULL is written like the empty string (``""``); without
    it a NULL is an empty unquoted field and '' is ``""``, so both read back.
    """
    writer = (df.write.mode(mode)
              .option("header", str(header).lower()).option("sep", sep)
              .option("quote", '"').option("escape", '"').option("quoteAll", str(quote_all).lower())
              .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
              .option("encoding", "UTF-8"))
    if compression:
        writer = writer.option("compression", compression)
    writer.csv(path)


def _quoted(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def _columns(schema: T.StructType, partition_by: Sequence[str]) -> list[T.StructField]:
    """Columns in table order: partition columns come last."""
    return [f for f in schema.fields if f.name not in partition_by] + [schema[c] for c in partition_by]


def _details(spark: SparkSession, name: str) -> dict[str, str]:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {_quoted(name)}").collect()
    return {r.col_name: r.data_type for r in rows}


def _create(spark: SparkSession, name: str, location: str, schema: T.StructType,
            partition_by: Sequence[str], listed: bool) -> None:
    """Add a catalog table over ``location``.

    The partitions of a ``listed`` table are entries of the catalog, which can be
    pointed elsewhere one by one; otherwise they are the folders in its location.
    """
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in _columns(schema, partition_by))
    by = f"PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)}) " if partition_by else ""
    before = spark.conf.get(_LISTED)
    spark.conf.set(_LISTED, str(listed).lower())
    try:
        spark.sql(f"CREATE TABLE {_quoted(name)} ({ddl}) USING parquet {by}LOCATION '{location}'")
    finally:
        spark.conf.set(_LISTED, before)


def _take_over(spark: SparkSession, name: str, new: str) -> None:
    """Give table ``new`` the name ``name``; if that fails, the table that had it keeps it."""
    old = f"{name}__until_{uuid.uuid4().hex}"
    taken = spark.catalog.tableExists(name)
    if taken:
        spark.sql(f"ALTER TABLE {_quoted(name)} RENAME TO {_quoted(old)}")
    try:
        spark.sql(f"ALTER TABLE {_quoted(new)} RENAME TO {_quoted(name)}")
    except Exception:
        if taken:
            spark.sql(f"ALTER TABLE {_quoted(old)} RENAME TO {_quoted(name)}")
        raise
    # Dropping an external table removes its catalog entry, never its files; any other stays under its new name.
    if taken and _details(spark, old).get("Type") == "EXTERNAL":
        spark.sql(f"DROP TABLE {_quoted(old)}")


def _point_table(spark: SparkSession, name: str, location: str, schema: T.StructType,
                 partition_by: Sequence[str] = ()) -> None:
    """Switch catalog table ``name`` to the files at ``location``.

    This is one catalog change while columns and partition columns stay the
    same.  Otherwise a new table takes over the name.
    """
    if not spark.catalog.tableExists(name):
        # Renaming and refreshing a table list all its folders, which a first version has no need of.
        _create(spark, name, location, schema, partition_by, listed=False)
        return
    found = [(c.name, c.isPartition) for c in spark.catalog.listColumns(name)]
    wanted = _columns(schema, partition_by)
    same = (found == [(f.name, f.name in partition_by) for f in wanted]
            and [f.dataType for f in spark.table(name).schema] == [f.dataType for f in wanted]
            and not {"Partition Provider", "Num Buckets"} & set(_details(spark, name)))
    if same:
        spark.sql(f"ALTER TABLE {_quoted(name)} SET LOCATION '{location}'")
    else:
        new = f"{name}__new_{uuid.uuid4().hex}"
        _create(spark, new, location, schema, partition_by, listed=False)
        _take_over(spark, name, new)
    spark.catalog.refreshTable(name)


def replace_table(df: DataFrame, name: str, root: str, partition_by: Sequence[str] | None = None,
                  many_folders: bool = False) -> DataFrame:
    """Write ``df`` as a new version of catalog table ``name`` under ``root`` and switch to it.

    ``name`` may start with a database.  The switch comes after the write, so a
    failure before or in it leaves the old version readable.  Returns this
    version as stored, with ``df``'s column order and types; a later
    replacement doesn't change it.  ``many_folders``: see ``partitioned_sink``.
    """
    spark = df.sparkSession
    location = new_version(root, name)
    if partition_by:
        partitioned_sink(df, location, partition_by, many_folders=many_folders)
    else:
        parquet_sink(df, location)
    _point_table(spark, name, location, df.schema, partition_by or ())
    return spark.read.schema(df.schema).parquet(location).select(*df.columns)


def _spec(values: Mapping[str, object]) -> str:
    def lit(v):
        return str(v) if isinstance(v, int) else "'" + str(v).replace("'", "''") + "'"
    return ", ".join(f"`{c}` = {lit(v)}" for c, v in values.items())


def replace_partitions(df: DataFrame, name: str, root: str, partition_by: Sequence[str],
                       partitions: Sequence[Mapping[str, object]]) -> DataFrame:
    """Replace the listed partitions of catalog table ``name`` with ``df``'s rows for them.

    ``df`` is written as a new version; each listed partition is pointed at
    its folder in that version, or removed from the table when ``df`` has no
    rows for it.  A row of any other partition is an error, raised before the
    table changes.  Other partitions are untouched, so rerunning a partition or
    an overlapping range never duplicates rows.  Returns the whole table as it
    is now; later replacements don't change it.
    """
    spark = df.sparkSession
    location = new_version(root, name)
    partitioned_sink(df, location, partition_by)
    if not spark.catalog.tableExists(name):
        _create(spark, name, location, df.schema, partition_by, listed=True)
    # One row per partition written, so at most one per listed partition.
    written = spark.read.schema(df.schema).parquet(location).select(*partition_by).distinct().collect()
    present = {tuple(r) for r in written}
    outside = present - {tuple(values[c] for c in partition_by) for values in partitions}
    if outside:
        raise ValueError(f"{name}: rows of partitions that are not to be replaced: {sorted(outside, key=str)[:20]}")
    table = _quoted(name)
    for values in partitions:
        spec = _spec(values)
        folder = location + "/" + "/".join(f"{c}={values[c]}" for c in partition_by)
        if tuple(values[c] for c in partition_by) in present:
            spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS PARTITION ({spec}) LOCATION '{folder}'")
            spark.sql(f"ALTER TABLE {table} PARTITION ({spec}) SET LOCATION '{folder}'")
        else:
            spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({spec})")
    spark.catalog.refreshTable(name)
    return _as_it_is(spark.table(name), df.schema, partition_by[0])


def _as_it_is(table: DataFrame, schema: T.StructType, first_partition: str) -> DataFrame:
    """The current partitions of a table, read from their folders instead of through the catalog."""
    spark, versions = table.sparkSession, {}
    for folder in sorted({unquote(file).rsplit("/", 1)[0] for file in table.inputFiles()}):
        versions.setdefault(folder.split(f"/{first_partition}=")[0], []).append(folder)
    if not versions:
        return spark.createDataFrame([], schema)
    parts = [spark.read.schema(schema).option("basePath", version).parquet(*folders) for version, folders in versions.items()]
    return reduce(DataFrame.unionByName, parts).select(*schema.fieldNames())


def ensure_partitioned(spark: SparkSession, name: str, root: str, schema: T.StructType,
                       values: Mapping[str, object]) -> None:
    """Create catalog table ``name`` without rows unless it exists, partitioned by columns like ``values``."""
    if not spark.catalog.tableExists(name):
        parts = [T.StructField(c, T.LongType() if isinstance(v, int) else T.StringType())
                 for c, v in values.items()]
        _create(spark, name, f"{root.rstrip('/')}/{name}", T.StructType(schema.fields + parts), list(values), listed=True)


def replace_partition(df: DataFrame, name: str, root: str, values: Mapping[str, object]) -> None:
    """Store ``df`` (rows of one partition, without its partition columns) as a new version of
    partition ``values`` of catalog table ``name``, creating the table on first use."""
    spark = df.sparkSession
    folder = new_version(root, name) + "/" + "/".join(f"{c}={v}" for c, v in values.items())
    df.write.parquet(folder, compression=_CODEC)
    ensure_partitioned(spark, name, root, df.schema, values)
    spec = _spec(values)
    spark.sql(f"ALTER TABLE {_quoted(name)} ADD IF NOT EXISTS PARTITION ({spec}) LOCATION '{folder}'")
    spark.sql(f"ALTER TABLE {_quoted(name)} PARTITION ({spec}) SET LOCATION '{folder}'")
    spark.catalog.refreshTable(name)


def clustered_sink(df: DataFrame, name: str, root: str, buckets: int,
                   bucket_by: Sequence[str], sort_by: Sequence[str] | None = None) -> DataFrame:
    """Store ``df`` bucketed on ``bucket_by`` (sorted within files) as a new version of ``name``.

    Two tables bucketed the same way on their join key join without an
    exchange, and a lookup of one key reads one bucket.  Rows are dealt out as
    the buckets are, so a bucket is one file however many tasks ``df`` has.
    Adaptive execution splits a bucket above its advisory partition size, such
    as that of a very frequent key, over several tasks and files.
    """
    dealt = df.hint("rebalance", buckets, *[F.col(c) for c in bucket_by])
    new = f"{name}__new_{uuid.uuid4().hex}"
    writer = dealt.write.format("parquet").option("path", new_version(root, name)).bucketBy(buckets, *bucket_by)
    if sort_by:
        writer = writer.sortBy(*sort_by)
    writer.saveAsTable(new)
    _take_over(df.sparkSession, name, new)
    df.sparkSession.catalog.refreshTable(name)
    return df.sparkSession.table(name)


def reset_tables(spark: SparkSession, specs: dict[str, T.StructType], root: str) -> None:
    """Create each table fresh and empty at a new location under ``root``."""
    for name, schema in specs.items():
        location = new_version(root, name)
        spark.createDataFrame([], schema).write.parquet(location)
        _point_table(spark, name, location, schema)


def values_insert(spark: SparkSession, rows: list[tuple], schema: T.StructType, path: str) -> None:
    """Append literal rows (arrays included) to the Parquet table at ``path``."""
    spark.createDataFrame(rows, schema).write.mode("append").parquet(path)


def csv_bulk_load(spark: SparkSession, prefix: str, path: str, schema: T.StructType,
                  sep: str = ",", skip_rows: int = 0) -> DataFrame:
    """Append every file under ``prefix`` (split or single, gzip or plain) to a Parquet table.

    Header lines are skipped per file and a malformed row fails the load.
    Returns the table.
    """
    csv_skip_lines(spark, prefix, schema, skip_rows, sep=sep).write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)


def reload_table(spark: SparkSession, path_template: str, params: dict, name: str, root: str,
                 schema: T.StructType, sep: str = ",", skip_rows: int = 1) -> DataFrame:
    """Empty table ``name``, then fill it with the delimited file at the templated path.

    A malformed row fails the load and leaves the table empty.
    """
    reset_tables(spark, {name: schema}, root)
    rows = csv_skip_lines(spark, path_template.format(**params), schema, skip_rows, sep=sep)
    return replace_table(rows, name, root)
