"""Operators on small made-up inputs, against brute-force results."""

import gzip
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starlane.operators import keyed, relational
from starlane.operators.ids import dense_ids
from starlane.operators.segments import stretch_sizes
from starlane.sources import readers, sinks


def test_first_last_and_upserts(spark):
    # Made-up keyed rows; the order column decides which row wins.
    target = spark.createDataFrame([(1, "a", "x"), (2, "b", "y")], "k int, name string, lvl string")
    batch = spark.createDataFrame(
        [(1, "A", "p", 5), (1, "Z", "q", 9), (3, "c", "r", 2), (3, None, "s", 1)],
        "k int, name string, lvl string, o int")
    ins = {tuple(r) for r in keyed.insert_ignore(target, batch, ["k"], ["o"]).collect()}
    assert ins == {(1, "a", "x"), (2, "b", "y"), (3, None, "s")}
    rows = {tuple(r) for r in keyed.upsert_rows(target, batch, ["k"], ["o"]).collect()}
    assert rows == {(1, "Z", "q"), (2, "b", "y"), (3, "c", "r")}
    cols = {tuple(r) for r in keyed.upsert_columns(target, batch, ["k"], ["name"], ["lvl"], ["o"]).collect()}
    assert cols == {(1, "a", "q"), (2, "b", "y"), (3, None, "r")}
    # Replaying the same batch changes nothing.
    once = keyed.upsert_columns(target, batch, ["k"], ["name"], ["lvl"], ["o"])
    twice = keyed.upsert_columns(once, batch, ["k"], ["name"], ["lvl"], ["o"])
    assert {tuple(r) for r in twice.collect()} == cols


def test_dense_ids_are_stored_as_parquet(spark):
    files = dense_ids(spark.range(100).withColumnRenamed("id", "v"), "n", ["v"]).inputFiles()
    assert files and all(f.endswith(".zstd.parquet") for f in files)


def test_dense_ids_are_consecutive_and_layout_free(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("v"), (F.col("id") % 3).alias("g"))
    a = dense_ids(df.repartition(7), "n", ["v", "g"]).orderBy("n").collect()
    b = dense_ids(df.repartition(3), "n", ["v", "g"], partitions=5).orderBy("n").collect()
    assert [r.n for r in a] == list(range(1, 5001))
    assert [r.v for r in a] == sorted(r.v for r in a)
    assert [(r.n, r.v) for r in a] == [(r.n, r.v) for r in b]


def _brute_stretches(rows, inclusive):
    out = {}
    for user in {r[0] for r in rows}:
        ev = [r for r in rows if r[0] == user]
        for r in ev:
            if r[3] != "P":
                continue
            key = (r[1], r[2])
            if inclusive:
                homes = [h for h in ev if h[3] == "H" and h[1] >= r[1]]
            else:
                homes = [h for h in ev if h[3] == "H" and (h[1], h[2]) > key]
            out[(user, len(homes))] = out.get((user, len(homes)), 0) + 1
    return sorted(out.values())


def test_stretches_match_brute_force_across_partitions(spark):
    import random

    rnd = random.Random(7)
    # Made-up histories: a dominant user, ties between Home and plays, NULL user.
    rows = []
    for i in range(600):
        user = rnd.choice(["u1", "u1", "u1", "u2", None, ""])
        ts = rnd.randrange(0, 50) * 1000
        rows.append((user, ts, i, rnd.choice(["P", "P", "P", "H", "X"])))
    df = spark.createDataFrame(rows, "user string, ts long, item long, kind string")
    for inclusive, order in ((True, ["ts"]), (False, ["ts", "item"])):
        sizes = stretch_sizes(df, "user", order, F.col("kind") == "H", F.col("kind") == "P",
                              inclusive=inclusive, partitions=6)
        got = sorted(r.members for r in sizes.collect())
        assert got == _brute_stretches(rows, inclusive)


def test_rows_at_max_keeps_ties(spark):
    df = spark.createDataFrame([("a", 3), ("b", 3), ("c", 1)], "k string, n int")
    assert sorted(r.k for r in relational.rows_at_max(df, "n").collect()) == ["a", "b"]


def test_csv_bulk_load_skips_header_lines_and_reads_gzip(spark, scratch_dir):
    src = os.path.join(scratch_dir, "bulk")
    os.makedirs(src, exist_ok=True)
    # Made-up split files: two header lines each, one part gzip-compressed.
    with open(os.path.join(src, "part-0.csv"), "w") as f:
        f.write("title\nid,name\n1,a\n2,\"b, c\"\n")
    with gzip.open(os.path.join(src, "part-1.csv.gz"), "wt") as f:
        f.write("title\nid,name\n3,d\n")
    schema = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("name", T.StringType())])
    out = sinks.csv_bulk_load(spark, src, os.path.join(scratch_dir, "bulk_table"), schema, skip_rows=2)
    assert sorted(tuple(r) for r in out.collect()) == [(1, "a"), (2, "b, c"), (3, "d")]


def test_sql_query_binds_parameters(spark):
    df = spark.createDataFrame([(1,), (2,), (3,)], "x int")
    got = relational.sql_query("SELECT SUM(x) AS s FROM t WHERE x > :lo", {"t": df}, {"lo": 1})
    assert got.first().s == 5


def test_csv_round_trip_keeps_nulls_empty_strings_and_quotes(spark, scratch_dir):
    # Made-up values: an empty string, a NULL, quotes, commas and padding.
    df = spark.createDataFrame([("", None, 'say "hi", ok', "  pad  ")], "a string, b string, c string, d string")
    path = os.path.join(scratch_dir, "minimal_quotes")
    sinks.csv_sink(df, path, quote_all=False)
    back = readers.csv_scan(spark, path, df.schema)
    assert [tuple(r) for r in back.collect()] == [("", None, 'say "hi", ok', "  pad  ")]
    # With every field quoted, NULL and '' are written alike; the text survives.
    quoted = os.path.join(scratch_dir, "all_quoted")
    sinks.csv_sink(df, quoted)
    lines = spark.read.text(quoted).collect()
    values = [r.value for r in lines]
    assert '"","","say ""hi"", ok","  pad  "' in values
    assert all(v.startswith('"') and v.endswith('"') for v in values)


def test_skew_join_splits_hot_keys_without_changing_the_result(spark):
    # Made-up facts: key 1 is hot (most rows, with exact copies), key 3 has no match, one NULL key.
    facts = spark.createDataFrame([(1, i % 4) for i in range(60)] + [(2, 0), (3, 1), (None, 2)],
                                  "k int, v int")
    lookup = spark.createDataFrame([(1, "one"), (1, "uno"), (2, "two")], "lk int, name string")
    for how in ("inner", "left"):
        plain = facts.join(lookup, facts["k"] == lookup["lk"], how).drop("lk")
        salted = relational.skew_join(facts, lookup, ["k"], ["lk"], how, max_rows_per_key=7)
        assert sorted(map(tuple, salted.collect()), key=repr) == sorted(map(tuple, plain.collect()), key=repr)
    one = relational.lookup_join(facts, lookup, ["k"], ["lk"], ["name"], max_rows_per_key=5)
    assert one.count() == facts.count()
    assert {tuple(r) for r in one.where("k = 1").select("name").distinct().collect()} == {("one",)}


def test_stored_tables_are_zstd_files(spark, tmp_path):
    rows = spark.range(10).withColumn("part", F.lit(1))
    for name, by in (("zstd_plain", None), ("zstd_parts", ["part"])):
        stored = sinks.replace_table(rows, name, str(tmp_path), by)
        assert stored.count() == 10
        assert all(file.endswith(".zstd.parquet") for file in stored.inputFiles())


def test_replacing_partitions_keeps_other_partitions_and_old_files(spark, scratch_dir):
    root = os.path.join(scratch_dir, "by_month")
    # Made-up monthly rows: months 1-2 first, then 2-3 with new rows for month 2.
    first = spark.createDataFrame([(1, 1), (2, 1), (3, 2)], "id int, month int")
    second = spark.createDataFrame([(4, 2), (5, 3)], "id int, month int")
    sinks.replace_partitions(first, "by_month_t", root, ["month"], [{"month": 1}, {"month": 2}])
    old = spark.table("by_month_t").select("id").collect()
    out = sinks.replace_partitions(second, "by_month_t", root, ["month"],
                                   [{"month": 2}, {"month": 3}, {"month": 4}])
    assert sorted(map(tuple, out.collect())) == [(1, 1), (2, 1), (4, 2), (5, 3)]
    # The first version's files are still there (nothing is deleted).
    versions = sorted(os.listdir(os.path.join(root, "by_month_t")))
    assert len(versions) == 2 and len(old) == 3


def test_replace_table_switches_versions(spark, scratch_dir):
    root = os.path.join(scratch_dir, "versions")
    a = sinks.replace_table(spark.range(3), "versioned_t", root)
    assert a.count() == 3
    b = sinks.replace_table(spark.range(5), "versioned_t", root)
    assert b.count() == 5 and spark.table("versioned_t").count() == 5
    assert len(os.listdir(os.path.join(root, "versioned_t"))) == 2


def test_dense_ids_number_identical_rows_with_a_position_tiebreak(spark):
    # Made-up copies: one row repeated many times, plus a few others.
    df = spark.range(0, 3000).select((F.col("id") % 1000).alias("pos"),
                                     F.when(F.col("id") < 2900, F.lit(1)).otherwise(F.col("id")).alias("v"))
    out = dense_ids(df.select("v", F.col("pos")), "n", ["v"], partitions=6, tiebreak=[F.col("pos")])
    rows = out.orderBy("n").collect()
    assert [r.n for r in rows] == list(range(1, 3001))
    assert [r.v for r in rows] == sorted(r.v for r in rows)
