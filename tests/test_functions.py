"""Column functions and small operators on made-up rows."""

import datetime as dt
import os

from pyspark.sql import functions as F

from starlane.functions import timefn
from starlane.operators import relational
from starlane.sources import readers


def test_epoch_and_calendar_parts_ignore_the_session_zone(spark):
    # Made-up instant: Sunday 2023-12-31 23:59:59.999 UTC.
    df = spark.createDataFrame([(1704067199999,)], "ms long")
    ts = timefn.epoch_ms_to_timestamp("ms")
    row = df.select(ts.alias("t"), timefn.epoch_ms_to_second("ms").alias("s"),
                    *[c.alias(n) for n, c in timefn.calendar_parts(ts).items()],
                    timefn.weekday_label(ts, "full").alias("full"),
                    timefn.weekday_label(ts, "digit0").alias("d0"),
                    timefn.weekday_label(ts, "number1").alias("n1"),
                    timefn.weekday_label(ts, "abbrev").alias("ab")).first()
    assert row.t == dt.datetime(2023, 12, 31, 23, 59, 59, 999000)
    assert row.s == dt.datetime(2023, 12, 31, 23, 59, 59)
    assert (row.hour, row.day, row.week, row.month, row.year) == (23, 31, 52, 12, 2023)
    assert (row.full, row.d0, row.n1, row.ab) == ("Sunday", "0", 1, "Sun")


def test_parse_and_cast_turn_bad_text_into_null(spark):
    df = spark.createDataFrame([("2024-01-02 03:04:05", "12", "1.5"), ("not a time", "x", "")],
                               "t string, i string, d string")
    out = timefn.cast_columns(df, {"i": "int", "d": "double"}).select(
        timefn.parse_timestamp("t").alias("t"), "i", "d").collect()
    assert out[0] == (dt.datetime(2024, 1, 2, 3, 4, 5), 12, 1.5)
    assert out[1] == (None, None, None)


def test_running_sums_rows_and_range_differ_on_ties(spark):
    df = spark.createDataFrame([("u", 1, 1, 1), ("u", 2, 1, 2), ("u", 3, 2, 3)], "u string, v int, t int, k int")
    rows = relational.running_sum(df, ["u"], [F.col("t"), F.col("k")], F.col("v"), "r")
    rng = relational.running_sum(df, ["u"], [F.col("t")], F.col("v"), "r", frame="range")
    assert [r.r for r in rows.orderBy("k").collect()] == [1, 3, 6]
    assert [r.r for r in rng.orderBy("k").collect()] == [3, 3, 6]


def test_mean_group_size_with_minimum(spark):
    df = spark.createDataFrame([("a",), ("a",), ("a",), ("b",)], "g string")
    assert relational.mean_group_size(df, ["g"]).first()[0] == 2.0
    assert relational.mean_group_size(df, ["g"], min_size=2).first()[0] == 3.0


def test_json_paths_scan_reads_columns_by_path(spark, scratch_dir):
    path = os.path.join(scratch_dir, "events.json")
    # Made-up event lines, one with a nested field and one with a bad number.
    with open(path, "w") as f:
        f.write('{"userId": "7", "ts": 1000, "ctx": {"page": "Home"}}\n')
        f.write('{"userId": "", "ts": "oops", "ctx": {"page": "NextSong"}}\n')
    df = readers.json_paths_scan(spark, path, [("user_id", "$.userId", "bigint"), ("ts", "$.ts", "bigint"),
                                               ("page", "$.ctx.page", "string")])
    assert [tuple(r) for r in df.collect()] == [(7, 1000, "Home"), (None, None, "NextSong")]
