"""Loads fail or keep going where rows could get lost without a sign."""

import gzip
import json
import os
import time

import pytest

from starlane.plans import weblog
from starlane.schemas import LOG_EVENT_WITH_FILE
from starlane.sources.readers import json_scan
from starlane.sources.sinks import clustered_sink, replace_partitions, replace_table
from starlane.streaming.incremental import incremental_load


def _log_file(folder, name, sessions, days_old=0, torn=False):
    path = os.path.join(folder, name)
    with open(path, "w") as f:
        f.writelines(json.dumps({"sessionId": s, "page": "Home"}) + "\n" for s in sessions)
        if torn:
            f.write('{"sessionId": 9, "pa')
    then = time.time() - days_old * 86400
    os.utime(path, (then, then))


def test_a_file_that_comes_ten_days_late_is_loaded(spark, tmp_path):
    src = tmp_path / "log"
    src.mkdir()
    load = lambda: incremental_load(spark, str(src), LOG_EVENT_WITH_FILE, str(tmp_path / "t"), str(tmp_path / "c"))
    _log_file(src, "a.json", [1, 2])
    assert load().count() == 2
    _log_file(src, "late.json", [3], days_old=10)
    assert sorted(r.sessionId for r in load().collect()) == [1, 2, 3]


def test_a_torn_line_fails_the_load(spark, tmp_path):
    _log_file(tmp_path, "a.json", [1], torn=True)
    with pytest.raises(Exception, match="(?i)malformed"):
        json_scan(spark, str(tmp_path), LOG_EVENT_WITH_FILE, failfast=True).collect()


def test_rows_outside_the_replaced_partitions_are_an_error(spark, scratch_dir):
    rows = spark.createDataFrame([(1, 5), (2, 6)], "v long, month int")
    with pytest.raises(ValueError, match="not to be replaced"):
        replace_partitions(rows, "guarded_months", scratch_dir, ["month"], [{"month": 5}])


def test_an_earlier_result_stays_after_a_replacement(spark, scratch_dir):
    first = replace_table(spark.range(3).selectExpr("id", "id % 2 p"), "pinned", scratch_dir, ["p"])
    replace_table(spark.range(9).selectExpr("id", "id % 2 p"), "pinned", scratch_dir, ["p"])
    assert first.count() == 3 and spark.table("pinned").count() == 9


def test_an_earlier_result_stays_after_partitions_are_replaced(spark, scratch_dir):
    load = lambda n, *months: replace_partitions(
        spark.range(n).selectExpr("id", f"id % {len(months)} + {months[0]} AS month"), "pinned_months", scratch_dir,
        ["month"], [{"month": m} for m in months])
    first = load(4, 1, 2)
    second = load(9, 2)
    assert (first.count(), second.count(), load(0, 1).count()) == (4, 11, 9)
    assert first.where("month = 2").count() == 2 and second.columns == ["id", "month"]


def test_bucketed_tables_have_a_file_per_bucket(spark, scratch_dir):
    table = clustered_sink(spark.range(1000).repartition(12), "twelve_tasks", scratch_dir, 5, ["id"])
    assert len(table.inputFiles()) == 5


def test_control_characters_and_gzip_files_in_access_logs(spark, tmp_path):
    # Made-up requests.
    lines = ['h.example - - [01/Oct/2023:00:00:01 -0400] "GET /a\u0001b HTTP/1.0" 200 12',
             'h.example - - [01/Oct/2023:00:00:02 -0400] "GET /c" 404 -', "cut sho"]
    with gzip.open(tmp_path / "log.gz", "wt") as f:
        f.write("\n".join(lines) + "\n")
    got = {r.line: r for r in weblog.read_access_log(spark, str(tmp_path)).collect()}
    assert got[lines[0]].endpoint == "/a\u0001b" and got[lines[0]].content_size == 12
    assert got[lines[1]].response_code == 404 and got[lines[1]].protocol == ""
    assert [got[x].valid for x in lines] == [True, True, False]


def test_a_failed_switch_leaves_the_old_table(spark, scratch_dir, monkeypatch):
    by_parity = lambda n: spark.range(n).selectExpr("id", "id % 2 p")
    for name, new, by in (("kept_same", by_parity(9), ["p"]), ("kept_other", spark.range(9), None)):
        replace_table(by_parity(3), name, scratch_dir, ["p"])
        with monkeypatch.context() as m:
            run = spark.sql

            def broken(text, *args, **kwargs):
                # Made-up failure of the catalog at the moment of the switch.
                if "SET LOCATION" in text or text.endswith(f"RENAME TO `{name}`") and "__new_" in text:
                    raise RuntimeError("catalog is gone")
                return run(text, *args, **kwargs)

            m.setattr(spark, "sql", broken)
            with pytest.raises(RuntimeError, match="gone"):
                replace_table(new, name, scratch_dir, by)
        assert spark.table(name).count() == 3
        replace_table(new, name, scratch_dir, by)
        assert spark.table(name).count() == 9


def test_a_hot_bucket_is_written_by_several_tasks_and_joined_without_exchange(spark, scratch_dir):
    # Made-up keys: nine rows of ten share one.
    rows = spark.range(200_000).selectExpr("if(id % 10 > 0, 7, id) AS k", "uuid() AS v")
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "1m")
    try:
        hot = clustered_sink(rows, "hot_bucket", scratch_dir, 4, ["k"])
    finally:
        spark.conf.set(size, before)
    files = hot.groupBy("_metadata.file_path").count().collect()
    assert len(files) >= 8 and max(r["count"] for r in files) < 60_000
    other = clustered_sink(spark.range(50).selectExpr("id AS k", "id AS w"), "cold_bucket", scratch_dir, 4, ["k"])
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = hot.join(other, "k")
        assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
        assert joined.count() == 180_000 + 5
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_header_lines_are_dropped_in_a_file_read_by_several_tasks(spark, tmp_path):
    from starlane.sources.readers import csv_skip_lines

    # Made-up files, each with three header lines; the first is read in many splits.
    for name, n in (("a", 30_000), ("b", 3), ("c", 0)):
        lines = ["about this file", "x,text", "-,-", *(f'{i},"t, {i}"' for i in range(n))]
        (tmp_path / f"{name}.csv").write_text("\n".join(lines) + "\n")
    size = "spark.sql.files.maxPartitionBytes"
    spark.conf.set(size, "64k")
    try:
        rows = csv_skip_lines(spark, str(tmp_path), spark.createDataFrame([], "x int, text string").schema, 3)
        assert rows.rdd.getNumPartitions() > 4
        got = sorted(map(tuple, rows.collect()))
    finally:
        spark.conf.unset(size)
    assert got == sorted((i, f"t, {i}") for n in (30_000, 3) for i in range(n))
