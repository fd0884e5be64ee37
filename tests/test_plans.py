"""Physical-plan properties that matter at scale: pushdown, co-location, no Python, no single task."""

import contextlib
import io
import re

import pytest

from starlane.plans import activity, sessions, ssb, star, weblog
from tests.conftest import sf


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_date_and_quantity_filters_reach_the_reader(spark):
    text = plan(ssb.ssb_discount_revenue(spark, sf("sf0.01")))
    assert "LessThan(l_quantity,24.0)" in text
    assert "GreaterThanOrEqual(o_orderdate,1997-01-01T00:00)" in text
    assert "LessThan(o_orderdate,1998-01-01T00:00)" in text


def test_only_used_columns_are_read(spark):
    text = plan(activity.top_artists(spark, sf("sf0.01")))
    read = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert read == ["ReadSchema: struct<artist:string,page:string>"]


def test_bucketed_tables_join_without_exchange(spark, scratch_dir):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        d = sf("sf0.01")
        df = ssb.colocated_daily_revenue(
            spark, spark.read.parquet(f"{d}/lineitem.parquet"), spark.read.parquet(f"{d}/orders.parquet"),
            spark.read.parquet(f"{d}/part.parquet"), f"{scratch_dir}/colocated")
        text = plan(df)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in text
    assert "hashpartitioning(l_partkey" not in text and "hashpartitioning(p_partkey" not in text


@pytest.mark.parametrize("fn", [star.fact_songplays_upsert, star.dim_users_upsert, sessions.session_item,
                                activity.songs_between_home, weblog.access_log_table,
                                star.fact_songplays_warehouse])
def test_no_python_in_the_plan(spark, fn):
    text = plan(fn(spark, sf("sf0.01")))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_user_code_runs_arrow_batched(spark):
    text = plan(activity.lower_song_titles(spark, sf("sf0.01")))
    assert "ArrowEvalPython" in text


@pytest.mark.parametrize("fn", [activity.songs_between_home, activity.songs_between_home_rows])
def test_history_windows_are_not_one_task(spark, fn):
    text = plan(fn(spark, sf("sf0.01"))).splitlines()
    specs = []
    for i, line in enumerate(text):
        if re.match(r"^\(\d+\) Window$", line):
            args = next(x for x in text[i:] if x.startswith("Arguments:"))
            specs.append(re.search(r" AS [^\]]*\], \[([^\]]*)\], \[", args).group(1))
    # Every window is partitioned; the per-event window is cut by user and key range.
    assert specs and all(specs)
    assert any("_e#" in p and "_p#" in p for p in specs)


@pytest.mark.parametrize("query", [ssb.ssb_brand_revenue, ssb.ssb_city_drilldown])
def test_dimensions_cut_down_the_facts_before_the_large_join(spark, query):
    joins = re.findall(r"Join\s+Inner, (.*)", query(spark, sf("sf0.01"))._jdf.queryExecution().optimizedPlan().toString())
    large = next(i for i, j in enumerate(joins) if "l_orderkey" in j and "o_orderkey" in j)
    # A plan is printed from its last join down: nothing but the large join comes last.
    assert large == 0 and any("l_suppkey" in j for j in joins[1:])
