"""Listener, bike and visitor histories against DuckDB SQL, and with one user or session split over many tasks."""

import random

import pytest
from pyspark.sql import functions as F

from starlane.operators.baskets import items_together
from starlane.operators.segments import running_total, value_runs, with_previous
from starlane.plans import listeners, trips, weblog
from tests.conftest import duck, odd_dir, sf
from tests.oracle import assert_same

CASES = [
    (listeners.artists_played_together, listeners.ARTISTS_PLAYED_TOGETHER_SQL),
    (listeners.subscription_history, listeners.SUBSCRIPTION_HISTORY_SQL),
    (listeners.listener_retention, listeners.LISTENER_RETENTION_SQL),
    (trips.bike_relocations, trips.BIKE_RELOCATIONS_SQL),
    (trips.fleet_daily_peak, trips.FLEET_DAILY_PEAK_SQL),
    (weblog.web_visits, weblog.WEB_VISITS_SQL),
]


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, fn, sql, where):
    d = odd_dir() if where == "odd" else sf(where)
    assert_same(fn(spark, d), duck(d), sql)


@pytest.mark.parametrize("partitions", [1, 7, 40])
def test_histories_are_the_same_however_many_tasks_share_them(spark, partitions):
    rng = random.Random(partitions)
    # Made-up histories: entity 1 has most rows, entity 3 one, and some rows have no entity or no value.
    rows = [(rng.choice([1] * 12 + [2, None]), at, rng.choice(["x", "x", "x", "y", None])) for at in range(600)]
    rows += [(3, 5, "y"), rows[7], rows[7]]
    df = spark.createDataFrame(rows, "e int, at int, v string").repartition(5)
    before, runs = {}, {}
    for e in (1, 2, 3, None):
        mine = sorted((r for r in rows if r[0] == e), key=lambda r: (r[1], r[2] or ""))
        for i, (_, at, v) in enumerate(mine):
            if i and v == mine[i - 1][2]:
                runs[e][-1][2] += 1
            else:
                runs.setdefault(e, []).append([v, at, 1])
        before |= {(e, b[1]): a[1:] for a, b in zip(mine, mine[1:]) if b[1] != a[1]}
    got = value_runs(df, "e", ["at"], "v", partitions).orderBy("e", "run").collect()
    found = {}
    for r in got:
        found.setdefault(r.e, []).append([r.v, r.first["at"], r.members])
        assert r.run == len(found[r.e])
    assert found == runs
    for r in with_previous(df.distinct(), "e", ["at"], ["at", "v"], partitions=partitions).collect():
        assert (tuple(r.previous) if r.previous else None) == before.get((r.e, r.at))


def test_running_totals_are_the_same_however_many_tasks_share_them(spark):
    rows = [(0, i, i % 7 - 3) for i in range(500)]
    totals, n = {}, 0
    for _, at, change in rows:
        totals[at] = n = n + change
    df = spark.createDataFrame(rows, "e int, at int, change int").repartition(5)
    for partitions in (1, 9):
        assert {r.at: r.n for r in running_total(df, "e", ["at"], "change", "n", partitions).collect()} == totals


def test_a_dominant_history_spans_tasks(spark):
    rows = spark.range(40_000).selectExpr("if(id % 20 = 0, id, 7) AS e", "id AS at", "id % 3 AS v")
    from starlane.operators.segments import _in_ranges

    parts = _in_ranges(rows, "e", ["at"], 8).where("e = 7").groupBy("_p").count().collect()
    assert len(parts) >= 7 and max(r["count"] for r in parts) < 10_000


def test_a_basket_with_many_items_is_dealt_out_without_losing_pairs(spark):
    # Made-up sessions: one with 60 artists, some small ones, repeated plays and missing names.
    rows = [(1, f"a{i:02}") for i in range(60)] * 2 + [(2, "a01"), (2, "a02"), (3, "a01"), (4, None), (None, "a01"), (None, "a02")]
    df = spark.createDataFrame(rows, "s int, artist string")
    got = items_together(df, ["s"], "artist", most=7)
    pairs = {(r.item, r.other): r.baskets for r in got.collect()}
    assert len(pairs) == 60 * 59 and got.count() == len(pairs)
    assert pairs["a01", "a02"] == pairs["a02", "a01"] == 2 and pairs["a03", "a59"] == 1
    assert items_together(df.where(F.lit(False)), ["s"], "artist").count() == 0


def test_artists_are_paired_by_number(spark, monkeypatch):
    # Made-up plays: three artists of one session, of whom two meet again.
    plays = [("1", 1, "b"), ("1", 1, "a"), ("1", 1, "é"), ("2", 1, "b"), ("2", 1, "é")]
    log = spark.createDataFrame([("NextSong", *p) for p in plays], "page string, userId string, sessionId long, artist string")
    paired = []

    def together(rows, basket, item):
        paired.append(rows.schema[item].dataType.simpleString())
        return items_together(rows, basket, item)

    monkeypatch.setattr(listeners, "items_together", together)
    found = listeners.artists_played_together_of(log, k=1)
    assert sorted(map(tuple, found.collect())) == [("a", 1, "b", 1), ("b", 1, "é", 2), ("é", 1, "b", 2)]
    assert paired == ["bigint"]
