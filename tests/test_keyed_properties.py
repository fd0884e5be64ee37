"""Keyed first/last-wins choices against a brute-force answer on generated rows."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from starlane.operators.keyed import first_per_key, last_per_key

ROWS = st.lists(
    st.tuples(st.integers(0, 3), st.one_of(st.none(), st.integers(0, 5)),
              st.one_of(st.none(), st.sampled_from(["a", "b", "B", " a", "é"]))),
    min_size=1, max_size=30)


def _sort_key(row):
    # NULLs first, then values; text by code point.
    return tuple((v is not None, v if v is not None else 0) if i == 0 else
                 (v is not None, v if v is not None else "") for i, v in enumerate(row))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS)
def test_first_and_last_per_key_match_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "k int, o int, v string")
    first = {r.k: r.v for r in first_per_key(df, ["k"], ["o", "v"], ["v"]).collect()}
    last = {r.k: r.v for r in last_per_key(df, ["k"], ["o", "v"], ["v"]).collect()}
    for k in {r[0] for r in rows}:
        ordered = sorted((r[1:] for r in rows if r[0] == k), key=_sort_key)
        assert first[k] == ordered[0][1]
        assert last[k] == ordered[-1][1]


BATCH = st.lists(st.tuples(st.integers(0, 4), st.sampled_from(["n1", "n2", None]),
                           st.sampled_from(["free", "paid"])), min_size=1, max_size=12)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(first=BATCH, second=BATCH)
def test_two_ordered_batches_equal_one(spark, first, second):
    from starlane.operators.keyed import upsert_columns

    schema = "k int, name string, level string, o int"
    target = spark.createDataFrame([(0, "t0", "free")], "k int, name string, level string")
    b1 = spark.createDataFrame([(*r, i) for i, r in enumerate(first)], schema)
    b2 = spark.createDataFrame([(*r, 100 + i) for i, r in enumerate(second)], schema)

    def merge(t, b):
        return upsert_columns(t, b, ["k"], ["name"], ["level"], ["o"])

    stepwise = sorted(map(tuple, merge(merge(target, b1), b2).collect()), key=repr)
    at_once = sorted(map(tuple, merge(target, b1.unionByName(b2)).collect()), key=repr)
    assert stepwise == at_once
