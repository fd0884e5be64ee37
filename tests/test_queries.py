"""Benchmark, web-log, post, payment and quality queries against DuckDB SQL."""

import pytest

from starlane.plans import checks as C
from starlane.plans import posts as P
from starlane.plans import ssb as B
from starlane.plans import weblog as W
from tests.conftest import duck, odd_dir, sf
from tests.oracle import assert_same

CASES = [
    (B.ssb_discount_revenue, B.SSB_DISCOUNT_REVENUE_SQL, False),
    (B.ssb_brand_revenue, B.SSB_BRAND_REVENUE_SQL, True),
    (B.ssb_city_drilldown, B.SSB_CITY_DRILLDOWN_SQL, True),
    (B.ssb_daily_revenue, B.SSB_DAILY_REVENUE_SQL, True),
    (W.access_log_table, W.ACCESS_LOG_TABLE_SQL, False),
    (W.top_hosts, W.TOP_HOSTS_SQL, True),
    (W.top_endpoints, W.TOP_ENDPOINTS_SQL, True),
    (W.largest_responses, W.LARGEST_RESPONSES_SQL, True),
    (P.post_word_count, P.POST_WORD_COUNT_SQL, True),
    (P.proper_noun_count, P.PROPER_NOUN_COUNT_SQL, False),
    (C.check_has_rows, C.CHECK_HAS_ROWS_SQL, False),
    (C.check_primary_keys, C.CHECK_PRIMARY_KEYS_SQL, False),
    (C.check_catalog_columns, C.CHECK_CATALOG_COLUMNS_SQL, False),
]


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, fn, sql, ordered, where):
    d = odd_dir() if where == "odd" else sf(where)
    assert_same(fn(spark, d), duck(d), sql, ordered=ordered)


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_monthly_revenue_matches_sql(spark, where):
    from starlane.plans import payments

    d = odd_dir() if where == "odd" else sf(where)
    got = payments.monthly_revenue_of(spark.read.parquet(f"{d}/rental_payments.parquet"))
    assert_same(got, duck(d), payments.MONTHLY_REVENUE_SQL, ordered=True)
