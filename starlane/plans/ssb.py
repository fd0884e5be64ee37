"""Star-benchmark style revenue queries over order lines, and the star load.

Line orders are order lines joined to their orders.  Date and quantity
predicates are written as plain column ranges so they reach the Parquet
readers; region and nation are fixed-size code tables and are broadcast,
while customers, suppliers and parts are left to adaptive execution, which
broadcasts them only when their filtered size is small.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starlane.session import read_table, run_dir
from starlane.sources.readers import csv_scan
from starlane.sources.sinks import clustered_sink, replace_table


def _ntz(text: str):
    return F.to_timestamp_ntz(F.lit(text))


def _not_null(df: DataFrame, cols) -> DataFrame:
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df.where(cond)


def line_orders(lineitem: DataFrame, orders: DataFrame, line_cols, order_cols,
                line_filter=None, order_filter=None, line_dims=(), order_dims=()) -> DataFrame:
    """Order lines joined to their orders, keeping only the columns used.

    Rows with NULL in a used column drop; filters are applied before the join.
    ``line_dims`` and ``order_dims`` hold (dimension, its key, the fact's key):
    each side is cut down to rows with a match and gets the dimension's other
    columns before the two large tables meet.
    """
    lc = ["l_orderkey", *line_cols]
    oc = ["o_orderkey", *order_cols]
    li = _not_null(lineitem.select(*lc), lc)
    od = _not_null(orders.select(*oc), oc)
    if line_filter is not None:
        li = li.where(line_filter)
    if order_filter is not None:
        od = od.where(order_filter)
    for dim, key, column in line_dims:
        li = li.join(dim, li[column] == dim[key]).drop(key)
    for dim, key, column in order_dims:
        od = od.join(dim, od[column] == dim[key]).drop(key)
    return li.join(od, li["l_orderkey"] == od["o_orderkey"]).drop("o_orderkey")


def region_of(nation: DataFrame, region: DataFrame, key_name: str, out: str) -> DataFrame:
    """Nation key to region name (both fixed-size code tables)."""
    return (nation.join(region, nation["n_regionkey"] == region["r_regionkey"])
            .select(F.col("n_nationkey").alias(key_name), F.col("r_name").alias(out)))


def discount_revenue(lineitem: DataFrame, orders: DataFrame, year: int = 1997,
                     low: float = 0.01, high: float = 0.03, max_quantity: int = 24) -> DataFrame:
    """Sum of price times discount for one order year, a discount band and small quantities."""
    disc = F.round("l_discount", 2)
    lines = line_orders(
        lineitem, orders, ["l_quantity", "l_extendedprice", "l_discount"], ["o_orderdate"],
        # The plain range is a superset of the rounded band and reaches the reader.
        line_filter=(F.col("l_quantity") < max_quantity)
        & F.col("l_discount").between(low - 0.006, high + 0.006) & disc.between(low, high),
        order_filter=(F.col("o_orderdate") >= _ntz(f"{year}-01-01"))
        & (F.col("o_orderdate") < _ntz(f"{year + 1}-01-01")))
    return lines.agg(F.sum(F.col("l_extendedprice") * F.col("l_discount")).alias("revenue"))


def brand_revenue(lineitem, orders, part, supplier, nation, region,
                  category: str = "PROMO", region_name: str = "AMERICA") -> DataFrame:
    parts = part.where(F.col("p_type") == category).select("p_partkey", "p_brand")
    regions = region_of(F.broadcast(nation), F.broadcast(region), "s_nationkey", "_region")
    sups = (supplier.select("s_suppkey", "s_nationkey")
            .join(F.broadcast(regions.where(F.col("_region") == region_name)), "s_nationkey")
            .select("s_suppkey"))
    joined = line_orders(lineitem, orders, ["l_partkey", "l_suppkey", "l_extendedprice", "l_discount"], ["o_orderdate"],
                         line_dims=[(parts, "p_partkey", "l_partkey"), (sups, "s_suppkey", "l_suppkey")])
    rev = F.col("l_extendedprice") * (1 - F.col("l_discount"))
    out = (joined.groupBy(F.year("o_orderdate").alias("year"), F.col("p_brand").alias("brand"))
           .agg(F.sum(rev).alias("revenue")))
    return out.orderBy(F.asc("year"), F.asc_nulls_last("brand"))


def city_drilldown(lineitem, orders, customer, supplier, nation, region,
                   cities=("AMERICA", "ASIA"), year: int = 1997, month: int = 12) -> DataFrame:
    """Revenue between customer and supplier 'cities' (region names) in one month, by year."""
    start = f"{year}-{month:02d}-01"
    end = f"{year + (month == 12)}-{1 if month == 12 else month + 1:02d}-01"
    regions = F.broadcast(region_of(nation, region, "_nk", "_city").where(F.col("_city").isin(*cities)))
    custs = (customer.select("c_custkey", "c_nationkey")
             .join(regions, F.col("c_nationkey") == F.col("_nk"))
             .select("c_custkey", F.col("_city").alias("c_city")))
    sups = (supplier.select("s_suppkey", "s_nationkey")
            .join(regions, F.col("s_nationkey") == F.col("_nk"))
            .select("s_suppkey", F.col("_city").alias("s_city")))
    joined = line_orders(
        lineitem, orders, ["l_suppkey", "l_extendedprice", "l_discount"], ["o_custkey", "o_orderdate"],
        order_filter=(F.col("o_orderdate") >= _ntz(start)) & (F.col("o_orderdate") < _ntz(end)),
        line_dims=[(sups, "s_suppkey", "l_suppkey")], order_dims=[(custs, "c_custkey", "o_custkey")])
    rev = F.col("l_extendedprice") * (1 - F.col("l_discount"))
    out = (joined.groupBy("c_city", "s_city", F.year("o_orderdate").alias("year"))
           .agg(F.sum(rev).alias("revenue")))
    return out.orderBy(F.asc("year"), F.desc("revenue"))


def colocated_daily_revenue(spark: SparkSession, lineitem: DataFrame, orders: DataFrame,
                            part: DataFrame, root: str, buckets: int | None = None) -> DataFrame:
    """Discount revenue per order date for lines whose part exists.

    Line orders and parts are stored bucketed on the part key with the same
    bucket count, so the semi join between them needs no exchange.
    """
    if buckets is None:
        buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    lines = line_orders(lineitem, orders, ["l_partkey", "l_extendedprice", "l_discount"],
                        ["o_orderdate"])
    lo = clustered_sink(lines, "lineorder_by_part", root, buckets, ["l_partkey"], ["l_partkey"])
    parts = clustered_sink(part.where(F.col("p_partkey").isNotNull()).select("p_partkey"),
                           "part_by_key", root, buckets, ["p_partkey"], ["p_partkey"])
    kept = lo.join(parts, lo["l_partkey"] == parts["p_partkey"], "left_semi")
    out = (kept.groupBy(F.to_date("o_orderdate").alias("order_date"))
           .agg(F.sum(F.col("l_extendedprice") * F.col("l_discount")).alias("revenue")))
    return out.orderBy("order_date")


# --- star load from delimited files ------------------------------------------------------------

def load_star(spark: SparkSession, sources: Mapping[str, tuple[str, T.StructType]], root: str,
              colocate: Mapping[str, tuple[str, str | None]], buckets: int | None = None,
              sep: str = "|") -> DataFrame:
    """Load every part file of each source prefix twice: plain, and co-located.

    ``sources`` maps a table name to (prefix, schema); files may be gzip and
    split into parts, and a malformed row fails the load.  ``colocate`` maps
    tables to (bucket column, sort column) for the co-located layout; other
    tables are copied as they are.  Returns ``table_name, layout, row_count``.
    """
    if buckets is None:
        buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    counted = {}
    for name, (prefix, schema) in sources.items():
        rows = csv_scan(spark, prefix, schema, sep=sep, header=False, failfast=True)
        plain = replace_table(rows, f"{name}_plain", root)
        counted[(name, "plain")] = plain
        if name in colocate:
            key, sort = colocate[name]
            stored = clustered_sink(plain, f"{name}_colocated", root, buckets, [key],
                                    [sort] if sort else None)
        else:
            stored = replace_table(plain, f"{name}_colocated", root)
        counted[(name, "colocated")] = stored
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(n).alias("table_name"), F.lit(lay).alias("layout"), "row_count")
             for (n, lay), df in counted.items()]
    return reduce(DataFrame.unionByName, parts)


# --- registered queries over the input tables ---------------------------------------------------

def ssb_discount_revenue(spark: SparkSession, sf_dir: str) -> DataFrame:
    return discount_revenue(read_table(spark, sf_dir, "lineitem"), read_table(spark, sf_dir, "orders"))


def ssb_brand_revenue(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = {n: read_table(spark, sf_dir, n) for n in ("lineitem", "orders", "part", "supplier", "nation", "region")}
    return brand_revenue(t["lineitem"], t["orders"], t["part"], t["supplier"], t["nation"], t["region"])


def ssb_city_drilldown(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = {n: read_table(spark, sf_dir, n) for n in ("lineitem", "orders", "customer", "supplier", "nation", "region")}
    return city_drilldown(t["lineitem"], t["orders"], t["customer"], t["supplier"], t["nation"], t["region"])


def ssb_daily_revenue(spark: SparkSession, sf_dir: str) -> DataFrame:
    return colocated_daily_revenue(spark, read_table(spark, sf_dir, "lineitem"),
                                   read_table(spark, sf_dir, "orders"), read_table(spark, sf_dir, "part"),
                                   run_dir(spark, "ssb_daily_revenue"))


# --- the same results in DuckDB SQL ----------------------------------------------------------------

_LO = """lo AS (SELECT l.*, o.* FROM lineitem l JOIN orders o ON l.l_orderkey = o.o_orderkey)"""

SSB_DISCOUNT_REVENUE_SQL = f"""
WITH {_LO}
SELECT SUM(l_extendedprice * l_discount) AS revenue FROM lo
WHERE year(o_orderdate) = 1997 AND round(l_discount, 2) BETWEEN 0.01 AND 0.03 AND l_quantity < 24
  AND l_extendedprice IS NOT NULL
"""

SSB_BRAND_REVENUE_SQL = f"""
WITH {_LO}
SELECT year(o_orderdate)::INT AS year, p_brand AS brand,
       SUM(l_extendedprice * (1 - l_discount)) AS revenue
FROM lo JOIN part ON l_partkey = p_partkey
JOIN supplier ON l_suppkey = s_suppkey
JOIN nation ON s_nationkey = n_nationkey JOIN region ON n_regionkey = r_regionkey
WHERE p_type = 'PROMO' AND r_name = 'AMERICA'
  AND o_orderdate IS NOT NULL AND l_extendedprice IS NOT NULL AND l_discount IS NOT NULL
GROUP BY 1, 2 ORDER BY year, brand NULLS LAST
"""

SSB_CITY_DRILLDOWN_SQL = f"""
WITH {_LO},
cr AS (SELECT n_nationkey, r_name FROM nation JOIN region ON n_regionkey = r_regionkey)
SELECT cc.r_name AS c_city, sc.r_name AS s_city, year(o_orderdate)::INT AS year,
       SUM(l_extendedprice * (1 - l_discount)) AS revenue
FROM lo JOIN customer ON o_custkey = c_custkey JOIN cr cc ON c_nationkey = cc.n_nationkey
JOIN supplier ON l_suppkey = s_suppkey JOIN cr sc ON s_nationkey = sc.n_nationkey
WHERE cc.r_name IN ('AMERICA', 'ASIA') AND sc.r_name IN ('AMERICA', 'ASIA')
  AND o_orderdate >= TIMESTAMP '1997-12-01' AND o_orderdate < TIMESTAMP '1998-01-01'
  AND l_extendedprice IS NOT NULL AND l_discount IS NOT NULL
GROUP BY 1, 2, 3 ORDER BY year ASC, revenue DESC
"""

SSB_DAILY_REVENUE_SQL = f"""
WITH {_LO}
SELECT CAST(o_orderdate AS DATE) AS order_date, SUM(l_extendedprice * l_discount) AS revenue
FROM lo WHERE l_partkey IN (SELECT p_partkey FROM part)
  AND o_orderdate IS NOT NULL AND l_extendedprice IS NOT NULL AND l_discount IS NOT NULL
GROUP BY 1 ORDER BY order_date
"""
