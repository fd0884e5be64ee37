"""Record-store sales: normal forms, the denormalised detail and sales totals.

The export repeats whole transactions; copies share a transaction id, so
they collapse with one shuffle on that key.  Album lists become rows with
``explode``/``posexplode`` inside the scan stage (no shuffle).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlane.operators.ids import unique_ids
from starlane.operators.relational import skew_join
from starlane.session import read_table, run_dir
from starlane.sources.sinks import replace_table


def transactions(purchases: DataFrame) -> DataFrame:
    """One row per transaction: repeated copies of a transaction collapse."""
    return purchases.dropDuplicates(["transaction_id"])


def normalize_1nf(tx: DataFrame) -> DataFrame:
    """One row per purchased album (an album listed twice gives two rows)."""
    return tx.select("transaction_id", "customer_name", "cashier_name", "year",
                     F.explode("albums_purchased").alias("album_name"))


def normalize_2nf(tx: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(header, lines): one header per transaction, one numbered line per album."""
    header = tx.select("transaction_id", "customer_name", "cashier_name", "year")
    lines = tx.select("transaction_id", F.posexplode("albums_purchased").alias("_pos", "album_name"))
    lines = lines.select("transaction_id", (F.col("_pos") + 1).cast("int").alias("album_number"),
                         "album_name")
    return header, lines


def normalize_3nf(tx: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(employees, transactions): cashier names move to an employee table with unique ids."""
    employees = unique_ids(tx.select(F.col("cashier_name").alias("employee_name")).distinct(),
                           "employee_id").select("employee_id", "employee_name")
    out = skew_join(tx, employees, ["cashier_name"], ["employee_name"]).select(
        "transaction_id", "customer_name", "employee_id", "year")
    return employees, out


def denormalize(tx: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(detail, by_customer, by_cashier): album rows carrying the transaction's whole
    amount, plus two join-free tables at transaction grain."""
    detail = tx.select("transaction_id", "customer_name", "cashier_name", "year",
                       F.explode("albums_purchased").alias("album_name"), "amount_spent")
    by_customer = tx.select("transaction_id", "customer_name", "cashier_name", "year", "amount_spent")
    by_cashier = tx.select("transaction_id", "cashier_name", "amount_spent")
    return detail, by_customer, by_cashier


def cashier_totals_of(tx: DataFrame) -> DataFrame:
    return tx.groupBy("cashier_name").agg(F.sum("amount_spent").alias("total"))


def customer_spend_of(tx: DataFrame, customer_id: int) -> DataFrame:
    spent = tx.where(F.col("customer_id") == F.lit(customer_id)).agg(
        F.sum("amount_spent").alias("total_spent"))
    return spent.select(F.lit(customer_id).cast("bigint").alias("customer_id"), "total_spent")


def large_purchases_of(tx: DataFrame, threshold: int = 30) -> DataFrame:
    kept = tx.where(F.col("amount_spent") > F.lit(threshold))
    return kept.select("customer_name", "store_id", "store_state",
                       F.explode("albums_purchased").alias("album_name"), "rewards")


# --- registered queries over the input tables ---------------------------------------------------

def _tx(spark, sf_dir):
    return transactions(read_table(spark, sf_dir, "album_purchases"))


def normalize_1nf_albums(spark: SparkSession, sf_dir: str) -> DataFrame:
    return normalize_1nf(_tx(spark, sf_dir))


def normalize_2nf_transactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The numbered album lines; the transaction header table is written beside them."""
    header, lines = normalize_2nf(_tx(spark, sf_dir))
    replace_table(header, "transaction_headers", run_dir(spark, "normalize_2nf"))
    return lines


def normalize_3nf_cashiers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Transactions with an employee id; the employee table is written beside them.

    The ids are read back from the stored employee table, so every returned
    id joins back to its cashier name.
    """
    tx = _tx(spark, sf_dir)
    employees, _ = normalize_3nf(tx)
    stored = replace_table(employees, "employees", run_dir(spark, "normalize_3nf"))
    return skew_join(tx, stored, ["cashier_name"], ["employee_name"]).select(
        "transaction_id", "customer_name", "employee_id", "year")


def denormalize_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Album-grain sales detail; the two transaction-grain tables are written beside it."""
    root = run_dir(spark, "denormalize_sales")
    detail, by_customer, by_cashier = denormalize(_tx(spark, sf_dir))
    replace_table(by_customer, "customer_transactions", root)
    replace_table(by_cashier, "cashier_sales", root)
    return detail


def cashier_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    return cashier_totals_of(_tx(spark, sf_dir))


def customer_spend(spark: SparkSession, sf_dir: str) -> DataFrame:
    # Copies of a transaction are equal, so filtering first drops no other row and shuffles far fewer.
    rows = read_table(spark, sf_dir, "album_purchases").where(F.col("customer_id") == 1)
    return customer_spend_of(transactions(rows), 1)


def large_purchases(spark: SparkSession, sf_dir: str) -> DataFrame:
    rows = read_table(spark, sf_dir, "album_purchases").where(F.col("amount_spent") > 30)
    return large_purchases_of(transactions(rows), 30)


# --- the same results in DuckDB SQL ----------------------------------------------------------------

_TX_SQL = "tx AS (SELECT DISTINCT * FROM album_purchases)"

NORMALIZE_1NF_ALBUMS_SQL = f"""
WITH {_TX_SQL}
SELECT transaction_id, customer_name, cashier_name, year, unnest(albums_purchased) AS album_name
FROM tx
"""

NORMALIZE_2NF_TRANSACTIONS_SQL = f"""
WITH {_TX_SQL}
SELECT transaction_id, CAST(generate_subscripts(albums_purchased, 1) AS INT) AS album_number,
       unnest(albums_purchased) AS album_name
FROM tx
"""

DENORMALIZE_SALES_SQL = f"""
WITH {_TX_SQL}
SELECT transaction_id, customer_name, cashier_name, year, unnest(albums_purchased) AS album_name,
       amount_spent
FROM tx
"""

CASHIER_TOTALS_SQL = f"""
WITH {_TX_SQL}
SELECT cashier_name, SUM(amount_spent) AS total FROM tx GROUP BY cashier_name
"""

CUSTOMER_SPEND_SQL = f"""
WITH {_TX_SQL}
SELECT CAST(1 AS BIGINT) AS customer_id, SUM(amount_spent) AS total_spent FROM tx WHERE customer_id = 1
"""

LARGE_PURCHASES_SQL = f"""
WITH {_TX_SQL}
SELECT customer_name, store_id, store_state, unnest(albums_purchased) AS album_name, rewards
FROM tx WHERE amount_spent > 30
"""
