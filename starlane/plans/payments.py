"""Rental payments: revenue by calendar month number, from a delimited export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlane.schemas import PAYMENT
from starlane.sources.readers import csv_scan


def read_payments(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """Payments from delimited text with a header, typed by the declared schema."""
    return csv_scan(spark, path, PAYMENT, sep=sep, header=True)


def monthly_revenue_of(payments: DataFrame) -> DataFrame:
    """Revenue per month number (years merge), largest first; all-NULL months give NULL."""
    out = (payments.groupBy(F.month("payment_date").alias("month"))
           .agg(F.sum("amount").alias("revenue")))
    return out.orderBy(F.desc_nulls_last("revenue"), F.asc("month"))


MONTHLY_REVENUE_SQL = """
SELECT month(payment_date)::INT AS month, SUM(amount) AS revenue FROM rental_payments
GROUP BY 1 ORDER BY revenue DESC NULLS LAST, month
"""
