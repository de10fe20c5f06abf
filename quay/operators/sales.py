"""Daily sales from landed order records: valid records only, each order once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quay.operators.datasets import TIMESTAMP_FORMAT, order_rules, validate_records
from quay.sources.delimited import csv_records, field

SALES_KEY = ["bucket", "sales_date", "currency", "status"]


def latest_orders(files: DataFrame) -> DataFrame:
    """Each valid order of a bucket once: its record from the file that landed last."""
    names = [name for name, _, _ in order_rules()] + ["currency", "status"]
    records = csv_records(files).select("bucket", "key", "modified_at", "record_no",
                                        *[F.trim(field(name)).alias(name) for name in names])
    valid = validate_records(records).filter(F.col("valid") & F.col("placed_at").isNotNull())
    landed = F.struct("modified_at", "key", "record_no")
    return valid.groupBy("bucket", "order_id").agg(F.max_by(F.struct(*names[1:]), landed).alias("r")).select(
        "bucket", "order_id", "r.*")


def daily_sales(orders: DataFrame) -> DataFrame:
    """Orders, customers and amount per bucket, day, currency and status."""
    def code(name: str) -> Column:
        return F.nullif(F.upper(name), F.lit(""))
    day = F.to_date(F.to_timestamp("placed_at", TIMESTAMP_FORMAT))
    return orders.groupBy("bucket", day.alias("sales_date"), code("currency").alias("currency"),
                          code("status").alias("status")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct(F.col("customer_id").try_cast("decimal(38,0)")).alias("customers"),
        F.sum(F.col("amount").try_cast("decimal(38,2)")).cast("decimal(38,2)").alias("amount"))
