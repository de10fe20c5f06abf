"""Landed tables, partitions, daily sales, item lines, overwrites and subscriber messages over small made-up rows."""

from __future__ import annotations

import datetime as dt
import json
import os
from quay.operators.registry import unseen_partitions
from quay.operators.sales import daily_sales, latest_orders
from quay.plans.access import apply_access_control_files
from quay.plans.catalog import add_table_partitions, curate_daily_sales, register_landed_tables
from quay.sources.xmldoc import document_items

BODY = "bucket string, key string, modified_at timestamp, content binary"
TABLES = ("database string, table_name string, location string, input_format string, partition_keys string, "
          "columns string, registered_at timestamp")


def day(n: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2024, 1, n, hour, tzinfo=dt.timezone.utc)


def test_partitions_inherit_and_are_added_once(spark, small, tmp_path):
    first = add_table_partitions(spark, small, str(tmp_path))
    added, reported = first.filter("registered").count(), first.filter("NOT registered").count()
    assert added > 0
    second = add_table_partitions(spark, small, str(tmp_path))
    assert second.filter("registered").isEmpty() and second.count() == reported

    objects = spark.createDataFrame([("b", "s/t/y=1/z=/f.csv", day(2)), ("b", "s/t/y=1/z=/g.csv", day(1)),
                                     ("b", "s/t/y=2/f.csv", day(1)), ("b", "s/t/f.csv", day(1))],
                                    "bucket string, key string, modified_at timestamp")
    table = spark.createDataFrame([("db", "t", "s3://b/s/t/", "csv", '["y","z"]', "[]", day(1))], TABLES)
    none = spark.createDataFrame([], "database string, table_name string, partition_values string")
    rows = {tuple(r["partition_values"]): r for r in unseen_partitions(objects, table, none).collect()}
    assert rows[("1", None)]["location"] == "s3://b/s/t/y=1/z=" and rows[("1", None)]["registered"]
    assert not rows[("2",)]["registered"] and len(rows) == 2
    known = spark.createDataFrame([("db", "t", '["1",null]')], none.schema)
    assert unseen_partitions(objects, table, known).count() == 1


def test_registering_twice_changes_nothing(spark, tiny, tmp_path):
    first = register_landed_tables(spark, tiny, str(tmp_path)).drop("created")
    second = register_landed_tables(spark, tiny, str(tmp_path))
    assert second.filter("created").isEmpty() and second.drop("created").exceptAll(first).isEmpty()


def test_each_order_counts_once(spark, small, tmp_path):
    old = b"order_id,customer_id,amount,currency,placed_at,status\n1,7,5.00,eur,2024-01-05 10:00:00,open\n"
    new = (b"order_id,customer_id,amount,currency,placed_at,status\n 1 ,07,6.10,EUR,2024-01-05 10:00:00,open\n"
           b"2,7,1,eur,2024-01-05 23:00:00,Open\n3,x,1,eur,2024-01-05 23:00:00,open\n4,8,2, ,2024-01-06 00:00:00,\n"
           b"5,8,2,eur,,open\n")
    files = spark.createDataFrame([("b", "erp/sales-orders/a.csv", day(1), bytearray(old)),
                                   ("b", "erp/sales-orders/b.csv", day(2), bytearray(new))], BODY)
    rows = sorted(daily_sales(latest_orders(files)).collect(), key=lambda r: r["sales_date"])
    assert [(r["currency"], r["status"], r["orders"], r["customers"], str(r["amount"])) for r in rows] == [
        ("EUR", "OPEN", 2, 1, "7.10"), (None, None, 1, 1, "2.00")]
    once = curate_daily_sales(spark, small, str(tmp_path)).collect()
    assert sorted(curate_daily_sales(spark, small, str(tmp_path)).collect(), key=str) == sorted(once, key=str) != []


def test_item_lines_of_documents(spark):
    good = b"""<order id="007"><item sku="A" qty="2"> a <b>x</b>&amp; c </item><Item/><item qty="2.5"/>
               <box><item sku="deep"/></box><total currency="EUR">5.125</total><total>1</total></order>"""
    files = spark.createDataFrame([("b", "good.xml", day(1), bytearray(good)), ("b", "bad.xml", day(1), bytearray(b"<a><item>")),
                                   ("b", "null.xml", day(1), None)], BODY)
    rows = document_items(files).collect()
    items = [r for r in rows if r["error"] is None]
    assert [(r["item_no"], r["document_id"], r["sku"], r["quantity"], r["description"], r["currency"], r["total"])
            for r in items] == [(1, "007", "A", 2, "a & c", "EUR", None), (2, "007", None, None, None, "EUR", None)]
    assert {r["key"] for r in rows if r["error"]} == {"bad.xml", "null.xml"}
