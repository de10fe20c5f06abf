"""Listing a lake folder, governed SQL over masked views, and generic schema validation."""

from __future__ import annotations

import os
import tempfile

from quay.operators import grants as G
from quay.operators.quality import validate_schema


def test_governed_sql_sees_only_granted_cells(spark, tiny):
    # Grants made up for the test: analyst may read two order columns and the rows with status F.
    grants = spark.createDataFrame([
        ("db", "orders", "analyst", "SELECT", "column", "o_orderkey"),
        ("db", "orders", "analyst", "SELECT", "column", "o_orderstatus"),
        ("db", "orders", "analyst", "SELECT", "row", "o_orderstatus = 'F'"),
    ], "database string, table_name string, principal string, permission string, scope string, item string")
    path = os.path.join(tiny, "orders.parquet")
    tables = {"orders": lambda s: s.read.parquet(path)}
    rows = G.governed_sql(spark, grants, tables, "analyst",
                          "SELECT count(*) AS n, count(o_totalprice) AS priced, "
                          "count(*) FILTER (WHERE o_orderstatus = 'F') AS f FROM orders").first()
    total = spark.read.parquet(path).count()
    f_rows = spark.read.parquet(path).filter("o_orderstatus = 'F'").count()
    assert rows["n"] == total and rows["f"] == f_rows
    assert rows["priced"] == f_rows
    empty = G.governed_sql(spark, grants, tables, "someone_else", "SELECT count(*) AS n FROM orders").first()
    assert empty["n"] == 0


def test_validate_schema(spark):
    df = spark.createDataFrame([("1", " 2.5 "), (None, "x"), ("7", None)], "id string, amount string")
    valid, rejected = validate_schema(df, [
        {"name": "id", "type": "bigint", "required": True},
        {"name": "amount", "type": "double", "required": False, "pattern": r"^-?\d+(\.\d+)?$"}])
    assert sorted(r["id"] for r in valid.collect()) == [1, 7]
    assert [r["reasons"] for r in rejected.collect()] == [["amount:invalid", "id:missing"]]
