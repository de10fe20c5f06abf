"""Landed files read as tables by their catalog names, run after run."""

from __future__ import annotations

import datetime as dt
import shutil

import pytest

from quay.plans.catalog import query_landed_tables, register_landed_tables

DAY = dt.datetime(2024, 5, 1)


@pytest.fixture
def lake(spark, small, tmp_path):
    """A folder of tables whose landed files the test gives as (key, text, days)."""
    root = tmp_path / "tables"
    root.mkdir()
    for name in ("catalog_tables", "catalog_partitions", "tenants", "naming_defaults", "tenant_configs"):
        shutil.copy(f"{small}/{name}.parquet", root)

    def land(*files):
        rows = [("ops-s3-west-raw", key, DAY + dt.timedelta(days=n), bytearray(text.encode())) for key, text, n in files]
        spark.createDataFrame(rows, "bucket string, key string, modified_at timestamp, content binary").write.mode("overwrite").parquet(f"{root}/file_bodies.parquet")
        return str(root)
    return land


def test_tables_are_read_by_name_as_their_files_change(spark, lake, tmp_path):
    first = ("web/test-visits/year=2024/a.csv", "id,page\n1,home\n007, \n", 0)
    second = ("web/test-visits/year=2025/b.csv", "page,ID,odd'`name\nshop,2.5,x\n", 1)
    lines = ("web/test_events/c.json", '{"k": 1, "at": {"x": 1}}\n{"k": 2}\n', 0)
    state = f"{tmp_path}/state"
    entry = {r.table_name: r for r in register_landed_tables(spark, lake(first, lines), state).collect()}
    visits = f"{entry['test_visits'].database}.test_visits"
    assert spark.table(visits).dtypes == [("id", "bigint"), ("page", "string"), ("year", "string")]
    assert sorted(map(tuple, spark.table(visits).collect())) == [(1, "home", "2024"), (7, " ", "2024")]
    assert sorted(map(tuple, spark.table(f"{entry['test_events'].database}.test_events").collect()), key=str) == [(1, '{"x":1}'), (2, None)]

    root = lake(first, second, lines)
    for _ in range(2):  # the second time nothing is new
        register_landed_tables(spark, root, state)
        assert spark.table(visits).dtypes == [("id", "double"), ("page", "string"), ("odd'`name", "string"), ("year", "string")]
        assert sorted(map(tuple, spark.table(visits).collect())) == [(1, "home", None, "2024"), (2.5, "shop", "x", "2025"), (7, " ", None, "2024")]
    assert query_landed_tables(spark, root, f"SELECT max(id) AS most FROM {visits} WHERE page = 'shop'", state).first().most == 2.5


def test_default_text_matches_the_landed_records(spark, small, lake):
    got = query_landed_tables(spark, small).collect()
    bodies = {(r.bucket, r.key): r.content for r in spark.read.parquet(f"{small}/file_bodies.parquet").collect()}
    import csv
    import io
    orders = [row for (bucket, key), content in bodies.items() if bucket == "ops-s3-west-raw" and key.startswith(("erp/sales-orders/", "erp/sales_orders/"))
              and key.lower().endswith(".csv") for row in csv.DictReader(io.StringIO(content.decode("utf-8-sig"), newline=""))]
    assert sum(r.orders for r in got) == len(orders)
    assert query_landed_tables(spark, lake(("a/b/c.csv", "x\n1\n", 0))).collect() == []
