"""Key classification, notification decoding and bucket settings on small hand-made rows."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from quay.functions import keys as K
from quay.operators.classify import classify_objects
from quay.operators.settings import resolve_bucket_settings


def classify(spark, keys):
    df = spark.createDataFrame([("b-s3-x-raw", k) for k in keys], "bucket string, key string")
    out = classify_objects(df).withColumns({
        "output_csv": K.replace_extension("key", "csv"), "archive": K.archive_key_of("key")})
    return {r["key"]: r for r in out.collect()}


def test_routing_rules(spark):
    rows = classify(spark, [
        "erp/sales-orders/year=2024/month=01/a.csv", "erp/orders/a.parquet", "erp/orders/README",
        "erp/orders/2024/a.csv", "erp/orders/k=/t=b=c/a.csv", "erp/orders/price=1.5/a.csv",
        "erp/orders/cleanup.txt", "erp/orders/year=2024/a.XLSX", "sales-eu/sales/a.v1.xml", "erp/notes/a.md",
        "erp/.config/access-config.txt", "erp/.config/cleanup.txt", "erp/.config/other.json",
        "erp/orders-gen-raw/a.xml", "erp/orders/year=2024/", "erp/a.csv", "a.csv"])
    action = {k: r["action"] for k, r in rows.items()}
    assert action["erp/sales-orders/year=2024/month=01/a.csv"] == "catalog"
    assert rows["erp/sales-orders/year=2024/month=01/a.csv"]["table_name"] == "sales_orders"
    assert rows["erp/sales-orders/year=2024/month=01/a.csv"]["partition_values"] == ["2024", "01"]
    assert rows["erp/orders/README"]["extension"] == "readme"
    assert rows["erp/orders/2024/a.csv"]["partition_keys"] == ["partition_0"]
    assert rows["erp/orders/k=/t=b=c/a.csv"]["partition_values"] == [None, "b=c"]
    assert rows["erp/orders/price=1.5/a.csv"]["action"] == "catalog"
    assert action["erp/orders/cleanup.txt"] == "catalog"
    assert rows["erp/orders/year=2024/a.XLSX"]["converter"] == "excel"
    assert rows["erp/orders/year=2024/a.XLSX"]["output_csv"] == "erp/orders/year=2024/a.csv"
    assert rows["erp/orders/year=2024/a.XLSX"]["archive"] == "erp/orders-gen-raw/year=2024/a.XLSX"
    assert rows["sales-eu/sales/a.v1.xml"]["archive"] == "sales-eu/sales-gen-raw/a.v1.xml"
    assert rows["erp/notes/a.md"]["converter"] == "markdown"
    assert action["erp/.config/access-config.txt"] == "access"
    assert action["erp/.config/cleanup.txt"] == "purge"
    assert action["erp/.config/other.json"] == "ignore"
    assert action["erp/orders-gen-raw/a.xml"] == "ignore"
    assert action["erp/orders/year=2024/"] == "ignore"
    assert action["erp/a.csv"] == "ignore"
    assert action["a.csv"] == "ignore"
    assert rows["a.csv"]["domain"] is None


def message(*records):
    return json.dumps({"Records": [
        {"awsRegion": "eu-west-1", "eventTime": "2024-03-01T10:00:00.500Z", "eventName": "ObjectCreated:Put",
         "s3": {"bucket": {"name": b}, "object": ({"key": k, "size": 5, "eTag": "e"} if k is not None
                                                   else {"size": 5})}}
        for b, k in records]})


def test_bucket_settings(spark):
    # Tenant names, account ids and settings are made up for the test.
    tenants = spark.createDataFrame([(2, "fin-eu", "a", "001"), (3, "fin-eu", "b", "002"), (4, "ops", "c", "003")],
                                    "line_no bigint, acronym string, description string, account_id string")
    defaults = spark.createDataFrame([(1, "gluedb", "old", "x"), (2, "gluedb", "lake", "y")],
                                     "line_no bigint, code string, acronym string, description string")
    configs = spark.createDataFrame([
        ("ops-s3-west-raw", '{"glue_database": "mart", "replicate": true, '
                            '"repl_db_info": {"db_name": "d", "db_schema": "s"}}'),
        ("new-s3-west-raw", '{"replicate": "yes"}'),
        ("fin-eu-s3-west-raw", '{"replicate": true, "repl_db_info": {"db_name": "d"'),
    ], "bucket string, body string").withColumn("modified_at", F.current_timestamp())
    buckets = spark.createDataFrame([("fin-eu-s3-west-raw",), ("ops-s3-west-raw",), ("new-s3-west-raw",),
                                     ("plainbucket",)], "bucket string")
    rows = {r["bucket"]: r for r in resolve_bucket_settings(buckets, tenants, defaults, configs).collect()}
    assert (rows["fin-eu-s3-west-raw"]["account_id"], rows["fin-eu-s3-west-raw"]["database"]) == (
        "002", "lake_fineu_raw")
    assert rows["fin-eu-s3-west-raw"]["replicate"] is False
    assert rows["ops-s3-west-raw"]["database"] == "mart_ops_raw"
    assert (rows["ops-s3-west-raw"]["target_db"], rows["ops-s3-west-raw"]["target_schema"]) == ("d", "s")
    assert rows["new-s3-west-raw"]["account_id"] == "" and rows["new-s3-west-raw"]["replicate"] is False
    assert rows["plainbucket"]["tenant"] is None and rows["plainbucket"]["database"] is None
    assert rows["plainbucket"]["error"] is not None


def test_partition_period_end(spark):
    from quay.operators.listing import partition_period_end
    keys = {
        "s/d/year=2024/month=03/a.csv": "2024-04-01 00:00:00",
        "s/d/year=2024/a.csv": "2025-01-01 00:00:00",
        "s/d/year=2024/month=12/day=31/a.csv": "2025-01-01 00:00:00",
        "s/d/year=2024/month=02/day=30/a.csv": None,
        "s/d/year=24/a.csv": None,
        "s/d/dt=2024-03-07/a.csv": "2024-03-08 00:00:00",
        "s/d/dt=2024-3-7/a.csv": None,
        "s/d/2024/03/07/a.csv": "2024-03-08 00:00:00",
        "s/d/2024/3/07/a.csv": None,
        "s/d/2024/02/a.csv": "2024-03-01 00:00:00",
        "s/d/region=eu/year=2024/month=03/day=07/a.csv": "2024-03-08 00:00:00",
        "s/d/k=/t=b=c/a.csv": None,
        "s/d/price=1.5/a.csv": None,
    }
    df = classify_objects(spark.createDataFrame([("b", k) for k in keys], "bucket string, key string"))
    got = {r["key"]: r["end"] for r in df.select(
        "key", F.date_format(partition_period_end(F.col("partition_keys"), F.col("partition_values")),
                             "yyyy-MM-dd HH:mm:ss").alias("end")).collect()}
    assert got == keys
