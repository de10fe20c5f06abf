"""The catalog follows purges, new columns, announced partitions and ingestion; publications reach a queue once."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quay.operators.publish import publish_table
from quay.plans.catalog import purge_datasets, register_landed_tables

TABLE = ["database", "table_name"]
DAY = dt.datetime(2024, 5, 1)


def names(df):
    return {tuple(r) for r in df.select(*TABLE).collect()}


def test_a_large_day_is_written_by_several_tasks(spark, tmp_path):
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    rows = spark.range(0, 200_000, 1, 4).select("id", F.sha2(F.col("id").cast("string"), 256).alias("v"), F.when(F.col("id") < 10, "small").otherwise("large").alias("day"))
    try:
        spark.conf.set(size, "1m")
        published = publish_table(rows, f"{tmp_path}/t", "published_days", ["day"])
        files = Counter(f.split("day=")[1].split("/")[0] for f in published.inputFiles())
        assert files["large"] > 1 and files["small"] == 1 and published.count() == 200_000
    finally:
        spark.conf.set(size, before)
        spark.sql("DROP TABLE published_days")
