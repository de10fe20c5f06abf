"""Publish results to the curation or distribution layer as partitioned, catalogued tables.

Writes use dynamic partition overwrite: a run replaces only the partitions
present in its result, so re-running a day's summary changes nothing else.
The table is registered in the session catalog over its location and its
partitions are recovered from the folders, so readers prune by partition.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession


def publish_table(df: DataFrame, path: str, table: str, partition_by: list[str]) -> DataFrame:
    """Write ``df`` under ``path`` partitioned by ``partition_by``; register it as ``table``; read it back.

    Rows are clustered by the partition columns first, so a small partition
    folder gets one file instead of one per task. Adaptive execution splits a
    large partition over several tasks and files.
    """
    spark = df.sparkSession
    (df.hint("rebalance", *partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
    keys = ", ".join(f"`{c}`" for c in partition_by)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet "
              f"PARTITIONED BY ({keys}) LOCATION '{path}'")
    spark.catalog.recoverPartitions(table)
    spark.catalog.refreshTable(table)
    return spark.table(table).select(*df.columns)


def table_name_for(spark: SparkSession, layer: str, name: str, path: str) -> str:
    """A catalog name for a published table, unique to its location."""
    suffix = hashlib.sha1(path.encode()).hexdigest()[:10]
    return f"{layer}_{name}_{suffix}"
