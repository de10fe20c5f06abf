"""Register landed datasets as catalog tables, and new partitions of catalogued tables.

A table's columns come from its files: CSV headers and values, or the top-level
fields of JSON lines. Names, order and types are found by aggregation over
(file, column) and (record, column) rows, so no file is read on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quay.functions import keys as K
from quay.operators.classify import classify_objects

TABLE = ["database", "table_name"]
FILE = ["bucket", "key", "modified_at"]
FILE_ORDER = ["modified_at", "bucket", "key"]
REGISTERED_FORMATS = ["csv", "json"]
COLUMN_LIST = "array<struct<name:string,type:string>>"


def dataset_location() -> Column:
    """Where an object's dataset lies: ``s3://bucket/source/domain/``."""
    return F.concat(F.lit("s3://"), "bucket", F.lit("/"), "source", F.lit("/"), "domain", F.lit("/"))


def table_files(file_bodies: DataFrame, settings: DataFrame, catalog_tables: DataFrame) -> DataFrame:
    """Landed CSV and JSON-lines files with the table they feed, and that table's settings.

    A new table takes location and format from its first file; a registered one
    keeps its own. Files of another format than the first one's are left out.
    """
    db = settings.filter(F.col("database").isNotNull()).select("bucket", "database")
    files = classify_objects(file_bodies).filter(
        (F.col("action") == "catalog") & F.col("extension").isin(*REGISTERED_FORMATS) & (F.length("content") > 0))
    files = files.join(db, "bucket")
    first = files.groupBy(*TABLE).agg(
        F.min_by(F.struct("extension", dataset_location().alias("location")), F.struct(*FILE_ORDER)).alias("first"))
    known = catalog_tables.dropDuplicates(TABLE).select(
        *TABLE, F.struct("location", "input_format", "partition_keys", "columns").alias("registered"))
    tables = first.join(known, TABLE, "left")
    return files.join(tables, TABLE).filter(F.col("extension") == F.col("first.extension"))


def with_registered(tables: DataFrame, catalog_tables: DataFrame, run_time: Column) -> DataFrame:
    """The catalog's table list after registering ``tables``: theirs replace equal names, all others stay."""
    pairs = F.transform(F.arrays_zip("columns", "types"),
                        lambda c: F.struct(c["columns"].alias("name"), c["types"].alias("type")))
    before = catalog_tables.dropDuplicates(TABLE)
    entries = tables.join(before.select(*TABLE, "registered_at"), TABLE, "left").select(
        *TABLE, "location", "input_format", F.to_json("partition_keys").alias("partition_keys"),
        F.to_json(pairs, {"ignoreNullFields": "false"}).alias("columns"),
        F.coalesce("registered_at", run_time).alias("registered_at"))
    return before.select(entries.columns).join(entries, TABLE, "left_anti").unionByName(entries)


def unseen_partitions(landed_objects: DataFrame, catalog_tables: DataFrame, catalog_partitions: DataFrame) -> DataFrame:
    """Partitions of catalogued tables that objects have landed in but the catalog lacks.

    A partition inherits its table's format and columns. One with another
    number of values than the table has partition keys is reported with
    ``registered`` false. Values compare as ordered lists, nulls equal.
    """
    objects = classify_objects(landed_objects).filter((F.col("action") == "catalog") & (F.size("partition_values") > 0))
    first = objects.groupBy(dataset_location().alias("location"), "partition_values").agg(
        F.min(F.struct(*FILE_ORDER)).alias("first"))
    tables = catalog_tables.dropDuplicates(TABLE)
    known = catalog_partitions.select(*TABLE, F.to_json(F.from_json("partition_values", "array<string>")).alias("_pv"))
    new = (first.join(tables, "location").withColumn("_pv", F.to_json("partition_values"))
           .join(known, [*TABLE, "_pv"], "left_anti"))
    n_keys = F.size(F.from_json("partition_keys", "array<string>"))
    return new.select(
        *TABLE, "partition_values",
        F.concat("location", F.array_join(K.partition_dirs("first.key"), "/")).alias("location"),
        "input_format", "columns",
        F.coalesce(F.size("partition_values") == n_keys, F.lit(False)).alias("registered"))
