"""Copies of landed tables as records: every CSV record or JSON line once, typed by its table's catalog entry.

Copied rows keep their cells as landed. Types, split fields and partition keys
are applied when the copy is read into its tables, so records copied earlier
follow when a table's entry widens or a field turns out to hold several kinds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quay.functions import keys as K
from quay.operators.registry import TABLE
from quay.sources.delimited import csv_records
from quay.sources.jsonlines import as_object, json_lines

COPIED = [*TABLE, "bucket", "source_key", "record_no", "input_format", "cells"]
RAW_CELLS = "map<string,string>"


def _as_map(entries: Column) -> Column:
    """Entries (name, value) as a map, the first of equal names counting."""
    first = F.filter(entries, lambda e, i: F.array_position(entries["name"], e["name"]) == i + 1)
    return F.map_from_entries(first)


def _variants(cells: Column) -> Column:
    return F.map_entries(F.try_variant_get(F.try_parse_json(cells), F.lit("$"), "map<string,variant>"))


def copy_files(files: DataFrame, feeding: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(records, quarantined lines) of files; ``feeding`` names each file's table and format.

    ``cells`` is a JSON object of the record's non-null values, names lower-cased.
    """
    files = files.dropDuplicates(["bucket", "key"]).join(feeding, ["bucket", "key"])
    tables = feeding.withColumnRenamed("key", "source_key")

    values = F.zip_with("header", "fields",
                        lambda name, value: F.struct(F.lower(name).alias("name"), value.alias("value")))
    csv = csv_records(files.filter("input_format = 'csv'")).select(
        "bucket", F.col("key").alias("source_key"), "record_no",
        F.to_json(_as_map(F.filter(values, lambda v: v["name"].isNotNull() & v["value"].isNotNull()))).alias("cells"))

    lines = json_lines(files.filter("input_format = 'json'")).withColumnRenamed("key", "source_key")
    is_record = as_object(F.col("line")).isNotNull()
    fields = F.transform(_variants(F.col("line")), lambda e: F.struct(F.lower(e["key"]).alias("name"), e["value"].alias("value")))
    present = F.filter(fields, lambda e: e["value"].isNotNull() & ~F.is_variant_null(e["value"]))
    json = lines.filter(is_record).select("bucket", "source_key", F.col("line_no").alias("record_no"),
                                          F.to_json(_as_map(present)).alias("cells"))
    quarantined = lines.filter(~is_record & (F.trim("line") != "")).select("bucket", "source_key", "line_no", "line")
    return csv.unionByName(json).join(tables, ["bucket", "source_key"]).select(*COPIED), quarantined


def _kind(value: Column) -> Column:
    kind = F.schema_of_variant(value)
    return (F.when(kind == "BOOLEAN", "boolean").when(kind == "STRING", "string")
            .when(kind.startswith("ARRAY") | kind.startswith("OBJECT"), "json").otherwise("number"))


def cell_values(copied: DataFrame) -> DataFrame:
    """Every cell of copied records as a row: its table, column name, text, and whether it is a JSON object or list."""
    cells = copied.select(*TABLE, F.explode(_variants(F.col("cells"))).alias("e"))
    return cells.select(*TABLE, F.col("e.key").alias("column_name"), F.try_variant_get("e.value", F.lit("$"), "string").alias("value"),
                        (_kind(F.col("e.value")) == "json").alias("nested"))


def split_fields(copied: DataFrame) -> DataFrame:
    """Per table: fields that hold several kinds of JSON value, with the type of their numbers."""
    cells = copied.filter("input_format = 'json'").select(
        *TABLE, F.from_json("cells", RAW_CELLS).alias("raw"), F.explode(_variants(F.col("cells"))).alias("e"))
    kind = _kind(F.col("e.value"))
    whole = F.when(kind == "number", F.element_at("raw", F.col("e.key")).rlike(r"^-?\d+$"))
    fields = cells.select(*TABLE, F.col("e.key").alias("name"), kind.alias("kind"), whole.alias("whole")).groupBy(*TABLE, "name").agg(
        (F.min("kind") < F.max("kind")).alias("several"), F.when(F.bool_and("whole"), "bigint").otherwise("double").alias("number"))
    return fields.filter("several").groupBy(*TABLE).agg(
        F.map_from_entries(F.collect_list(F.struct("name", "number"))).alias("split"))


def table_records(copied: DataFrame, entries: DataFrame) -> DataFrame:
    """Copied records as JSON objects of their table's columns; ``entries`` are the tables' catalog entries."""
    types = entries.select(*TABLE, F.map_from_arrays("columns", "types").alias("types"))
    rows = copied.join(types, TABLE).join(split_fields(copied), TABLE, "left")

    def cell(e: Column) -> Column:
        value, data_type = e["value"], F.element_at("types", e["key"])
        text = F.try_variant_get(value, F.lit("$"), "string")
        number = F.coalesce(F.trim(text).try_cast("bigint").cast("variant"), F.trim(text).try_cast("decimal(38,0)").cast("variant"))
        from_text = (F.when(data_type == "bigint", number)
                     .when(data_type == "double", F.trim(text).try_cast("double").cast("variant"))
                     .when(data_type == "timestamp", F.trim(text).cast("variant")).otherwise(text.cast("variant")))
        number_type = F.element_at("split", e["key"])
        kind = _kind(value)
        suffix = F.when(number_type.isNotNull(), F.concat(F.lit("_"), F.when(kind == "number", number_type).otherwise(kind)))
        as_text = (data_type == "string") & number_type.isNull() & kind.isin("number", "boolean")
        from_json = F.when(as_text, text.cast("variant")).otherwise(value)
        return F.struct(F.concat(e["key"], F.coalesce(suffix, F.lit(""))).alias("name"),
                        F.when(F.col("input_format") == "csv", from_text).otherwise(from_json).alias("value"))
    dirs = K.partition_dirs("source_key")
    partitions = F.zip_with(K.partition_keys_of(dirs), K.partition_values_of(dirs),
                            lambda k, v: F.struct(k.alias("name"), v.cast("variant").alias("value")))
    cells = F.concat(F.transform(_variants(F.col("cells")), cell), F.filter(partitions, lambda p: p["value"].isNotNull()))
    return rows.withColumn("_all", cells).select(*TABLE, "bucket", "source_key", "record_no",
                                                 F.to_json(_as_map(F.col("_all"))).alias("record"))
