"""Landed tables that SQL reads by their catalog names, ``database.table``.

Records of all files are kept as landed: their cells by column name, and the
values of their directories. Each table is a view that types the cells by the
table's catalog entry. So a column that a file lacks is null, and when an entry
widens or gains a column, records landed earlier follow without being rewritten.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quay.functions import keys as K
from quay.operators.lake_replica import COPIED, copy_files
from quay.operators.registry import TABLE

RECORD_PARTITIONS = "run int, database string, table_name string"
RECORD_SCHEMA = ("bucket string, source_key string, record_no int, input_format string, cells string, "
                 f"directories map<string,string>, {RECORD_PARTITIONS}")
#: Types that cells are read as; columns of other types stay text.
TYPED = ["bigint", "double", "boolean", "timestamp", "int", "date"]


def quoted_name(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def quoted_text(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def landed_records(files: DataFrame, feeding: DataFrame) -> DataFrame:
    """Every record of the files that feed a table, with the values of its file's directories by key."""
    records, _ = copy_files(files, feeding)
    dirs = K.partition_dirs("source_key")
    pairs = F.arrays_zip(K.partition_keys_of(dirs).alias("k"), K.partition_values_of(dirs).alias("v"))
    first = F.filter(pairs, lambda p, i: F.array_position(pairs["k"], p["k"]) == i + 1)
    return records.select(*COPIED, F.map_from_entries(first).alias("directories"))


def view_text(records: str, database: str, table: str, columns: list[str], types: list[str], partition_keys: list[str]) -> str:
    """The query behind one table: its columns in order and typed, then its partition keys as text."""
    typed = []
    for name, kind in zip(columns, types):
        cell = f"c.{quoted_name(name)}"
        typed.append(f"{f'try_cast(trim({cell}) AS {kind})' if kind in TYPED else cell} AS {quoted_name(name)}")
    keys = [key for key in partition_keys if key.lower() not in columns]
    typed += [f"directories[{quoted_text(key)}] AS {quoted_name(key)}" for key in keys]
    cells = ", ".join(f"{quoted_name(name)} STRING" for name in columns) or "`_` STRING"
    return (f"SELECT {', '.join(typed) or '1 AS `_`'} FROM (SELECT from_json(cells, {quoted_text(cells)}) AS c, directories FROM {records} "
            f"WHERE database = {quoted_text(database)} AND table_name = {quoted_text(table)})")


def name_tables(spark: SparkSession, records: str, entries: DataFrame, home: str) -> None:
    """Create or alter the catalog table of every entry.

    ``records`` is the folder of all records, which becomes a table itself;
    ``home`` is the folder of databases that do not exist yet.
    """
    rows = entries.select(*TABLE, "columns", "types", "partition_keys").collect()  # catalog entries only, a row per table
    stored = f"landed.records_{hashlib.sha256(records.encode()).hexdigest()[:16]}"
    for database in {"landed", *(r["database"] for r in rows)}:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted_name(database)} LOCATION {quoted_text(f'{home}/{database}')}")
    partitions = ", ".join(column.split()[0] for column in RECORD_PARTITIONS.split(", "))
    spark.sql(f"CREATE TABLE IF NOT EXISTS {stored} ({RECORD_SCHEMA}) USING parquet PARTITIONED BY ({partitions}) LOCATION {quoted_text(records)}")
    spark.catalog.recoverPartitions(stored)
    spark.catalog.refreshTable(stored)
    for r in rows:
        named = [(c, t) for c, t in zip(r["columns"], r["types"]) if c]
        text = view_text(stored, r["database"], r["table_name"], [c for c, _ in named], [t for _, t in named], r["partition_keys"] or [])
        spark.sql(f"CREATE OR REPLACE VIEW {quoted_name(r['database'])}.{quoted_name(r['table_name'])} AS {text}")


def forget_tables(spark: SparkSession, tables: DataFrame) -> None:
    """Drop the names of tables that left the catalog; their records and files stay."""
    for r in tables.select(*TABLE).distinct().collect():  # catalog entries only, a row per table
        if spark.catalog.databaseExists(quoted_name(r["database"])):
            spark.sql(f"DROP VIEW IF EXISTS {quoted_name(r['database'])}.{quoted_name(r['table_name'])}")
