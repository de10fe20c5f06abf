"""Row-set comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["landed_objects", "notices", "handler_runs", "file_bodies", "control_files", "tenants",
          "naming_defaults", "tenant_configs", "catalog_tables", "catalog_partitions", "customer", "orders",
          "lineitem", "part", "supplier", "nation", "region", "events"]


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def normalize(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, float):
        return ("num", None if math.isnan(v) else round(v, 6))
    if isinstance(v, int) and not isinstance(v, bool):
        return ("num", round(float(v), 6))
    if isinstance(v, (list, tuple)):
        return ("list", tuple(normalize(x) for x in v))
    if hasattr(v, "asDict"):
        return ("row", tuple(normalize(x) for x in v))
    if hasattr(v, "__float__") and not isinstance(v, (bool, str)):
        return ("num", round(float(v), 6))
    return ("val", v)


def row_set(rows, columns) -> list:
    return sorted((tuple(normalize(r[c]) for c in range(len(columns))) for r in rows), key=repr)


def assert_same_rows(spark_df, sql: str, folder: str) -> None:
    cols, expected = duckdb_rows(sql, folder)
    got = spark_df.select(*cols).collect()
    a, b = row_set(got, cols), row_set(expected, cols)
    sa, sb = set(a), set(b)
    missing = [r for r in b if r not in sa][:5]
    extra = [r for r in a if r not in sb][:5]
    assert len(a) == len(b) and not missing and not extra, (
        f"spark {len(a)} rows, duckdb {len(b)} rows; missing {missing}; extra {extra}")
