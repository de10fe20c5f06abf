"""Control file versions, partition layouts, governed SQL and grants in the ingestion stream, against plain Python or DuckDB."""

from __future__ import annotations

from collections import defaultdict

import duckdb

from quay.operators.grants import CellPolicy, principal_grants
from quay.plans.access import GOVERNED_SQL, apply_access_control_files, control_file_versions, grants_of, run_governed_sql
from quay.plans.reports import dataset_partition_layout
from quay.plans.routing import classify_landed_objects
from quay.sources.landing import read_table


def test_control_file_versions(spark, small):
    files = defaultdict(set)
    for r in read_table(spark, small, "control_files").collect():
        if "/." in "/" + r.key and any(name in r.key.rsplit("/", 1)[-1] for name in ("access-config.txt", "cleanup.txt")):
            files[r.bucket, r.key].add((r.modified_at, r.body or ""))
    want = []
    for (bucket, key), versions in files.items():
        before = None
        for n, (at, body) in enumerate(sorted(versions), start=1):
            lines = [t for line in body.split("\n") if (t := line.lstrip("﻿").strip())]
            old = before or []
            added, removed = sorted(set(lines) - set(old)), sorted(set(old) - set(lines))
            want.append((bucket, key, n, at, len(lines), added, removed, before is not None and not added and not removed and lines != old))
            before = lines
    assert sorted(map(tuple, control_file_versions(spark, small).collect())) == sorted(want)


def test_partition_layouts_add_up(spark, small):
    files = defaultdict(int)
    for r in classify_landed_objects(spark, small).filter("action in ('catalog', 'convert')").collect():
        files[r.bucket, r.source, r.domain, tuple(r.partition_keys)] += 1
    layouts = defaultdict(int)
    for key in files:
        layouts[key[:3]] += 1
    got = {(r.bucket, r.source, r.domain, tuple(r.partition_keys)): (r.files, r.layouts) for r in dataset_partition_layout(spark, small).collect()}
    assert got == {key: (n, layouts[key[:3]]) for key, n in files.items()}


def test_governed_sql_sees_only_granted_cells(spark, small):
    grants, con = grants_of(spark, small), duckdb.connect()
    for name in ("orders", "events"):
        df = read_table(spark, small, name)
        con.register(name, CellPolicy(df, principal_grants(grants, name, "analyst")).masked(df, name).toPandas())
    got = run_governed_sql(spark, small).collect()
    assert sorted(map(tuple, got), key=str) == sorted(con.execute(GOVERNED_SQL).fetchall(), key=str) and got
    assert run_governed_sql(spark, small, principal="nobody").count() == 0
