"""Properties: folding grants equals a sequential fold; re-cataloguing a caught-up catalog changes nothing."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quay.operators import catalog as C
from quay.operators import grants as G
from quay.operators.classify import classify_objects

# Statements below are generated for the test from a small made-up vocabulary.
PRINCIPALS = ["ann", "bob"]
TABLES = ["orders", "part"]
SCOPES = ["", " COLUMNS a, b", " COLUMNS b", " ROWS a > 1"]

statement = st.tuples(st.sampled_from(["GRANT", "REVOKE", "grant", "LIST"]), st.sampled_from(["SELECT", "ALL"]),
                      st.sampled_from(TABLES), st.sampled_from(SCOPES), st.sampled_from(PRINCIPALS),
                      st.integers(min_value=0, max_value=3))


def render(s) -> str:
    verb, perm, table, scope, who, _ = s
    if verb == "LIST":
        return f"LIST GRANT ON {table} TO {who}"
    return f"{verb} {perm} ON {table}{scope} TO {who}"


def sequential_fold(files) -> set:
    """Apply statements one by one in write order (modified_at, key, line) to a set of grants."""
    state: dict = {}
    ordered = sorted(((t, key, n, s) for key, (t, stmts) in files.items() for n, s in enumerate(stmts, 1)),
                     key=lambda x: (x[0], x[1], x[2]))
    for _, _, _, s in ordered:
        verb, perm, table, scope, who, _ = s
        if verb == "LIST":
            continue
        if scope == "":
            items = [("table", "")]
        elif scope.startswith(" COLUMNS"):
            items = [("column", c.strip()) for c in scope[len(" COLUMNS"):].split(",")]
        else:
            items = [("row", scope[len(" ROWS "):])]
        for sc, item in items:
            state[("db", table, who, perm, sc, item)] = verb.upper() == "GRANT"
    return {k for k, v in state.items() if v}


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(statement, min_size=1, max_size=6), min_size=1, max_size=3))
def test_fold_equals_sequential_application(spark, files_statements):
    files = {}
    for i, stmts in enumerate(files_statements):
        files[f"src{i}/.config/access-config.txt"] = (dt.datetime(2024, 1, 1 + stmts[0][5]), stmts)
    rows = [("b-s3-x-raw", key, t, "\n".join(render(s) for s in stmts)) for key, (t, stmts) in files.items()]
    control = spark.createDataFrame(rows, "bucket string, key string, modified_at timestamp, body string")
    settings_df = spark.createDataFrame([("b-s3-x-raw", "db")], "bucket string, database string")
    got = {tuple(r[c] for c in G.TUPLE) for r in
           G.effective_grants(G.statement_tuples(G.grant_log(control), settings_df)).collect()}
    assert got == sequential_fold(files)


def test_catalog_rerun_changes_nothing(spark, small):
    objects = classify_objects(spark.read.parquet(f"{small}/landed_objects.parquet").dropDuplicates(["bucket", "key"]))
    configs = spark.read.parquet(f"{small}/tenant_configs.parquet")
    from quay.operators.settings import settings_for_listing
    settings_df = settings_for_listing(spark.read.parquet(f"{small}/landed_objects.parquet"),
                                       spark.read.parquet(f"{small}/tenants.parquet"),
                                       spark.read.parquet(f"{small}/naming_defaults.parquet"), configs)
    tables = spark.read.parquet(f"{small}/catalog_tables.parquet")
    partitions = spark.read.parquet(f"{small}/catalog_partitions.parquet")
    changes = C.catalog_changes(objects, settings_df, tables, partitions).persist()
    assert changes.filter(F.col("status") == "added").count() > 0
    new_tables, new_partitions = C.next_catalog(changes, objects, settings_df, tables, partitions,
                                                F.current_timestamp())
    again = C.catalog_changes(objects, settings_df, new_tables.persist(), new_partitions.persist())
    statuses = {r["status"] for r in again.select("status").distinct().collect()}
    assert statuses == {"kept"}
