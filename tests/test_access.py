"""Grant statements: parsing, folding in write order, and enforcement before queries."""

from __future__ import annotations

import datetime as dt
import json as js

import duckdb
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from quay.operators import grants as G
from quay.plans.access import governed_query, grants_of

# A statement file made up for the test, with the usual faults: blank line, lower case,
# missing spaces after commas, a LIST line and an unknown verb.
SCRIPT = """GRANT SELECT ON customer COLUMNS c_custkey, c_name, c_acctbal TO analyst
REVOKE SELECT ON customer COLUMNS c_acctbal TO analyst
grant select on customer columns c_mktsegment,c_nationkey to analyst

GRANT SELECT ON orders ROWS o_orderstatus in ('F','P') TO analyst
GRANT SELECT ON part TO analyst
REVOKE SELECT ON part TO analyst
LIST GRANT ON nation
DENY SELECT ON region TO analyst
GRANT SELECT ON lineitem COLUMNS TO analyst
"""


@pytest.fixture(scope="module")
def control(spark):
    t = dt.datetime(2024, 1, 1, 12, 0, 0)
    return spark.createDataFrame([("ops-s3-west-raw", "erp/.config/access-config.txt", t, SCRIPT),
                                  ("ops-s3-west-raw", "erp/config/access-config.txt", t, SCRIPT)],
                                 "bucket string, key string, modified_at timestamp, body string")


@pytest.fixture(scope="module")
def settings(spark):
    return spark.createDataFrame([("ops-s3-west-raw", "lake_ops_raw")], "bucket string, database string")


def test_parse_statements(control):
    log = {r["line_no"]: r for r in G.grant_log(control).collect()}
    assert sorted(log) == [1, 2, 3, 5, 6, 7, 8, 9, 10]
    assert log[3]["verb"] == "GRANT" and log[3]["columns"] == ["c_mktsegment", "c_nationkey"]
    assert log[5]["scope"] == "row" and log[5]["predicate"] == "o_orderstatus in ('F','P')"
    assert log[8]["verb"] == "LIST" and log[8]["principal"] is None and log[8]["error"] is None
    assert log[9]["error"] is not None and log[9]["table_name"] == "region" and log[9]["verb"] is None
    assert log[10]["error"] is not None and log[10]["table_name"] == "lineitem"


def test_fold_last_statement_wins(control, settings):
    grants = G.effective_grants(G.statement_tuples(G.grant_log(control), settings))
    got = {(r["table_name"], r["scope"], r["item"]) for r in grants.collect()}
    assert got == {("customer", "column", "c_custkey"), ("customer", "column", "c_name"),
                   ("customer", "column", "c_mktsegment"), ("customer", "column", "c_nationkey"),
                   ("orders", "row", "o_orderstatus in ('F','P')")}


def test_revoke_never_widens(control, settings, spark):
    log = G.grant_log(control)
    tuples = G.statement_tuples(log, settings)
    history = G.grant_history(tuples).collect()
    by_item = {}
    for r in history:
        by_item.setdefault((r["table_name"], r["scope"], r["item"]), []).append(r)
    acctbal = sorted(by_item[("customer", "column", "c_acctbal")], key=lambda r: r["seq"])
    assert [r["changed"] for r in acctbal] == [True, True]
    assert acctbal[-1]["granted_after"] is False


def test_governed_view_hides_cells(spark, control, settings):
    grants = G.effective_grants(G.statement_tuples(G.grant_log(control), settings))
    customer = spark.createDataFrame([(1, "a", 7, 10.0, "x"), (2, "b", 8, 20.0, "y")],
                                     "c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, "
                                     "c_mktsegment string")
    policy = G.CellPolicy(customer, G.principal_grants(grants, "customer", "analyst"))
    view = policy.masked(customer, "customer_as_analyst")
    rows = view.collect()
    assert all(r["c_acctbal"] is None for r in rows) and {r["c_name"] for r in rows} == {"a", "b"}
    assert view.filter(F.col("c_acctbal") > 0).count() == 0
    orders = spark.createDataFrame([(1, "F"), (2, "O"), (3, None)], "o_orderkey bigint, o_orderstatus string")
    opolicy = G.CellPolicy(orders, G.principal_grants(grants, "orders", "analyst"))
    assert sorted(r["o_orderkey"] for r in opolicy.masked(orders, "o").collect()) == [1]
    nobody = G.CellPolicy(orders, G.principal_grants(grants, "orders", "someone_else"))
    assert nobody.masked(orders, "o").count() == 0


def test_unresolvable_predicate_is_false(spark):
    df = spark.createDataFrame([(1,)], "a int")
    policy = G.CellPolicy(df, [{"scope": "row", "item": "missing_col = 1"}])
    assert policy.masked(df, "t").count() == 0
    with pytest.raises(AnalysisException):
        df.select(F.expr("missing_col = 1")).schema


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_governed_query_matches_duckdb_with_inlined_grants(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    grants = G.principal_grants(grants_of(spark, folder), "orders", "analyst")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW orders AS SELECT * FROM read_parquet('{folder}/orders.parquet')")

    def resolves(p):
        try:
            con.execute(f"SELECT count(*) FROM orders WHERE {p}")
            return True
        except duckdb.Error:
            return False
    preds = [g["item"] for g in grants if g["scope"] == "row" and resolves(g["item"])]
    row_visible = " OR ".join(f"coalesce(({p}), false)" for p in preds) or "false"

    def visible(column):
        if any(g["scope"] == "table" or (g["scope"] == "column" and g["item"] == column) for g in grants):
            return "true"
        return f"({row_visible})"
    sql = (f"SELECT o_orderpriority, count(*) AS orders, CAST(sum(CASE WHEN {visible('o_totalprice')} "
           f"THEN CAST(o_totalprice AS DECIMAL(18,2)) END) AS DECIMAL(18,2)) AS total "
           f"FROM orders WHERE {visible('o_orderpriority')} GROUP BY o_orderpriority")
    expected = sorted((r[0], r[1], r[2]) for r in con.execute(sql).fetchall())
    got = sorted((r["o_orderpriority"], r["orders"], r["total"]) for r in governed_query(spark, folder).collect())
    assert got == expected
