"""What governed SQL may read, and which row predicates count."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from quay.operators.grants import CellPolicy, governed_sql
from quay.operators.query_guard import RefusedQuery


@pytest.fixture(scope="module")
def query(spark, tmp_path_factory):
    """Ask for 'ann', who may read columns a and b of table t; tables u and the file's path are not hers."""
    path = str(tmp_path_factory.mktemp("governed") / "t.parquet")
    spark.createDataFrame([(1, "x", 10), (2, "y", 20)], "a int, b string, hidden int").write.parquet(path)
    spark.sql(f"CREATE TABLE IF NOT EXISTS others_table USING parquet LOCATION '{path}'")
    spark.table("others_table").createOrReplaceGlobalTempView("others_view")
    grants = spark.createDataFrame([("d", "t", "ann", "SELECT", "column", c) for c in ("a", "b")],
                                   "database string, table_name string, principal string, permission string, scope string, item string")

    def ask(text, principal="ann"):
        tables = {name: lambda session: session.read.parquet(path) for name in ("t", "u")}
        return [tuple(r) for r in governed_sql(spark, grants, tables, principal, text.replace("$path", path)).collect()]
    yield ask
    spark.sql("DROP TABLE others_table")


@pytest.mark.parametrize("text, rows", [
    ("SELECT * FROM t ORDER BY a DESC", [(2, "y", None), (1, "x", None)]),
    ("SELECT count(*) FROM t WHERE hidden = 10;", [(0,)]),
    ("WITH big AS (SELECT a FROM t WHERE a > 1) SELECT x.a, y.b FROM big x JOIN t y ON x.a = y.a -- a comment", [(2, "y")]),
    ("SELECT a FROM t WHERE a = (SELECT max(a) FROM t) AND EXISTS (SELECT 1 FROM t s WHERE s.a = t.a)", [(2,)]),
    ("SELECT id, v FROM range(2) JOIN VALUES (1, 'one') AS w(k, v) ON id = k", [(1, "one")]),
    ("SELECT count(*) FROM u", [(0,)]),
])
def test_queries_over_granted_tables(query, text, rows):
    assert query(text) == rows


@pytest.mark.parametrize("text", [
    "SELECT * FROM parquet.`$path`",
    "SELECT * FROM others_table",
    "SELECT * FROM global_temp.others_view",
    "SELECT a FROM t WHERE a IN (SELECT hidden FROM parquet.`$path`)",
    "WITH t2 AS (SELECT * FROM others_table) SELECT a FROM t WHERE EXISTS (SELECT 1 FROM t2)",
    "SELECT TRANSFORM (a) USING 'cat' AS (x string) FROM t",
    "SELECT reflect('java.lang.System', 'getProperty', 'user.dir')",
])
def test_other_data_and_foreign_code_are_refused(query, text):
    with pytest.raises(RefusedQuery):
        query(text)
    with pytest.raises(RefusedQuery):
        query(text, principal="nobody")


@pytest.mark.parametrize("text", [
    "DROP TABLE others_table", "CREATE TABLE stolen AS SELECT * FROM others_table", "SET spark.sql.ansi.enabled=false",
    "INSERT INTO others_table SELECT * FROM t", "SHOW TABLES", "SELECT 1; DROP TABLE others_table",
    "CREATE TEMPORARY VIEW w USING parquet OPTIONS (path '$path')",
])
def test_statements_that_are_not_queries_are_refused(spark, query, text):
    with pytest.raises(PySparkException):
        query(text)
    assert spark.table("others_table").count() == 2 and not spark.catalog.tableExists("stolen")


@pytest.mark.parametrize("predicate, rows", [
    ("price > .5", {1, 2}), ("round(price) = 2", {2}), ("cast(price AS int) = 1", {1}), ("name RLIKE '^a+$'", {1}), ("`odd name` = 'q'", {1, 2}),
    ("CASE WHEN id = 1 THEN true END", {1}), ("name IN ('aa', 'zz') OR id IS NULL", {1}), ("date_format(day, 'yyyy') = '2024'", {1, 2}),
    # these fail on some rows, or on all
    ("cast(name AS int) = 7", {3}), ("name = 7", {3}), ("10 / (id - 1) = 10", {2}), ("cast(name AS date) IS NULL", {1, 2, 3}), ("name RLIKE '('", set()),
    # these do not look at the row alone, or not at all
    ("count(*) > 0", set()), ("id = (SELECT 1)", set()), ("id IN (SELECT id FROM range(9))", set()), ("missing = 1", set()), ("id =", set()),
    ("reflect('java.lang.Math', 'abs', 1) = '1'", set()), ("raise_error('x')", set()), ("row_number() OVER (ORDER BY id) = 1", set()), ("id", set()),
])
def test_row_predicates(spark, predicate, rows):
    """Rows whose cells a predicate shows, in a session where failing casts would end a query."""
    df = spark.createDataFrame([(1, "aa", 1.2, "q"), (2, "bb", 2.2, "q"), (3, "7", None, None)], "id int, name string, price double, `odd name` string")
    df = df.withColumn("day", F.when(F.col("id") < 3, F.lit("2024-05-01").cast("date")))
    shown = CellPolicy(df, [{"scope": "row", "item": predicate}]).masked(df, "t")
    assert {r.id for r in shown.collect()} == rows
    assert spark.conf.get("spark.sql.ansi.enabled") == "true"
