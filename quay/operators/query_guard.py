"""What a user's SQL text would read or run, judged on Spark's analysed plan before anything is computed.

A query may read the temporary views it is given and rows that it makes up
itself. Files named by their path, other tables, statements that are not
queries, scripts and Java methods are refused.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject, is_instance_of
from pyspark.sql import DataFrame, SparkSession

#: Plan leaves that hold no stored data: SELECT without FROM, VALUES, range(), and references to a WITH clause.
OWN_ROWS = {"OneRowRelation", "LocalRelation", "Range", "CTERelationRef", "UnionLoopRef"}
#: Steps and functions that run code outside the query, or that fail on purpose.
FOREIGN_CODE = {"ScriptTransformation", "CallMethodViaReflection", "RaiseError"}
SUBQUERY = "org.apache.spark.sql.catalyst.expressions.PlanExpression"


class RefusedQuery(PermissionError):
    """The text reads or does something that it may not."""


@contextmanager
def null_on_error(spark: SparkSession) -> Iterator[None]:
    """DataFrames built inside give null where a cast, a division or an index fails, whatever the session does otherwise."""
    ansi = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        yield
    finally:
        spark.conf.set("spark.sql.ansi.enabled", ansi)


def _items(seq: JavaObject) -> list[JavaObject]:
    return [seq.apply(i) for i in range(seq.size())]


def _steps(df: DataFrame, views: set[str]) -> Iterator[tuple[str, JavaObject, bool]]:
    """(name, node, is a subquery) of every plan step and expression outside the given views."""
    gateway = df.sparkSession.sparkContext._gateway
    waiting = [(df._jdf.queryExecution().analyzed(), True)]
    while waiting:
        node, is_plan = waiting.pop()
        name = node.nodeName()
        if name == "View" and node.isTempView() and node.desc().identifier().database().isEmpty() and node.desc().identifier().table() in views:
            continue
        is_subquery = not is_plan and is_instance_of(gateway, node, SUBQUERY)
        children = _items(node.children())
        yield "stored data" if is_plan and not children and name not in OWN_ROWS else name, node, is_subquery
        waiting += [(child, is_plan) for child in children]
        if is_plan:
            waiting += [(expression, False) for expression in _items(node.expressions())]
        if is_subquery:
            waiting.append((node.plan(), True))


def checked_query(session: SparkSession, text: str, views: set[str]) -> DataFrame:
    """The result of a query over temporary views of the session; anything else raises ``RefusedQuery``.

    The text is first analysed inside brackets, where only a query can stand,
    since Spark runs other statements as soon as it reads them.
    """
    text = text.strip().rstrip(";")
    inner = session.sql(f"SELECT * FROM (\n{text}\n)")
    for name, node, _ in _steps(inner, views):
        if name == "stored data":
            raise RefusedQuery(f"only these tables can be read: {', '.join(sorted(views))}")
        if name in FOREIGN_CODE:
            raise RefusedQuery(f"not allowed in a query: {node.simpleString(80) if name == 'ScriptTransformation' else name}")
    return session.sql(text)


def is_row_condition(filtered: DataFrame) -> bool:
    """Whether the conditions of a DataFrame look at its rows alone: no subqueries and no foreign code."""
    return not any(is_subquery or name in FOREIGN_CODE for name, _, is_subquery in _steps(filtered, set()))
