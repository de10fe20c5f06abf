"""Physical plans: filters reach the scan, scans read only needed columns, small sides broadcast, no Python."""

from __future__ import annotations

import contextlib
import io

from quay.operators.grants import statement_tuples
from quay.plans import access, reports, routing

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")


def plan_text(df, run: bool = False) -> str:
    """The formatted physical plan; after running, the final adaptive plan."""
    if run:
        df.write.format("noop").mode("overwrite").save()
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_classification_is_all_jvm(spark, small):
    text = plan_text(routing.classify_landed_objects(spark, small))
    assert not any(node in text for node in PYTHON_NODES)
    assert "ReadSchema: struct<bucket:string,key:string>" in text


def test_storage_summary_prunes_pushes_and_broadcasts(spark, small):
    text = plan_text(reports.tenant_storage_summary(spark, small), run=True)
    assert "ReadSchema: struct<bucket:string,key:string,size:bigint>" in text
    assert "Not(StringEndsWith(key,/))" in text
    assert "BroadcastHashJoin" in text
    assert not any(node in text for node in PYTHON_NODES)


def test_governed_query_reads_only_needed_columns(spark, small):
    text = plan_text(access.governed_query(spark, small), run=True)
    schema = next(line for line in text.splitlines() if line.startswith("ReadSchema:"))
    assert "o_orderpriority" in schema and "o_totalprice" in schema
    assert "o_custkey" not in schema and "o_orderdate" not in schema
    assert "partial_count" in text
