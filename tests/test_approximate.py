"""Approximate jobs stay within their stated error bounds, checked by brute force on the sample tables."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from quay.plans import reports
from quay.operators.classify import classify_objects
from quay.sources.landing import read_table


def rank_ok(values: list, q: float, got: float) -> bool:
    """``got`` equals a value whose 1-based rank in ascending order is within 0.01 * n of ceil(q * n)."""
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    return any(abs(i + 1 - target) <= 0.01 * n for i, v in enumerate(values) if v == got)


@pytest.mark.parametrize("job,group,value,source,qs", [
    ("file_size_quantiles", "extension", "size", "objects", {"p50": 0.5, "p90": 0.9, "p99": 0.99}),
    ("handler_duration_quantiles", "stage", "duration_ms", "runs", {"p50": 0.5, "p90": 0.9, "p99": 0.99}),
])
def test_quantile_rank_error(spark, small, job, group, value, source, qs):
    got = getattr(reports, job)(spark, small).collect()
    if source == "objects":
        base = classify_objects(read_table(spark, small, "landed_objects").dropDuplicates(["bucket", "key"]))
        base = base.filter(~F.col("key").endswith("/"))
    else:
        base = read_table(spark, small, "handler_runs").dropDuplicates(["run_id"])
    groups = defaultdict(list)
    for r in base.select(group, value).collect():
        groups[r[group]].append(float(r[value]))
    for r in got:
        for col, q in qs.items():
            assert rank_ok(groups[r[group]], q, r[col]), (r[group], col)
