"""Lineage components against union-find, a restarted stream against the batch result, model accuracy."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

from quay.operators.lineage import lineage_groups


def union_find_groups(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comps = {}
    for n in nodes:
        comps.setdefault(find(n), []).append(n)
    return {n: (min(c), len(c)) for c in comps.values() if len(c) > 1 for n in c}


def test_lineage_groups_match_union_find(spark):
    rnd = random.Random(5)
    objs = []
    for i in range(300):
        b = rnd.choice(["b1", "b2"])
        k = f"s/d{rnd.randint(0, 5)}/f{i}.csv"
        objs.append((b, k, f"e{rnd.randint(0, 120)}", 10))
        if rnd.random() < 0.2:
            source, domain, name = k.split("/")
            objs.append((b, f"{source}/{domain}-gen-raw/{name}", f"z{i}", 11))
    objs.append(("b1", "s/d0/", "e1", 10))
    df = spark.createDataFrame(objs, "bucket string, key string, etag string, size bigint")
    got = {(r["bucket"], r["key"]): (r["group_id"], r["group_size"]) for r in lineage_groups(df).collect()}
    nodes = sorted({f"{b}/{k}" for b, k, _, _ in objs if not k.endswith("/")})
    by_etag = {}
    for b, k, e, s in objs:
        if not k.endswith("/"):
            by_etag.setdefault((e, s), []).append(f"{b}/{k}")
    edges = [(g[0], x) for g in by_etag.values() for x in g[1:]]
    names = set(nodes)
    for n in nodes:
        b, k = n.split("/", 1)
        seg = k.split("/")
        arch = "/".join([seg[0], seg[1] + "-gen-raw", *seg[2:]])
        if f"{b}/{arch}" in names and arch != k:
            edges.append((n, f"{b}/{arch}"))
    expected = union_find_groups(nodes, edges)
    assert {f"{b}/{k}": v for (b, k), v in got.items()} == expected


def test_failure_model_beats_chance(spark, small):
    from quay.operators.failure_model import fit_and_evaluate, training_rows
    runs = spark.read.parquet(os.path.join(small, "handler_runs.parquet"))
    objects = spark.read.parquet(os.path.join(small, "landed_objects.parquet"))
    _, auc = fit_and_evaluate(training_rows(runs, objects))
    assert auc > 0.6
