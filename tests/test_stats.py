"""Skew-safe order statistics agree with a brute-force computation, hot group included."""

from __future__ import annotations

import datetime as dt
import random
import statistics

from pyspark.sql import functions as F

from quay.operators.stats import consecutive_gaps, exact_median, group_rank, running_sum


def rows_with_hot_group(n=3000, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        g = "hot" if i % 3 else rnd.choice(["a", "b", "c", None])
        rows.append((g, rnd.randint(0, 500) * 1.0))
    return rows


def test_exact_median_matches_brute_force(spark):
    rows = rows_with_hot_group()
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r["m"] for r in exact_median(df, ["g"], "v", "m").collect()}
    groups = {}
    for g, v in rows:
        groups.setdefault(g, []).append(v)
    assert got == {g: statistics.median(vs) for g, vs in groups.items()}


def test_group_rank_is_a_permutation(spark):
    rows = rows_with_hot_group()
    df = spark.createDataFrame(rows, "g string, v double")
    ranked = group_rank(df, ["g"], ["v"], "r").collect()
    by_group = {}
    for r in ranked:
        by_group.setdefault(r["g"], []).append((r["r"], r["v"]))
    for g, pairs in by_group.items():
        pairs.sort()
        assert [p[0] for p in pairs] == list(range(1, len(pairs) + 1))
        assert [p[1] for p in pairs] == sorted(v for gg, v in rows if gg == g)


def test_consecutive_gaps(spark):
    base = dt.datetime(2024, 1, 1)
    times = sorted({base + dt.timedelta(minutes=random.Random(i).randint(0, 10000)) for i in range(400)})
    df = spark.createDataFrame([("d", t) for t in times], "g string, t timestamp")
    gaps = sorted(r["gap_micros"] for r in consecutive_gaps(df, ["g"], "t").collect())
    expected = sorted(int((b - a).total_seconds() * 1_000_000) for a, b in zip(times, times[1:]))
    assert gaps == expected


def test_running_sum_survives_nondeterministic_input_order(spark):
    rows = [("hot" if i % 5 else "cold", i) for i in range(20000)]
    df = spark.createDataFrame(rows, "g string, v long")
    shuffled = df.repartition(7).sortWithinPartitions(F.rand())
    out = running_sum(shuffled, ["g"], ["v"], F.col("v"), "s").collect()
    expected, totals = {}, {}
    for g, v in sorted(rows, key=lambda r: r[1]):
        totals[g] = totals.get(g, 0) + v
        expected[(g, v)] = totals[g]
    assert {(r["g"], r["v"]): r["s"] for r in out} == expected
