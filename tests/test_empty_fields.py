"""Empty fields dropped from JSON records, against plain recursion over parsed records."""

from __future__ import annotations

import json
import random
from collections import defaultdict

from quay.operators.empty_fields import drop_empty_fields, filled_places, without_fields

NAMES = ["a", "b", 'q"\\', "é", "a.b"]


def is_empty(value):
    return value is None or isinstance(value, dict) and all(map(is_empty, value.values()))


def fields(value, path=()):
    """(path, value) of every field at any depth."""
    if isinstance(value, list):
        for v in value:
            yield from fields(v, path)
    elif isinstance(value, dict):
        for k, v in value.items():
            yield (*path, k), v
            yield from fields(v, (*path, k))


def pruned(value, kept, path=()):
    if isinstance(value, list):
        return [pruned(v, kept, path) for v in value]
    if isinstance(value, dict):
        return {k: pruned(v, kept, (*path, k)) for k, v in value.items() if (*path, k) in kept}
    return value


def made_up(r, depth=0):
    kind = r.random()
    if depth < 4 and kind < 0.45:
        return {r.choice(NAMES): made_up(r, depth + 1) for _ in range(r.randrange(4))}
    if depth < 4 and kind < 0.6:
        return [made_up(r, depth + 1) for _ in range(r.randrange(3))]
    return r.choice([None, None, None, 1, "null", "{,}:", False])


def test_fields_match_recursion(spark):
    r = random.Random(2)
    rows = [(n // 4, n, {r.choice(NAMES): made_up(r) for _ in range(3)}) for n in range(600)]
    kept = defaultdict(set)
    for dataset, _, record in rows:
        kept[dataset] |= {path for path, value in fields(record) if not is_empty(value)}
    df = spark.createDataFrame([(d, n, json.dumps(record, ensure_ascii=n % 2 == 0), "x") for d, n, record in rows], "d int, n int, record string, filled string")
    got = {row.n: json.loads(row.record) for row in drop_empty_fields(df, ["d"]).collect()}
    assert got == {n: pruned(record, kept[d]) for d, n, record in rows}


def test_any_depth_and_spelling():
    deep = '{"a":' * 20_000 + "null" + "}" * 20_000
    assert without_fields(deep, filled_places(deep)) == "{}"
    full = deep.replace("null", "1.50")
    assert without_fields(full, filled_places(full)) == full
