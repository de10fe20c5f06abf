"""Near-duplicates and benchmark passages against brute force over all pairs and windows."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from quay.llm import decontaminate, near_duplicates as near
from quay.operators.components import components
from quay.llm.decontaminate import find_passages, passage_report, suffix_array
from tests.llm.conftest import ODD_ROWS


def family_rows(seed: int = 3) -> list[tuple[int, str]]:
    """Texts with copies at all distances: exact ones, lightly and heavily edited ones, copies of copies."""
    r = random.Random(seed)
    rows, texts = [], []
    for i in range(120):
        if texts and r.random() < 0.7:
            words = r.choice(texts[-12:]).split()
            for _ in range(r.choice([0, 1, 2, 4, 9])):
                words[r.randrange(len(words))] = f"w{r.randrange(9999)}"
        else:
            words = [f"w{r.randrange(9999)}" for _ in range(r.choice([3, 40, 150]))]
        texts.append(" ".join(words))
        rows.append((1000 + i, texts[-1].upper() if r.random() < 0.1 else texts[-1]))
    return rows


def expected_components(rows, size=4):
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        n = min(size, len(words))
        sets.append({tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if n else set())
    root = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 80 * len(a | b):
                old, new = root[i], root[j]
                root = [new if x == old else x for x in root]
    ids = {}
    for (i, _), x in zip(rows, root):
        ids[x] = min(ids.get(x, i), i)
    return {(i, len(s), ids[x]) for (i, _), s, x in zip(rows, sets, root)}


def test_near_duplicates_match_all_pairs(texts):
    rows = family_rows() + [r for r in ODD_ROWS if r[0] is not None and r[0] != 7]
    got = near.near_duplicates(texts(rows), size=4).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in got} == expected_components(rows)
    assert len(got) == len(rows) and all(r.kept == (r.doc_id == r.component_id) for r in got)


@pytest.mark.parametrize("leaders", [1, 16])
def test_large_families_are_compared_block_by_block(texts, monkeypatch, leaders):
    monkeypatch.setattr(near, "BLOCK_SHINGLES", 300)
    monkeypatch.setattr(near, "LEADERS", leaders)
    rows = family_rows(5)
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in near.near_duplicates(texts(rows), size=4).collect()} == expected_components(rows)


def test_large_families_do_not_read_all_texts_again(spark, texts, monkeypatch):
    monkeypatch.setattr(near, "BLOCK_SHINGLES", 300)
    rows, read = family_rows(5), spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch
    source = texts(rows).select("doc_id", "text").mapInArrow(counted, "doc_id bigint, text string")
    assert near.near_duplicates(source, size=4).count() == len(rows)
    assert read.value == 2 * len(rows)  # once for the sketches, once for the comparisons


def test_near_duplicates_of_rows_without_id_or_text(texts):
    got = near.near_duplicates(texts([(None, "a b c d e f"), (9, "a b c d e f"), (None, None), (None, "p q r s t u")])).collect()
    assert sorted((str(r.doc_id), str(r.component_id), r.kept) for r in got) == [("9", "9", True), ("None", "9", False), ("None", "None", True), ("None", "None", True)]
    assert near.near_duplicates(texts([])).count() == 0


def test_one_row_of_each_group_stays(texts):
    one, other = (" ".join(f"{w}{i}" for i in range(60)) for w in "ab")
    rows = [(1, one), (1, one + " more"), (1, one), (2, other), (1, other + " more"), (None, one + " end"), (None, "alone here"), (None, "alone here too"), (3, " "), (3, " ")]
    kept = [tuple(r) for r in near.distinct_texts(texts(rows)).select("doc_id", "text").collect()]
    assert len([t for _, t in kept if t.startswith("a0 ")]) == len([t for _, t in kept if t.startswith("b0 ")]) == 1
    assert sorted(t for i, t in kept if i is None) == ["alone here", "alone here too"] and kept.count((3, " ")) == 1 and len(kept) == 5


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(0)
    a = rng.integers(0, 2**63, 1000).astype(np.uint64) * np.uint64(2)
    b = np.concatenate([a[:800], rng.integers(0, 2**63, 200).astype(np.uint64) * np.uint64(2)])
    assert abs((near.signature(a) == near.signature(b)).mean() - 800 / 1200) < 0.12


def test_components_of_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(200, 200)]
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}


def test_suffix_array_orders_all_suffixes():
    words = np.random.default_rng(1).integers(1, 4, 300).astype(np.uint64)
    order = suffix_array(words, 16)
    suffixes = [tuple(words[i:i + 16]) for i in order]
    assert suffixes == sorted(suffixes) and sorted(order) == list(range(300))


def expected_report(docs, items, window=10):
    def split(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    out = []
    for i, text in docs:
        words, hit, found = split(text), set(), set()
        for item, passage in items:
            p = split(passage)
            n = min(window, len(p))
            for a in range(len(p) - n + 1 if n else 0):
                for b in range(len(words) - n + 1):
                    if words[b:b + n] == p[a:a + n]:
                        hit |= set(range(b, b + n))
                        found.add(item)
        out.append((i, len(words), len(hit), len(found - {None}), bool(hit)))
    return sorted(out, key=str)


def benchmark_case():
    r = random.Random(2)
    items = [(i, " ".join(f"q{r.randrange(50)}" for _ in range(r.choice([4, 10, 25])))) for i in range(12)] + [(None, "null id item"), (50, None), (51, "..."), (3, "second text of three")]
    docs = [(i, t) for i, t in ODD_ROWS if not t or len(t) < 1000]
    for i in range(60):
        passage = (r.choice(items)[1] or "").split()
        docs.append((100 + i, " ".join([f"d{r.randrange(99)}" for _ in range(r.randrange(9))] + passage[r.choice([0, 0, 3]):] + ["Ende."] + passage[:r.choice([0, 10])])))
    return docs, items


def test_passages_match_brute_force(spark, texts, monkeypatch):
    docs, items = benchmark_case()
    benchmark = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id bigint, text string, doc_id int")
    for block in (decontaminate.BLOCK_WORDS, 40):  # all items at once, then a few at a time
        monkeypatch.setattr(decontaminate, "BLOCK_WORDS", block)
        got = passage_report(find_passages(texts(docs), benchmark)).collect()
        assert sorted(((r.doc_id, r.n_words, r.n_hit, r.n_items, r.contaminated) for r in got), key=str) == expected_report(docs, items)
    assert find_passages(texts(docs), benchmark.limit(0)).filter("n_hit > 0").count() == 0


def test_longest_match_and_place(spark, texts):
    passage = " ".join(f"p{i}" for i in range(30))
    found = find_passages(texts([(1, f"before it {passage.upper()} after")]), spark.createDataFrame([(7, f"x {passage} y")], "item_id bigint, text string")).first()
    assert [tuple(m) for m in found.matches] == [("7", 3 - 1, 30)] and found.n_hit == 30
