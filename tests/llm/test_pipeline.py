"""The corpus pipeline's stages over a small corpus whose columns clash with those of the operators."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

FILLER = "the of and to in is that for with as on by this be are from or an at which people time work place year house water school".split()


def prose(r: random.Random, words: int = 80) -> str:
    return " ".join(r.choice(FILLER) + ("" if r.random() < 0.5 else r.choice(["ly", "s", "er"])) for _ in range(words)) + "."


@pytest.mark.parametrize("sized", [True, False])
def test_stages_keep_clean_rows_as_they_are(spark, tmp_path, sized):
    """Texts and the key are made up for the test."""
    r = random.Random(8)
    leaked, clean = prose(r), prose(r)
    key = "9f2c7d1ab84e06357c5d90e1f3a2b46d"
    texts = {1: clean, 2: clean, 3: "too short", 4: None, 5: f"{prose(r)} {leaked}", 6: f"{prose(r)} password = {key}", 7: prose(r)}
    columns = "doc_id bigint, text string, n_words int, n_hit string, matches int, secrets string, document int, row string" + ", n_chars int" * sized
    docs = spark.createDataFrame([(i, t, 777, "h", 5, "s", 6, "r", *([len(t or "")] * sized)) for i, t in texts.items()], columns)
    spark.createDataFrame([("b1", leaked)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == [c.split()[0] for c in columns.split(", ")]
        kept.append({row.doc_id for row in docs.collect()})
    assert kept == [{1, 2, 5, 6, 7}, {1, 5, 6, 7}, {1, 6, 7}, {1, 6, 7}]
    rows = {row.doc_id: row for row in docs.collect()}
    assert all((row.n_words, row.n_hit, row.matches, row.secrets, row.document, row.row) == (777, "h", 5, "s", 6, "r") for row in rows.values())
    assert rows[7].text == texts[7] and key not in rows[6].text and (not sized or rows[6].n_chars == len(rows[6].text))
    pieces = corpus_pipeline.packed_documents(spark, docs, str(tmp_path)).collect()
    assert {p.doc_id for p in pieces} == {1, 6, 7}
