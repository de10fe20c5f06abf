"""Aligned tokens, periodic runs and personal data against plain Python that looks at every pair, period and character."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from quay.llm import periodic_runs as runs
from quay.llm import personal_data as personal
from quay.llm import token_alignment as alignment
from quay.llm.bpe import byte_letters
from quay.llm.queries import ALIGNED
from tests.llm.conftest import ODD_ROWS


@pytest.fixture(scope="module")
def landed(spark, small):
    """Documents of the test tables, with odd rows."""
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text").collect()]
    return [r for r in rows if len(r[1] or "") < 6_000][:400] + [r for r in ODD_ROWS if len(r[1] or "") < 6_000]


# --- aligned tokens ---------------------------------------------------------------------------

SPACES = ["  two  spaces ", "a\n\nb \t c", "\x1cfile\x1d separators", "a b c", "<|endoftext|> <s> </s>", "under▁score", " ", "x" * 3000]


def spelled_tokens(text):
    """(id, bytes) of both tokenizers over the whole text, as their libraries give them."""
    a = Tokenizer.from_file(os.path.expandvars(ALIGNED[0]))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.expandvars(ALIGNED[1]))
    byte = {letter: n for n, letter in byte_letters().items()}

    def of(text):
        if not text:
            return [], []
        ids = a.encode(" " + text, add_special_tokens=False).ids
        first = [(i, bytes(byte[c] for c in a.id_to_token(i))) for i in ids]
        pieces = [(i, b.id_to_piece(i)) for i in b.encode(text)]
        second = [(i, bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()) for i, p in pieces]
        same = all(b"".join(s for _, s in tokens) == b" " + text.encode() for tokens in (first, second))
        return (first, second) if same else ([], [])
    return of(text) if isinstance(text, str) else [of(t) for t in text]


def places(tokens):
    end, out = 0, []
    for i, spelled in tokens:
        out.append((i, end, end + len(spelled)))
        end += len(spelled)
    return out


def expected_alignment(rows):
    docs = [tuple(map(places, tokens)) for tokens in spelled_tokens([t for _, t in rows])]
    links = [[(i, j) for i, s, e in a for j, t, f in b if s < f and t < e] for a, b in docs]
    counts = Counter(pair for doc in links for pair in doc)
    best = defaultdict(int)
    for (_, j), n in counts.items():
        best[j] = max(best[j], n)
    out = []
    for (doc_id, _), (a, b), mine in zip(rows, docs, links):
        groups, cut = [], 0
        for end in sorted({e for *_, e in a} & {e for *_, e in b}):
            groups.append("|".join(",".join(str(i) for i, s, _ in side if cut <= s < end) for side in (a, b)))
            cut = end
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if a else ""
        out.append((doc_id, len(a), len(b), len(groups), len(mine), sum(counts[p] == best[p[1]] for p in mine), sum(counts[p] for p in mine), digest))
    return out


@pytest.mark.parametrize("held", [alignment.PAIRS_HELD, 900])
def test_alignment_matches_all_pairs_of_tokens(texts, landed, monkeypatch, held):
    monkeypatch.setattr(alignment, "PAIRS_HELD", held)
    rows = [r for r in landed if len(r[1] or "") < 1_500][:120] + [(100_000 + i, t) for i, t in enumerate(SPACES)]
    got = alignment.alignment_report(alignment.align_tokens(texts(rows), *ALIGNED, keep=["doc_id"]))
    assert got.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(expected_alignment(rows), key=repr)


def test_alignment_keeps_clashing_columns_and_empty_tables(texts, spark):
    rows = texts([(1, "one two"), (2, None)])
    got = {r.doc_id: r for r in alignment.align_tokens(rows, *ALIGNED).collect()}
    assert (got[1].id, got[1].n_words, got[1].row) == ("x", 1, "y") and got[2].groups == "" and got[1].groups.count(";") == 1
    assert alignment.align_tokens(spark.createDataFrame([], "doc_id int, text string"), *ALIGNED).collect() == []


def test_gallop_finds_the_first_entry_that_reaches():
    r = np.random.default_rng(1)
    for _ in range(50):
        longer = np.unique(r.integers(0, 1000, 200))
        wanted = np.sort(r.integers(0, longer[-1] + 1, 50))
        assert (alignment.gallop(longer, wanted, np.zeros(50, np.int64)) == np.searchsorted(longer, wanted)).all()


# --- periodic runs ----------------------------------------------------------------------------

def expected_runs(words, times=4, shortest=6):
    found = []
    for q in range(1, len(words) // times + 1):
        start = 0
        while start + q < len(words):
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            stretch = words[start:end + q]
            if len(stretch) >= max(shortest, times * q) and not any(stretch[d:] == stretch[:-d] for d in range(1, q)):
                found.append((start, len(stretch), q))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def repeating(r, letters):
    """Made-up words with runs inside runs, some of them cut or with one word changed."""
    words = [r.choice(letters) for _ in range(r.randrange(12))]
    for _ in range(r.randrange(1, 4)):
        part = [r.choice(letters) for _ in range(r.randrange(1, 14))] if r.random() < 0.6 else words[-r.randrange(1, 30):]
        words += (part * r.randrange(2, 8))[:r.randrange(1, 120)]
        if words and r.random() < 0.3:
            words[r.randrange(len(words))] = "z"
    return words


@pytest.mark.parametrize("times, shortest", [(4, 6), (5, 20), (4, 1)])
def test_runs_match_every_period(texts, times, shortest):
    r = random.Random(times)
    rows = [(i, " ".join(repeating(r, "ab" if i % 2 else "abcdefgh"))) for i in range(250)]
    got = runs.find_periodic_runs(texts(rows), times=times, shortest=shortest).collect()
    for row in got:
        assert [tuple(x) for x in row.runs] == expected_runs(row.text.split(), times, shortest), row.text


def test_run_report_and_collapsed_text(texts):
    rows = [(11, "so it is it is it is it is\tnow now now now now now now"), *[r for r in ODD_ROWS if r[0] not in (4, None)], (9, "la la la la la")]
    found = runs.find_periodic_runs(texts(rows))
    collapsed = {r.doc_id: r.collapsed for r in found.collect()}
    assert collapsed[11] == "so it is now" and collapsed[5] == "word" and collapsed[9] == "la la la la la" and collapsed[3] == ""
    assert (collapsed[2], [r.row for r in found.collect()][0]) == ("", "y")
    report = {r.doc_id: r for r in runs.run_report(found).collect()}

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert tuple(report[11]) == (11, 2, 9, 7, 1, 7000, digest("1,8,2\n9,7,1\n"), digest("so it is now"))
    assert tuple(report[2]) == (2, 0, None, None, None, None, digest(""), digest(""))
    assert runs.find_periodic_runs(texts([]).limit(0)).collect() == []


# --- personal data ----------------------------------------------------------------------------

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def expected_spans(text):
    def holds(kind, match):
        digits = re.sub("[^0-9]", "", match)
        return {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in match.split(".")),
                "card": 12 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]
    spans = [(m.start(), m.end(), kind) for kind, p in PATTERNS.items() for m in re.finditer(p, text or "") if holds(kind, m[0])]
    return sorted(spans, key=lambda s: (s[0], list(PATTERNS).index(s[2])))


def scattered(r):
    """Made-up strings near the limits of every form."""
    parts = ["4111 1111 1111 1111", "1.2.3.4", "256.1.1.1", "+1 (555) 010-9999", "+49", "a@b.c", "@", ".", "-", " ", "+", "0", "7", "19", "é", "x@y", "000.0.0.1", "\n", "(", "a.b@"]
    return "".join(r.choice(parts) for _ in range(r.randrange(1, 30)))


def test_spans_match_the_patterns(texts, landed):
    r = random.Random(4)
    scanner = personal.PersonalData()
    for text in [scattered(r) for _ in range(20_000)] + [t for _, t in landed]:
        assert [s for s in scanner.scan(text) if s[2] in personal.FORMS] == expected_spans(text), text


def test_further_kinds():
    """All numbers and names are made up for the test."""
    scanner = personal.PersonalData()

    def found(text):
        return [(kind, text[s:e]) for s, e, kind in scanner.scan(text)]
    assert found("Pay to DE89 3704 0044 0532 0130 00 NOW") == [("iban", "DE89 3704 0044 0532 0130 00")]
    assert found("to DE88 3704 0044 0532 0130 00 now") == []
    assert found("Passport no. C01X00T47, account number: 12 34 56 78.") == [("account", "12 34 56 78")]
    assert found("see https://jane:pw@host/a and https://host/a@b") == [("login", "https://jane:pw@host")]
    assert found("on account of 3 cases in 2024, chapter 1.2.3") == []


def test_report_of_personal_data(texts):
    rows = [(11, "é a@b.de or +1 (555) 010-9999"), *ODD_ROWS]
    found = personal.find_personal_data(texts(rows))
    assert found.columns == ["doc_id", "text", "id", "n_words", "row", "personal"] and found.count() == len(rows)
    report = {r.doc_id: r for r in personal.personal_data_report(found).collect()}
    spans = "email:2:8,phone:12:29"
    assert tuple(report[11]) == (11, 1, 0, 0, 1, hashlib.sha256(spans.encode()).hexdigest(), spans)
    assert tuple(report[2]) == (2, 0, 0, 0, 0, hashlib.sha256(b"").hexdigest(), "")
    assert personal.find_personal_data(texts([]).limit(0)).collect() == []
