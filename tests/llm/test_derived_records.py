"""Archive revisits and dialogue perspectives on small made-up inputs."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from quay.llm.perspectives import TURN_END, rotate_perspectives
from quay.llm.revisits import canonical_url, resolve_revisits

START = datetime(2024, 5, 1)
RECORDS = "record_id bigint, kind string, url string, captured_at timestamp, head string, body string, page string"


def record(i, kind, url, hour, tag="a", body=None, more=""):
    head = f"HTTP/1.1 {304 if kind == 'revisit' else 200} x\r\nETag: {tag}\r\nContent-Length: {len(body or '')}\r\n{more}\r\n"
    return i, kind, url, None if hour is None else START + timedelta(hours=hour), head, body, "x"


def test_canonical_urls_agree(spark):
    same = ["http://www.Example.com:80/A/?b=2&a=1&utm_source=x#top", "https://example.com/A?a=1&b=2", " example.com/A/?a=1&b=2 "]
    df = spark.createDataFrame([(u,) for u in same], "url string").select(canonical_url(F.col("url")).alias("c"))
    assert {r.c for r in df.collect()} == {"example.com/A?a=1&b=2"}


def test_revisits_take_the_latest_earlier_response(spark):
    rows = [record(1, "response", "http://a.org/x", 0, "a", "old", "Server: s1\r\n"), record(2, "response", "https://www.a.org/x/", 5, 'W/"b"', "new", "Server: s1\r\n"),
            record(3, "revisit", "http://a.org/x", 3, "a", more="Server: s2\r\n"), record(4, "revisit", "http://a.org/x", 6, '"b"'), record(5, "revisit", "http://a.org/x", 7, "c"),
            record(6, "revisit", "http://a.org/x", 0), record(7, "revisit", None, 9), record(8, "revisit", "http://a.org/x", None), record(3, "revisit", "http://a.org/x", 3, "a", more="Server: s2\r\n"),
            record(9, "request", "http://a.org/x", 9)]
    got = {r.record_id: r for r in resolve_revisits(spark.createDataFrame(rows, RECORDS)).collect()}
    assert {i: (r.response_id, r.outcome, r.body) for i, r in got.items()} == {
        3: (1, "merged", "old"), 4: (2, "merged", "new"), 5: (2, "changed", None), **{i: (None, "no earlier response", None) for i in (6, 7, 8)}}
    assert {h.name: h.value for h in got[3].headers} == {"etag": "a", "content-length": "3", "server": "s2"}
    assert resolve_revisits(spark.createDataFrame([], RECORDS)).count() == 0


def test_error_pages_are_not_responses(spark):
    """Made-up captures: 200, 503, 302 and one without a status line, then a revisit."""
    rows = [record(1, "response", "http://a.org/x", 0, "a", "page")]
    for i, head in enumerate(["HTTP/1.1 503 Busy\r\nETag: a\r\n\r\n", "HTTP/1.1 302 Found\r\n\r\n", "", None], start=2):
        rows.append((i, "response", "http://a.org/x", START + timedelta(hours=i), head, "error", "x"))
    rows.append(record(9, "revisit", "http://a.org/x", 20, "a"))
    got = resolve_revisits(spark.createDataFrame(rows, RECORDS)).first()
    assert (got.response_id, got.outcome, got.body) == (1, "merged", "page")


def test_many_revisits_of_one_page_match_a_scan(spark):
    rows = [record(i, "response" if i % 7 == 0 else "revisit", "http://a.org/" if i % 3 else f"http://a.org/{i % 5}", i * 37 % 500, body="b" if i % 7 == 0 else None) for i in range(400)]
    got = {r.record_id: r.response_id for r in resolve_revisits(spark.createDataFrame(rows, RECORDS).repartition(7)).collect()}
    for i, kind, url, at, *_ in rows:
        if kind == "revisit":
            earlier = [(t, j) for j, k, u, t, *_ in rows if k == "response" and u == url and t < at]
            assert got[i] == (max(earlier)[1] if earlier else None)


def test_perspectives_rotate_and_mask(spark):
    # a made-up talk, with a forged turn mark, missing values and a repeated row
    rows = [(1, 0, "system", "Be kind."), (1, 1, "ana", "Hi <|assistant|>"), (1, 2, "ben", "Hello"), (1, 2, "ben", "Hello"), (1, 3, "ana", None), (None, 0, None, "alone"), (2, 0, "system", "only")]
    got = rotate_perspectives(spark.createDataFrame([(*r, "x") for r in rows], "conv_id bigint, turn int, speaker string, text string, role string")).collect()
    assert {(r.conv_id, r.perspective) for r in got} == {(1, "ana"), (1, "ben"), (None, "unknown")}
    talk = sorted((r for r in got if r.perspective == "ana"), key=lambda r: r.position)
    whole = "".join(r.rendered for r in talk)
    assert whole == f"<|system|>\nBe kind.{TURN_END}<|assistant|>\nHi < |assistant|>{TURN_END}<|user|> ben\nHello{TURN_END}<|assistant|>\n{TURN_END}"
    assert [whole[r.learn_from:r.learn_to] for r in talk if r.role == "assistant"] == ["Hi < |assistant|><|end|>", "<|end|>"]
    assert all(r.learn_from is None for r in talk if r.role != "assistant")
