"""Find credentials in texts: by their form, and by how little a compressor can make of them.

Strings next to words such as "password" or "api key" are measured with
zstandard, primed with common identifiers and the text around the string. Names
and prose cost few further bytes; random keys cost nearly their full entropy.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Forms of credentials, in report order: the pattern, the group that is measured and its least length.
FORMS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 8),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]{32,}"), 0, 32),
}
NOVEL = "novel"
#: A text without any of these, in lower case, has no match of "assign".
ASSIGNED = (b"passw", b"secret", b"token", b"apikey", b"api_key")
#: Words that announce a credential.
SENSITIVE = re.compile(rb"passw|secret|token|api[ _-]?key|credential|private[ _-]?key|access[ _-]?key|bearer|authorization")
SENSITIVE_PARTS = (b"passw", b"secret", b"token", b"api", b"credential", b"key", b"bearer", b"authoriz")
#: Most characters between such a word and a candidate on either side, and those before a candidate that prime the compressor.
REACH, AROUND = 80, 400
#: Least length of a candidate.
LEAST = 16
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=~.-]{%d,}" % LEAST)
ARMOR = re.compile(r"-----(BEGIN|END) (?:[A-Z0-9]+ ){0,3}PRIVATE KEY(?: BLOCK)?-----")
BREAK = re.compile(r"[^\w\n\\]*[\n\\]\W*")
#: Least width at which keys are wrapped, and the rest of a wrapped key: less than a candidate, alone on its line.
WRAPPED = 60
LAST_LINE = re.compile(r"\r?\n[ \t]*([A-Za-z0-9+/_=-]{1,%d})[ \t]*(?=\r?\n|\Z)" % (LEAST - 1))
#: Marginal compressed bytes per character from which a candidate counts as random: 4.4 bits, over 16 characters or more.
NOVELTY = 0.55

#: Identifiers and phrases that code and configuration repeat.
IDENTIFIERS = """
access_token refresh_token client_secret client_id api_key apikey secret_key private_key public_key password passwd
username user_name authorization bearer credentials example placeholder changeme your_password_here your-api-key-here
undefined null true false none string integer boolean function return import export default class public private static
const config configuration settings environment variable process.env os.environ getenv localhost 127.0.0.1 example.com
https://www. http:// .html .json .yaml .properties Content-Type application/json charset=utf-8 User-Agent Accept-Encoding
abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789 aaaaaaaa 00000000 xxxxxxxx XXXXXXXX -------- ======== ________
documentation international internationalization implementation administrator responsibility communication information
"""


class Novelty:
    """Bytes that a string adds to a compressed context."""

    def __init__(self):
        primer = zstandard.ZstdCompressionDict(IDENTIFIERS.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self.compress = zstandard.ZstdCompressor(level=19, dict_data=primer, write_content_size=False).compress

    def per_char(self, around: str, candidate: str) -> float:
        base = around.encode("utf-8", "replace")
        return (len(self.compress(base + candidate.encode())) - len(self.compress(base))) / len(candidate)


def form_spans(text: str, lowered: bytes) -> list[tuple[int, int, str]]:
    """Matches of the known forms as (start, end, kind); per kind from the left, without overlaps."""
    found = []
    for kind, (pattern, group, least) in FORMS.items():
        if kind == "assign" and not any(w in lowered for w in ASSIGNED):
            continue
        found += [(*m.span(), kind) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    return found


def context_words(lowered: bytes) -> list[tuple[int, int]]:
    """Places of the words that announce a credential, in code points."""
    words, at, chars = [], 0, 0
    for word in SENSITIVE.finditer(lowered):
        start = chars + len(lowered[at:word.start()].decode("utf-8"))
        at, chars = word.end(), start + len(word[0])
        words.append((start, chars))
    return words


def armored_keys(text: str) -> list[tuple[int, int]]:
    """What stands between the BEGIN and END lines of private keys."""
    marks = list(ARMOR.finditer(text))
    return [(a.end(), b.start()) for a, b in zip(marks, marks[1:]) if a[1] == "BEGIN" and b[1] == "END" and a.end() < b.start()]


def parts_of_run(start: int, end: int, inside: list[tuple[int, int]], announced: bool) -> list[tuple[int, int]]:
    """Candidates in a run of characters: the whole if announced from outside, and what context words inside it leave."""
    parts = {(start, end)} if announced else set()
    if inside:
        edges = [start, *(min(max(at, start), end) for word in inside for at in word), end]
        parts |= {*zip(edges[::2], edges[1::2]), (edges[2], end)}
    return sorted(p for p in parts if p[1] - p[0] >= LEAST)


def on_next_line(text: str, end: int, start: int) -> bool:
    """Whether only a line break, written out or escaped, and marks such as quotes or indentation lie between two runs."""
    return start - end <= REACH and BREAK.fullmatch(text[end:start]) is not None


def novel_spans(text: str, lowered: bytes, known: list[tuple[int, int, str]], novelty: Novelty) -> list[tuple[int, int, str]]:
    """Further strings in a sensitive context that the compressor finds random, unless a known span holds their end.

    The context reaches to both sides of a word, and from a random string to
    the strings on the lines before and after it, as keys fill many lines.
    """
    if not any(w in lowered for w in SENSITIVE_PARTS):
        return []
    words = context_words(lowered)
    if not words:
        return []

    def is_random(start: int, end: int) -> bool:
        return novelty.per_char(text[max(0, start - AROUND):start], text[start:end]) >= NOVELTY

    found = {(start, end) for start, end in armored_keys(text) if is_random(start, end)}
    taken = [(s, e) for s, e, _ in known] + list(found)
    runs = [m.span() for m in CANDIDATE.finditer(text)]
    starts, ends = [s for s, _ in words], [e for _, e in words]
    near = []
    for start, end in runs:
        i, j = bisect_right(ends, start), bisect_left(starts, end)
        near.append((words[i:j], i > 0 and start - ends[i - 1] <= REACH or j < len(words) and starts[j] - end <= REACH))

    waiting = [(i, announced) for i, (inside, announced) in enumerate(near) if inside or announced]
    seen = {i for i, _ in waiting}
    while waiting:
        i, announced = waiting.pop()
        random = [p for p in parts_of_run(*runs[i], near[i][0], announced) if is_random(*p)]
        found |= {(start, end) for start, end in random if not any(s < end <= e for s, e in taken)}
        for k in (i - 1, i + 1) if random else ():
            if 0 <= k < len(runs) and k not in seen and on_next_line(text, runs[min(i, k)][1], runs[max(i, k)][0]):
                seen.add(k)
                waiting.append((k, True))
    return [(start, end, NOVEL) for start, end in found | last_lines(text, found)]


def last_lines(text: str, found: set[tuple[int, int]]) -> set[tuple[int, int]]:
    """The short last lines of wrapped keys, which are too short to be measured."""
    lasts = set()
    for start, end in found:
        last = LAST_LINE.match(text, end) if end - start >= WRAPPED else None
        if last:
            lasts.add(last.span(1))
    return lasts


def secret_spans(text: str | None, novelty: Novelty) -> list[tuple[int, int, str]]:
    """All spans of a text, by start and then kind."""
    if not text:
        return []
    lowered = text.encode("utf-8", "replace").lower()
    known = form_spans(text, lowered)
    order = [*FORMS, NOVEL]
    return sorted(known + novel_spans(text, lowered, known, novelty), key=lambda s: (s[0], order.index(s[2]), s[1]))


def _scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    novelty = Novelty()
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        spans = [[{"kind": k, "start": s, "end": e} for s, e, k in secret_spans(text.as_py(), novelty)] for text in batch.column("text")]
        yield pa.record_batch([*batch.columns, pa.array(spans, kind)], [*batch.schema.names, "secrets"])


def find_secrets(texts: DataFrame, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` (all unless given) and ``secrets``: kind, start and end (exclusive) in code points, in order.

    A null or empty text has no secrets. A column named ``secrets`` is replaced.
    """
    kept = [c for c in (texts.columns if keep is None else keep) if c != "secrets"]
    rows = texts.select(F.struct(*kept).alias("row"), F.col(text_col).alias("text"))
    schema = f"row {rows.schema['row'].dataType.simpleString()}, text string, secrets array<struct<kind:string,start:bigint,end:bigint>>"
    return rows.mapInArrow(_scan_batches, schema).select("row.*", "secrets")


def secret_report(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Per document: matches of each form, a digest of their spans, and all spans as text."""
    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select(id_col, *map(count, FORMS), F.sha2(listed(F.filter("secrets", lambda s: s["kind"] != NOVEL)), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))


def redact_secrets(found: DataFrame, text_col: str = "text", mark: str = "[secret]") -> DataFrame:
    """Replace every span of ``secrets`` in the text by ``mark``; overlapping spans share one mark."""
    text = F.col(text_col)
    start = F.struct(F.lit("").alias("out"), F.lit(0).cast("bigint").alias("at"))

    def step(done, span):
        fresh = span["start"] >= done["at"]
        gap = F.when(fresh, F.concat(F.substring(text, done["at"].cast("int") + 1, (span["start"] - done["at"]).cast("int")), F.lit(mark))).otherwise("")
        return F.struct(F.concat(done["out"], gap).alias("out"), F.greatest(done["at"], span["end"]).alias("at"))

    whole = F.aggregate("secrets", start, step, lambda done: F.concat(done["out"], F.substring(text, done["at"].cast("int") + 1, 2147483647)))
    return found.withColumn(text_col, F.when(F.size("secrets") > 0, whole).otherwise(text)).drop("secrets")
