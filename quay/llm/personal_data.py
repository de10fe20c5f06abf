"""Find personal data in texts: an automaton marks anchors, and local parsers expand each to its full span.

Anchors are at-signs, plus signs, digits, the ``://`` of an address and words
such as "IBAN" or "passport". Each parser reads only the characters around its
anchor, so a text is read once whatever it holds.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds in report order: mail addresses, network addresses, payment cards and phone numbers with a country code.
FORMS = ["email", "ip", "card", "phone"]
#: Further kinds: international account numbers, numbers that a word announces, and user names inside web addresses.
FURTHER = ["iban", "account", "login"]
#: Words that announce the number of an account or a document, in English, German, French and Spanish.
CUES = ["account", "acct", "iban", "ssn", "social security", "passport", "konto", "reisepass", "compte", "passeport", "cuenta", "pasaporte"]

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
SCHEME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+.-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
SPACED = re.compile(r"[0-9](?:[ -]?[0-9])*")
DIALLED = re.compile(r"\+[0-9][ ().0-9-]+")
GROUPED = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
ANNOUNCED = re.compile(r"""(?:[ _-]?(?:number|no|nr|num|id)\b\.?)?["']?[ ]?[:=#]?[ ]?["']?([A-Z]{0,3}[0-9](?:[ -]?[0-9]){5,})(?![A-Za-z0-9])""", re.I)
USER = re.compile(r"[^\s/?#@\"'<>]+@[^\s/?#@\"'<>]+")
#: Most digits that an announced number has.
LONGEST_ACCOUNT = 30


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of a card number."""
    twice = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (twice + sum(map(int, digits[::-2]))) % 10 == 0


def is_iban(text: str) -> bool:
    """Whether the two check digits fit: the number, with its head moved to the end, leaves 1 when divided by 97."""
    number = text.replace(" ", "")
    return 15 <= len(number) <= 34 and int("".join(str(int(c, 36)) for c in number[4:] + number[:4])) % 97 == 1


class PersonalData:
    """Scans texts, one after the other, for spans of all kinds."""

    def __init__(self):
        self.anchors = ahocorasick.Automaton()
        parsers: dict[str, Callable] = {"@": self.mail, "+": self.phone, "://": self.login, **{str(d): self.number for d in range(10)}}
        for cue in CUES:
            parsers |= {form: self.account for form in (cue, cue.upper(), cue.capitalize(), cue.title())}
        for anchor, parser in parsers.items():
            self.anchors.add_word(anchor, parser)
        self.anchors.make_automaton()

    def scan(self, text: str | None) -> list[tuple[int, int, str]]:
        """(start, end, kind) of all spans in code points, by start and then kind; null has none."""
        if not text:
            return []
        self.found: list[tuple[int, int, str]] = []
        self.mail_end = self.dotted_end = self.spaced_end = 0
        for last, parser in self.anchors.iter(text):
            parser(text, last)
        order = [*FORMS, *FURTHER]
        return sorted(self.found, key=lambda s: (s[0], order.index(s[2]), s[1]))

    def mail(self, text: str, at: int) -> None:
        start = at
        while start > self.mail_end and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            self.mail_end = domain.end()
            self.found.append((start, domain.end(), "email"))

    def number(self, text: str, at: int) -> None:
        """Network addresses, cards and account numbers that begin with the run of digits at an anchor."""
        if at >= self.dotted_end:
            run = DOTTED.match(text, at)
            self.dotted_end = run.end()
            parts = run[0].split(".")
            for i in range(0, len(parts) - 3, 4):
                end = at + len(".".join(parts[i:i + 4]))
                if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in parts[i:i + 4]):
                    self.found.append((at, end, "ip"))
                at = end + 1
            at = run.start()
        if at >= self.spaced_end:
            run = SPACED.match(text, at)
            self.spaced_end = run.end()
            if run.end() - at >= 12:
                digits = digits_of(run[0])
                if 12 <= len(digits) <= 19 and passes_luhn(digits):
                    self.found.append((*run.span(), "card"))
            self.iban(text, at - 2)

    def iban(self, text: str, start: int) -> None:
        whole = GROUPED.match(text, start) if start >= 0 and not text[start - 1:start].isalnum() else None
        end = whole.end() if whole else start
        while end - start >= 15:  # a word in capitals may follow: try without the last group
            if is_iban(text[start:end]):
                self.found.append((start, end, "iban"))
                return
            end = text.rfind(" ", start, end)

    def phone(self, text: str, at: int) -> None:
        run = DIALLED.match(text, at)
        number = run[0].rstrip(" ().-") if run else ""
        if len(number) > 3 and 9 <= len(digits_of(number)) <= 15:
            self.found.append((at, at + len(number), "phone"))

    def account(self, text: str, last: int) -> None:
        number = ANNOUNCED.match(text, last + 1)
        if number and len(digits_of(number[1])) <= LONGEST_ACCOUNT:
            self.found.append((*number.span(1), "account"))

    def login(self, text: str, last: int) -> None:
        start = last - 2
        while start > 0 and text[start - 1] in SCHEME:
            start -= 1
        user = USER.match(text, last + 1)
        if user and start < last - 2:
            self.found.append((start, user.end(), "login"))


def _scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    data = PersonalData()
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        spans = [[{"kind": k, "start": s, "end": e} for s, e, k in data.scan(text.as_py())] for text in batch.column("text")]
        yield pa.record_batch([*batch.columns, pa.array(spans, kind)], [*batch.schema.names, "personal"])


def find_personal_data(texts: DataFrame, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` (all unless given) and ``personal``: kind, start and end (exclusive) in code points, in order.

    Spans of one kind of ``FORMS`` never overlap; those of different kinds may.
    A null or empty text has none. Each row gives one row, repeated ids
    included. A column named ``personal`` is replaced.
    """
    kept = [c for c in (texts.columns if keep is None else keep) if c != "personal"]
    rows = texts.select(F.struct(*kept).alias("row"), F.col(text_col).alias("text"))
    schema = f"row {rows.schema['row'].dataType.simpleString()}, text string, personal array<struct<kind:string,start:bigint,end:bigint>>"
    return rows.mapInArrow(_scan_batches, schema).select("row.*", "personal")


def personal_data_report(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Per document: spans of each kind of ``FORMS``, a digest of them, and all spans as text."""
    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind):
        return F.size(F.filter("personal", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select(id_col, *map(count, FORMS), F.sha2(listed(F.filter("personal", lambda s: s["kind"].isin(FORMS))), 256).alias("base_sha256"),
                        listed(F.col("personal")).alias("spans"))
