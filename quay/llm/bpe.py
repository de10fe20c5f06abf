"""Byte-pair tokenizers read from a ``tokenizers`` JSON file, and token counts by merging alone.

Texts are cut at ASCII white space first. Where the tokenizer drops white
space, each part tokenizes on its own, so a worker remembers the parts that it
has seen and a corpus costs one dictionary lookup for most of its words.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import cache, partial

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Parts that a worker remembers before it starts afresh: bounds its memory, not the texts.
MEMO_PARTS = 600_000
#: Printable ASCII and Latin-1, where Python and the tokenizer agree on case and classes.
PLAIN = re.compile(r"[!-~¡-ÿ]*").fullmatch
NORMALIZERS = ["NFC", "Replace", "Lowercase"]


class Splitter:
    """Cuts a part of a text into the pieces that merging works on, spelled in the vocabulary's letters."""

    def __init__(self, path: str):
        file = os.path.expandvars(path)  # in the task: each machine names its own folder
        with open(file, encoding="utf-8") as f:
            self.spec = json.load(f)
        self.library = Tokenizer.from_file(file)
        self.special = {t["content"]: t["id"] for t in self.spec["added_tokens"] if t["special"]}
        self.cut = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        whole, apart = (sum((self.pieces(t) for t in texts), []) for texts in ([" ab\n 1  c"], ["ab", "1", "c"]))
        #: Whether white space leaves no trace, so that parts between it can be handled alone.
        self.drops_space = whole == apart
        steps = (self.spec["normalizer"] or {}).get("normalizers", [])
        splits = (self.spec["pre_tokenizer"] or {}).get("pretokenizers", [])
        self.pattern = None
        if self.drops_space and [s["type"] for s in steps] == NORMALIZERS and [s["type"] for s in splits] == ["Split", "ByteLevel"]:
            self.pattern = regex.compile(splits[0]["pattern"]["Regex"])
        self.letters = byte_letters()

    def pieces(self, text: str) -> list[str]:
        """Pieces of a text without special tokens, by the library's own steps."""
        if self.library.normalizer:
            text = self.library.normalizer.normalize_str(text)
        return [p for p, _ in self.library.pre_tokenizer.pre_tokenize_str(text)]

    def spell(self, piece: str) -> str:
        """A plain piece in the vocabulary's letters."""
        return piece.encode().decode("latin-1").translate(self.letters)

    def parts(self, text: str | None) -> list[bytes]:
        """What is tokenized on its own: runs between ASCII white space, or the whole text."""
        raw = (text or "").encode("utf-8", "replace")
        if self.drops_space:
            return raw.split()
        return [raw] if raw else []


@cache
def byte_letters() -> dict[int, str]:
    """Byte-level vocabularies spell each byte as one letter: printable ones as themselves, the rest from U+0100 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(0x100 + i) for i, b in enumerate(rest)}


class Memo(dict):
    """A dictionary that computes what it lacks and forgets everything once it is full."""

    def __init__(self, compute: Callable, most: int = MEMO_PARTS):
        super().__init__()
        self.compute, self.most = compute, most

    def __missing__(self, key):
        if len(self) >= self.most:
            self.clear()
        value = self[key] = self.compute(key)
        return value


class Tokens:
    """Adds up what a piece is worth over a text: its number of tokens, or their ids."""

    def __init__(self, path: str):
        self.splitter = Splitter(path)
        self.by_part = Memo(self._part)
        self.by_piece = Memo(self.piece)
        self.by_plain_piece = Memo(lambda piece: self.piece(self.splitter.spell(piece)))

    def piece(self, piece: str) -> int | bytes:
        raise NotImplementedError

    def special(self, token: str) -> int | bytes:
        raise NotImplementedError

    def total(self, values: Iterable) -> int | bytes:
        raise NotImplementedError

    def of(self, text: str | None) -> int | bytes:
        return self.total(map(self.by_part.__getitem__, self.splitter.parts(text)))

    def _part(self, part: bytes) -> int | bytes:
        text, cut = part.decode(), self.splitter.cut
        if cut is None or not cut.search(text):
            return self._between(text)
        return self.total(self.special(t) if i % 2 else self._between(t) for i, t in enumerate(cut.split(text)))

    def _between(self, text: str) -> int | bytes:
        """Plain Latin text takes a shorter way to the same pieces."""
        pattern = self.splitter.pattern
        if pattern and PLAIN(text):
            pieces = pattern.findall(text.lower())
            return self.by_plain_piece[pieces[0]] if len(pieces) == 1 else self.total([self.by_plain_piece[p] for p in pieces])
        return self.total([self.by_piece[p] for p in self.splitter.pieces(text)])


class MergeCounter(Tokens):
    """Counts the tokens of a text: its symbols minus the merges that the ranks allow."""

    total = staticmethod(sum)

    def __init__(self, path: str):
        super().__init__(path)
        model = self.splitter.spec["model"]
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self.ranks = {(a, b): rank for rank, (a, b) in enumerate(pairs)}
        self.suffix = model["end_of_word_suffix"] or ""

    def piece(self, piece: str) -> int:
        return merged_length([*piece[:-1], piece[-1] + self.suffix], self.ranks)

    def special(self, token: str) -> int:
        return 1


class IdEncoder(Tokens):
    """Token ids of a text as little-endian unsigned 32-bit numbers."""

    total = staticmethod(b"".join)

    def __init__(self, path: str):
        super().__init__(path)
        self.tokenize = self.splitter.library.model.tokenize

    def piece(self, piece: str) -> bytes:
        return b"".join([t.id.to_bytes(4, "little") for t in self.tokenize(piece)])

    def special(self, token: str) -> bytes:
        return self.splitter.special[token].to_bytes(4, "little")


def merged_length(symbols: list[str | None], ranks: dict[tuple[str, str], int]) -> int:
    """Number of symbols left after all merges, lowest rank and then leftmost first.

    Symbols form a linked list by position. The heap holds the rank of every
    adjacent pair; a pair that a merge has broken up is skipped when it comes up.
    """
    end = left = len(symbols)
    after, before = list(range(1, end + 1)), list(range(-1, end - 1))
    heap = [(r, i, i + 1) for i in range(end - 1) if (r := ranks.get((symbols[i], symbols[i + 1]))) is not None]
    heapq.heapify(heap)
    while heap:
        rank, i, j = heapq.heappop(heap)
        if symbols[i] is None or after[i] != j or ranks.get((symbols[i], symbols[j])) != rank:
            continue
        symbols[i], symbols[j] = symbols[i] + symbols[j], None
        left -= 1
        k = after[i] = after[j]
        if k < end:
            before[k] = i
            if (r := ranks.get((symbols[i], symbols[k]))) is not None:
                heapq.heappush(heap, (r, i, k))
        h = before[i]
        if h >= 0 and (r := ranks.get((symbols[h], symbols[i]))) is not None:
            heapq.heappush(heap, (r, h, i))
    return left


#: One of each per worker process and file: what they remember serves all of the worker's tasks.
@cache
def counter_for(path: str) -> MergeCounter:
    return MergeCounter(path)


@cache
def encoder_for(path: str) -> IdEncoder:
    return IdEncoder(path)


def _count_batches(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    counter = counter_for(path)
    for batch in batches:
        counts = [counter.of(text.as_py()) for text in batch.column("text")]
        yield pa.record_batch([batch.column("id"), batch.column("n_bytes"), pa.array(counts, pa.int64())],
                              ["id", "n_bytes", "n_tokens"])


def count_tokens(texts: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row's whole text.

    ``tokenizer`` is the path of a byte-pair JSON file as the tasks see it;
    environment variables in it are expanded there. A null or empty text has no
    bytes and no tokens. Special tokens written out in a text count as one
    token each. Each row gives one row, repeated ids included; other columns
    are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = texts.select(F.col(id_col).alias("id"), text.alias("text"), F.octet_length(text).cast("bigint").alias("n_bytes"))
    id_type = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(partial(_count_batches, path=tokenizer), f"id {id_type}, n_bytes bigint, n_tokens bigint")
            .withColumnRenamed("id", id_col))
