"""Align the tokens that two tokenizers make of the same texts.

Both token sequences spell the same bytes, so each has a sorted list of byte
offsets where its tokens end. A galloping search of the shorter list in the
longer one finds the offsets that both share, which cut the tokens into groups,
and for every token the range of tokens that it overlaps.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import TaskContext
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quay.llm.bpe import byte_letters
from quay.session import fresh_dir

#: A single space between other characters: no token of either kind reaches over it from the left.
SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")
#: What the remembered parts of a worker may weigh in bytes before it starts afresh: bounds its memory, not the texts.
MEMO_BYTES, PART_BYTES = 160_000_000, 250
#: Characters of text that are encoded or aligned together; a longer text is handled alone.
TOGETHER = 500_000
#: Pairs of token ids whose counts a task holds at a time. More are looked up in further passes.
PAIRS_HELD = 4_000_000
#: Ends between two that gallop from the start of the list; the rest start where the last of those arrived.
PIVOT = 64
ID = np.dtype("<u4")


class ByteTokens:
    """A byte-level vocabulary in a ``tokenizers`` JSON file."""

    def __init__(self, path: str):
        self.library = Tokenizer.from_file(path)
        self.library.encode_special_tokens = True  # written out in a text, they are plain text
        byte = {letter: b for b, letter in byte_letters().items()}
        tokens = map(self.library.id_to_token, range(self.library.get_vocab_size()))
        self.spelled = [bytes(byte.get(letter, 0) for letter in token or "") for token in tokens]
        self.cuts_at_spaces = True

    def encode(self, text: str) -> list[int]:
        return self.library.encode(" " + text, add_special_tokens=False).ids


class PieceTokens:
    """A ``sentencepiece`` model, which puts a space before each text itself."""

    def __init__(self, path: str):
        self.library = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [self.library.id_to_piece(i) for i in range(self.library.get_piece_size())]
        self.spelled = [bytes([int(p[3:5], 16)]) if self.library.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.cuts_at_spaces = not any(re.search("[^▁]▁", p) for p in pieces)

    def encode(self, text: str) -> list[int]:
        return self.library.encode(text)


class Vocabulary:
    """What a tokenizer's ids spell, and the ids of many texts at once."""

    def __init__(self, path: str):
        file = os.path.expandvars(path)  # in the task: each machine names its own folder
        self.tokens = PieceTokens(file) if file.endswith(".model") else ByteTokens(file)
        self.lengths = np.array([len(s) for s in self.tokens.spelled], np.int64)

    def exact(self, text: str) -> np.ndarray | None:
        """Token ids of a space and the text; None where they spell something else."""
        ids = self.tokens.encode(text)
        return np.array(ids, ID) if b"".join(map(self.tokens.spelled.__getitem__, ids)) == b" " + text.encode() else None


@cache
def vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


def gallop(longer: np.ndarray, wanted: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Index of the first entry of ``longer`` that reaches each wanted value, which lies at ``low`` or later.

    Steps double until they reach the value; a binary search of the last step follows.
    """
    low, high, step = low.copy(), low.copy(), 1
    short = np.flatnonzero(longer[high] < wanted)
    while len(short):
        low[short] = high[short] + 1
        high[short] = np.minimum(high[short] + step, len(longer) - 1)
        short = short[longer[high[short]] < wanted[short]]
        step *= 2
    while (open_ := np.flatnonzero(low < high)).size:
        middle = (low[open_] + high[open_]) // 2
        before = longer[middle] < wanted[open_]
        low[open_] = np.where(before, middle + 1, low[open_])
        high[open_] = np.where(before, high[open_], middle)
    return low


class Alignment:
    """Tokens of two sequences that spell the same bytes: where both end, and which overlap."""

    def __init__(self, ends_a: np.ndarray, ends_b: np.ndarray):
        self.swapped = len(ends_a) > len(ends_b)
        shorter, longer = (ends_b, ends_a) if self.swapped else (ends_a, ends_b)
        pivots = gallop(longer, shorter[::PIVOT], np.zeros(len(shorter[::PIVOT]), np.int64))
        rank = gallop(longer, shorter, np.repeat(pivots, PIVOT)[:len(shorter)])
        common = longer[rank] == shorter if len(shorter) else np.zeros(0, bool)
        #: Per token of the shorter list, the first token that it overlaps in the longer one, and how many.
        self.first = np.append(0, (rank + common)[:-1])[:len(rank)]
        self.count = rank - self.first + 1
        #: Tokens up to and with each common end, in either sequence.
        cuts = np.flatnonzero(common) + 1, rank[common] + 1
        self.cuts_a, self.cuts_b = cuts[::-1] if self.swapped else cuts

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Places (in a, in b) of all pairs of tokens that overlap."""
        short, long = spread(self.first, self.count)
        return (long, short) if self.swapped else (short, long)

    def overlaps_of_b(self) -> np.ndarray:
        """Per b-token, twice the number of a-tokens that it overlaps, and one more if an a-token ends with it."""
        count = self.count if self.swapped else np.bincount(self.links()[1])
        overlaps = 2 * count
        overlaps[self.cuts_b - 1] += 1
        return overlaps


def spread(first: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, value) for ``count`` values of each row, upwards from its ``first``."""
    before = np.cumsum(count) - count
    return np.repeat(np.arange(len(count)), count), np.arange(count.sum()) + np.repeat(first - before, count)


class Rows:
    """Rows of numbers, one after the other in a growing array."""

    def __init__(self):
        self.values, self.first, self.count, self.size = np.zeros(1 << 16, ID), np.zeros(0, np.int64), np.zeros(0, np.int64), 0

    def add(self, values: np.ndarray, count: np.ndarray) -> None:
        end = self.size + len(values)
        if end > len(self.values):
            self.values = np.append(self.values[:self.size], np.zeros(2 * end - self.size, ID))
        self.values[self.size:end] = values
        self.first = np.append(self.first, self.size + np.cumsum(count) - count)
        self.count, self.size = np.append(self.count, count), end

    def take(self, rows: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """For each stretch of ``rows`` between two bounds, the bytes of their numbers."""
        count = self.count[rows]
        data = self.values[spread(self.first[rows], count)[1]]
        ends = np.append(0, np.cumsum(count))[bounds] * ID.itemsize
        return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data)])


class Lexicon:
    """Tokens of texts and how they overlap, by parts between single spaces; parts that a worker has seen are remembered."""

    def __init__(self, a: str, b: str):
        self.both = vocabulary(a), vocabulary(b)
        self.cut = SINGLE_SPACE.split if all(v.tokens.cuts_at_spaces for v in self.both) else lambda text: [text]
        self.forget()

    def forget(self) -> None:
        self.index: dict[str, int] = {}
        self.weight, self.fits = 0, np.zeros(0, bool)
        self.rows = Rows(), Rows(), Rows()  # ids in a, ids in b, overlaps of the latter

    def encode(self, texts: list[str | None]) -> list[pa.Array]:
        """Ids in a, ids in b and overlaps of every text; nothing for those that are empty or spelled otherwise."""
        if self.weight > MEMO_BYTES:
            self.forget()
        texts = [self.cut(text) if text else [] for text in texts]
        self._learn([p for p in set().union(*texts) if p not in self.index])
        bounds = np.cumsum([0, *map(len, texts)])
        parts = np.fromiter((self.index[p] for parts in texts for p in parts), np.int64, bounds[-1])
        misfits = np.diff(np.append(0, np.cumsum(~self.fits[parts]))[bounds]) > 0
        if misfits.any():
            size = np.diff(bounds)
            parts = parts[np.repeat(~misfits, size)]
            bounds = np.append(0, np.cumsum(np.where(misfits, 0, size)))
        return [rows.take(parts, bounds) for rows in self.rows]

    def _learn(self, new: list[str]) -> None:
        # parts without white space at their ends keep apart in one long text, which is encoded faster
        plain = [p for p in new if p and not p[0].isspace() and not p[-1].isspace() and "▁" not in p]
        if plain:
            whole, ends = [v.exact(" ".join(plain)) for v in self.both], np.cumsum([len(p.encode()) + 1 for p in plain])
            if any(ids is None for ids in whole) or not self._add(plain, whole, ends):
                plain = []
        for part in set(new).difference(plain):
            ids = [v.exact(part) for v in self.both]
            fits = all(i is not None for i in ids)
            self._add([part], ids if fits else [np.zeros(0, ID)] * 2, np.array([len(part.encode()) + 1 if fits else 0]), fits)

    def _add(self, parts: list[str], ids: list[np.ndarray], wanted: np.ndarray, fits: bool = True) -> bool:
        """Remember parts that end at the ``wanted`` bytes; False if some token reaches over such an end."""
        ends = [np.cumsum(v.lengths[i]) for v, i in zip(self.both, ids)]
        cuts = [np.searchsorted(e, wanted, "right") for e in ends]
        if fits and not all(np.array_equal(e[c - 1], wanted) for e, c in zip(ends, cuts)):
            return False
        counts = [np.diff(c, prepend=0) for c in cuts]
        overlaps = Alignment(*ends).overlaps_of_b() if fits else ids[1]
        for rows, values, count in zip(self.rows, (*ids, overlaps), (*counts, counts[1])):
            rows.add(values, count)
        self.index.update(zip(parts, range(len(self.fits), len(self.fits) + len(parts))))
        self.fits = np.append(self.fits, np.full(len(parts), fits))
        self.weight += sum(map(len, parts)) + PART_BYTES * len(parts)
        return True


#: One of each per worker process: what it remembers serves all of the worker's tasks.
@cache
def lexicon(a: str, b: str) -> Lexicon:
    return Lexicon(a, b)


class Tokens:
    """Tokens of a batch of texts in both vocabularies, with their links."""

    def __init__(self, batch: pa.RecordBatch):
        def column(name):
            values = batch.column(name)
            return np.frombuffer(b"".join(values.to_pylist()), ID).astype(np.int64), np.cumsum([0, *pc.binary_length(values).to_pylist()]) // ID.itemsize
        (self.a, self.bounds_a), (self.b, self.bounds_b), (overlaps, _) = map(column, ("tokens_a", "tokens_b", "overlaps"))
        count, self.cut_b = overlaps >> 1, (overlaps & 1).astype(bool)
        ends = np.cumsum(count - 1 + self.cut_b)  # the next token starts in the last one overlapped, or after it
        self.at_b, at_a = spread(np.append(0, ends)[:len(count)], count)
        self.cut_a = np.zeros(len(self.a), bool)
        self.cut_a[ends[self.cut_b] - 1] = True
        self.links = self.b[self.at_b] << 32 | self.a[at_a]


def _slices(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose values in ``column`` have at most ``TOGETHER`` bytes, or are one."""
    for batch in batches:
        start = size = 0
        for row, more in enumerate(pc.binary_length(batch.column(column)).to_pylist()):
            if size and size + more > TOGETHER:
                yield batch.slice(start, row - start)
                start, size = row, 0
            size += more
        if start < batch.num_rows:
            yield batch.slice(start)


def _encode_batches(batches: Iterator[pa.RecordBatch], a: str, b: str) -> Iterator[pa.RecordBatch]:
    row = TaskContext.get().partitionId() << 33
    for batch in _slices(batches, "text"):
        numbers = pa.array(range(row, row + batch.num_rows), pa.int64())
        yield pa.record_batch([batch.column("row"), numbers, *lexicon(a, b).encode(batch.column("text").to_pylist())],
                              ["row", "row_no", "tokens_a", "tokens_b", "overlaps"])
        row += batch.num_rows


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _slices(batches, "tokens_a"):
        pairs, counts = np.unique(Tokens(batch).links, return_counts=True)
        yield pa.record_batch([pa.array(pairs), pa.array(counts.astype(np.int64))], ["pair", "n"])


class GroupText:
    """Writes groups as text: ``a1,a2|b1;a3|b2,b3``."""

    def __init__(self, size_a: int, size_b: int):
        self.size_a, self.size_b = size_a, size_b
        written = [f"{i}{mark}" for size, marks in ((size_a, ",|"), (size_b, (",", ";", ""))) for mark in marks for i in range(size)]
        letters = np.array(written, bytes)
        self.lengths, self.letters = np.char.str_len(letters), letters.view(np.uint8).reshape(len(letters), -1)

    def write(self, found: Tokens) -> pa.Array:
        """One text for each row."""
        group_a, group_b = (np.cumsum(cut) - cut for cut in (found.cut_a, found.cut_b))
        ends_a, ends_b = (np.append(0, np.flatnonzero(cut) + 1) for cut in (found.cut_a, found.cut_b))
        ending = found.cut_b.astype(np.int64)
        ending[found.bounds_b[1:][np.diff(found.bounds_b) > 0] - 1] = 2
        codes = np.empty(len(found.a) + len(found.b), np.int64)
        codes[np.arange(len(found.a)) + ends_b[group_a]] = found.a + self.size_a * found.cut_a
        codes[np.arange(len(found.b)) + ends_a[group_b + 1]] = found.b + self.size_b * ending + 2 * self.size_a
        text = self.letters[codes].ravel()
        ends = np.append(0, np.cumsum(self.lengths[codes]))[found.bounds_a + found.bounds_b]
        return pa.Array.from_buffers(pa.string(), len(ends) - 1, [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(text[text > 0])])


def _score_batches(batches: Iterator[pa.RecordBatch], a: str, b: str, counted: Broadcast) -> Iterator[pa.RecordBatch]:
    pairs, counts = counted.value  # by b-token, then a-token
    new_b = np.append(True, np.diff(pairs >> 32) != 0)[:len(pairs)]
    most = np.maximum.reduceat(counts, np.flatnonzero(new_b))[np.cumsum(new_b) - 1] if len(pairs) else counts
    # pairs of other passes are found at the end, where they count nothing
    pairs, counts, best = np.append(pairs, -1), np.append(counts, 0), np.append(counts == most, False).astype(np.int64)
    writer = GroupText(len(vocabulary(a).lengths), len(vocabulary(b).lengths))
    for batch in _slices(batches, "tokens_a"):
        found = Tokens(batch)
        at = np.searchsorted(pairs[:-1], found.links)
        at[pairs[at] != found.links] = len(pairs) - 1
        links = np.searchsorted(found.at_b, found.bounds_b)

        def per_row(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
            return pa.array(np.diff(np.append(0, np.cumsum(values))[bounds]).astype(np.int64))

        columns = {"row": batch.column("row"), "row_no": batch.column("row_no"),
                   "n_a": pa.array(np.diff(found.bounds_a)), "n_b": pa.array(np.diff(found.bounds_b)),
                   "n_groups": per_row(found.cut_b, found.bounds_b), "n_links": pa.array(np.diff(links)),
                   "n_best": per_row(best[at], links), "count_sum": per_row(counts[at], links), "groups": writer.write(found)}
        yield pa.record_batch(list(columns.values()), list(columns))


def align_tokens(texts: DataFrame, tokenizer_a: str, tokenizer_b: str, keep: list[str] | None = None, text_col: str = "text") -> DataFrame:
    """How the tokens of two vocabularies lie over each other in every text, with a space put before it.

    The paths name a byte-level ``tokenizers`` JSON file or a ``sentencepiece``
    model each; environment variables in them are expanded in the tasks.
    Returns the columns ``keep`` (all but the text unless given), ``n_a`` and
    ``n_b`` (tokens), ``n_groups`` (stretches between offsets where both end),
    ``n_links`` (pairs of overlapping tokens) and ``groups``, the ids of each group
    as ``a1,a2|b1;a3|b2,b3``. A pair of ids counts how often it is linked in all
    texts: ``count_sum`` adds these counts over a text's links, and ``n_best``
    counts links that no other partner of their b-token exceeds.

    A null or empty text, or one that either vocabulary spells with other bytes,
    has no tokens: zeros and empty ``groups``. Special tokens written out in a
    text are plain text. Each row gives one row, repeated ids included. Columns
    of ``keep`` with the names of results are replaced.

    Token ids are written once to the shared folder. Counts of pairs, a table
    that grows with the vocabularies and not with the texts, reach the tasks in
    parts of bounded size, with a pass over the ids for each.
    """
    spark = texts.sparkSession
    results = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
    kept = [c for c in (texts.columns if keep is None else keep) if c not in results and (keep is not None or c != text_col)]
    rows = texts.select(F.struct(*kept, F.lit(0).alias("_")).alias("row"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    row = f"row {rows.schema['row'].dataType.simpleString()}, row_no bigint"
    names = {"a": tokenizer_a, "b": tokenizer_b}
    folder, tokens = fresh_dir(spark, "aligned-tokens"), f"{row}, tokens_a binary, tokens_b binary, overlaps binary"
    rows.mapInArrow(partial(_encode_batches, **names), tokens).write.option("compression", "zstd").parquet(f"{folder}/tokens")
    encoded = spark.read.schema(tokens).parquet(f"{folder}/tokens")

    (encoded.select("tokens_a", "tokens_b", "overlaps").mapInArrow(_count_batches, "pair bigint, n bigint")
     .groupBy("pair").agg(F.sum("n").alias("n")).write.parquet(f"{folder}/pairs"))
    pairs = spark.read.schema("pair bigint, n bigint").parquet(f"{folder}/pairs")
    passes = pairs.count() // PAIRS_HELD + 1
    schema = f"{row}, {', '.join(f'{c} bigint' for c in results[:-1])}, groups string"
    scored = []
    for part in range(passes):
        held = pairs.filter(F.shiftright("pair", 32) % passes == part).toArrow().sort_by("pair")
        counted = spark.sparkContext.broadcast(tuple(held.column(c).to_numpy() for c in ("pair", "n")))
        scored.append(encoded.mapInArrow(partial(_score_batches, **names, counted=counted), schema))
    whole = scored[0]
    if passes > 1:
        for more in scored[1:]:
            whole = whole.unionByName(more.withColumn("groups", F.lit("")))
        sums = [F.sum(c).alias(c) if c in ("n_best", "count_sum") else F.max(c).alias(c) for c in results]
        whole = whole.groupBy("row_no").agg(F.first("row").alias("row"), *sums)
    return whole.select(*(F.col("row")[c].alias(c) for c in kept), *results)


def alignment_report(aligned: DataFrame) -> DataFrame:
    """The same rows with a digest in place of ``groups``, empty for texts without tokens."""
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    return aligned.select(*(c for c in aligned.columns if c != "groups"), digest)
