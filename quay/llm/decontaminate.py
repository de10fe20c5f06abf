"""Find benchmark passages in training documents with suffix arrays.

Every shard of documents gets a suffix array over its words. Each suffix of a
benchmark item is binary-searched in it, which yields all verbatim matches of
a window or longer and their places.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quay.llm.words import hash_words
from quay.session import shared_root

#: Words of the documents that share one suffix array; a longer document has its own.
SHARD_WORDS = 1_000_000
#: Benchmark words held by a task at a time, unless one item has more. The rest is searched in further passes.
BLOCK_WORDS = 2_000_000
#: Letters and digits of ASCII in lower case, bytes of all other characters; the rest parts words.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
MATCHES = "array<struct<item_id:string,start:bigint,length:bigint>>"


def item_words(text: str | None) -> np.ndarray:
    """Hashes of a text's words, never 0; words are runs of letters, digits and non-ASCII characters."""
    return hash_words((text or "").encode("utf-8", "replace").translate(WORD_BYTES).split()) | np.uint64(1)


def suffix_array(words: np.ndarray, depth: int) -> np.ndarray:
    """Start positions of all suffixes, ordered by their first ``depth`` words at least.

    Ranks by one word are joined to ranks by two, four and so on.
    """
    n, known = len(words), 1
    order = np.argsort(words)
    values = words[order]
    while True:
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(np.append(False, values[1:] != values[:-1]))
        if known >= depth or n < 2:
            return order
        follow = np.zeros(n, np.int64)  # past the end comes first
        follow[:n - known] = rank[known:] + 1 if known < n else 0
        keys = rank * (n + 1) + follow
        order = np.argsort(keys)
        values = keys[order]
        known *= 2


class Passages:
    """All windows of a block of benchmark items, given as (id, hashed words), ready to be searched."""

    def __init__(self, items: list[tuple[str | None, bytes]], window: int):
        self.ids, self.window = [i for i, _ in items], window
        texts, gap = [np.frombuffer(words, np.uint64) for _, words in items], np.zeros(window, np.uint64)
        sizes = np.array([len(t) for t in texts], np.int64)
        counts = np.where(sizes > 0, np.maximum(sizes - window, 0) + 1, 0)
        self.item = np.repeat(np.arange(len(texts)), counts)
        self.at = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        self.size = np.minimum(sizes, window)[self.item]
        # the items' words lie end to end, and each window is a place among them
        self.words = np.concatenate([part for t in texts for part in (t, gap)] or [gap])
        self.place = (np.cumsum(sizes + window) - sizes - window)[self.item] + self.at

    def bound(self, text: np.ndarray, order: np.ndarray, past_equal: bool) -> np.ndarray:
        """Per window, how many suffixes come before it, or before or with it, by binary search."""
        low, high = np.zeros(len(self.item), np.int64), np.full(len(self.item), len(order), np.int64)
        while (live := low < high).any():
            middle = (low + high) // 2
            start = order[np.minimum(middle, len(order) - 1)]
            before = np.full(len(low), past_equal)
            undecided = live.copy()
            for i in range(self.window):
                undecided &= i < self.size
                if not undecided.any():
                    break
                here, wanted = text[start + i], self.words[self.place + i]  # both are padded by a window of zeros
                before = np.where(undecided & (here != wanted), here < wanted, before)
                undecided &= here == wanted
            low, high = np.where(live & before, middle + 1, low), np.where(live & ~before, middle, high)
        return low

    def search(self, text: np.ndarray) -> pd.DataFrame:
        """Longest verbatim matches (item, start, length) of at least a window, or of a whole shorter item."""
        order = suffix_array(text, self.window)
        text = np.append(text, np.zeros(self.window, np.uint64))
        first, last = self.bound(text, order, False), self.bound(text, order, True)
        times = last - first
        which = np.repeat(np.arange(len(times)), times)
        start = order[np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times) + np.repeat(first, times)]
        hits = pd.DataFrame({"item": self.item[which], "start": start, "shift": start - self.at[which], "size": self.size[which]})
        if hits.empty:
            return hits[["item", "start"]].assign(length=0)
        hits = hits.sort_values(["item", "shift", "start"])
        # windows that follow each other in the item and in the text are one longer match
        new = (hits["item"].diff() != 0) | (hits["shift"].diff() != 0) | (hits["start"].diff() != 1)
        return hits.groupby(new.cumsum()).agg(item=("item", "first"), start=("start", "first"), end=("start", "last"), size=("size", "first")) \
            .assign(length=lambda m: m["end"] - m["start"] + m["size"])[["item", "start", "length"]]


def covered(matches: list[dict]) -> int:
    """Words inside any of the matches."""
    total = end = 0
    for start, stop in sorted((m["start"], m["start"] + m["length"]) for m in matches):
        total += max(0, stop - max(start, end))
        end = max(end, stop)
    return total


def fuller_batches(batches: Iterator[pa.RecordBatch], rows: int = 1_000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at least ``rows``, but for the last: a session may hand out only a few at a time."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= rows:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()
            held = []
    if held:
        yield from pa.Table.from_batches(held).combine_chunks().to_batches()


def _search_batches(batches: Iterator[pa.RecordBatch], block: Broadcast, window: int) -> Iterator[pa.RecordBatch]:
    passages = Passages(block.value, window)
    for batch in fuller_batches(batches):
        texts, matches = batch.column("text"), batch.column("matches").to_pylist()
        counts, shard, starts, size = [0] * len(matches), [], [], 0
        for row in range(len(matches) + 1):
            words = item_words(texts[row].as_py()) if row < len(matches) else None
            if size and (words is None or size + len(words) > SHARD_WORDS):
                _add_matches(passages, shard, starts, matches)
                shard, starts, size = [], [], 0
            if words is not None and len(words):
                counts[row] = len(words)
                starts.append((size, row))
                shard += [words, np.zeros(1, np.uint64)]  # no match runs into the next document
                size += len(words) + 1
        yield pa.record_batch([batch.column("row"), texts, pa.array(counts, pa.int64()),
                               pa.array([covered(m) for m in matches], pa.int64()), pa.array(matches, batch.schema.field("matches").type)],
                              ["row", "text", "n_words", "n_hit", "matches"])


def _add_matches(passages: Passages, shard: list[np.ndarray], starts: list[tuple[int, int]], matches: list[list[dict]]) -> None:
    if not len(passages.item):
        return
    found = passages.search(np.concatenate(shard))
    begins = np.array([s for s, _ in starts])
    owner = np.searchsorted(begins, found["start"], "right") - 1
    for item, start, length, doc in zip(found["item"], found["start"], found["length"], owner):
        matches[starts[doc][1]].append({"item_id": passages.ids[item], "start": int(start - begins[doc]), "length": int(length)})


def find_passages(texts: DataFrame, benchmark: DataFrame, keep: Sequence[str] = ("doc_id",), text_col: str = "text",
                  item_id_col: str = "item_id", item_text_col: str = "text", window: int = 10) -> DataFrame:
    """Verbatim matches of benchmark items in every document.

    A match has ``window`` words or more, or is a whole shorter item. Returns
    the columns ``keep``, ``n_words``, ``n_hit`` (words inside any match) and ``matches``
    (item, first word, length in words), which replace columns of these names. Null texts have no words; an item
    without an id still matches, under a null id. Repeated rows give a row each.

    The benchmark's words are hashed once and reach the tasks in blocks of bounded
    size, one pass over the documents for each block. Between passes the rows are
    checkpointed, so tasks hold one block at a time; documents are never shuffled.
    """
    spark = texts.sparkSession
    items = (benchmark.select(F.col(item_id_col).cast("string").alias("id"), F.col(item_text_col).alias("text")).distinct()
             .mapInArrow(_item_batches, "id string, words binary"))
    rows = texts.select(F.struct(*keep).alias("row"), F.col(text_col).alias("text"),
                        F.lit(0).cast("bigint").alias("n_words"), F.lit(0).cast("bigint").alias("n_hit"),
                        F.array().cast(MATCHES).alias("matches"))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    for n, block in enumerate(_blocks(items)):
        if n:
            shared_root(spark)
            rows = rows.checkpoint()
        rows = rows.mapInArrow(partial(_search_batches, block=spark.sparkContext.broadcast(block), window=window), schema)
    found = ["n_words", "n_hit", "matches"]
    return rows.select(*(F.col("row")[c].alias(c) for c in keep if c not in found), *found)


def _item_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = [item_words(text.as_py()).tobytes() for text in batch.column("text")]
        yield pa.record_batch([batch.column("id"), pa.array(words, pa.binary())], ["id", "words"])


def _blocks(items: DataFrame) -> Iterator[list[tuple]]:
    """All items with words in lists of at most ``BLOCK_WORDS`` words, one item at least; an empty list if there are none."""
    block, size, any_yet = [], 0, False
    for row in items.filter(F.length("words") > 0).toLocalIterator():
        length = len(row["words"]) // 8
        if block and size + length > BLOCK_WORDS:
            yield block
            block, size, any_yet = [], 0, True
        block.append((row["id"], bytes(row["words"])))
        size += length
    if block or not any_yet:
        yield block


def passage_report(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Per document: its words, hit words, distinct matching items with a digest of their ids, and the verdict."""
    ids = F.array_sort(F.array_distinct(F.filter(F.col("matches.item_id"), lambda i: i.isNotNull())))
    return found.withColumn("items", ids).select(
        id_col, "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "matches")
