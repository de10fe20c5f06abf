"""Find stretches of a text that repeat the same words over and over, by seeds and their extension.

A run of period q agrees with itself q words further on, over a diagonal whose
least length is known. So some k-gram occurs twice, q words apart, inside every
run. Pairs of occurrences seed the diagonals, which are then extended in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quay.llm.decontaminate import fuller_batches

#: Words of the texts that are searched together; a longer text is searched alone.
TOGETHER = 500_000
RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def seed_sizes(longest: int, times: int, shortest: int) -> Iterator[tuple[int, int, int]]:
    """(first lag, last lag, k) for all periods that fit into ``longest`` words.

    A run of period q has max(shortest, times * q) words, so its diagonal
    has q fewer: every k-gram up to that length occurs twice in it. With k of
    2 q - 1 or more, the next occurrence of a k-gram of the run is exactly q words on.
    """
    def overlap(lag: int) -> int:
        return max(shortest - lag, (times - 1) * lag)

    first = 1
    while times * first <= longest:
        least = max(first, shortest // times)  # overlaps fall up to here and rise from here on
        k = min(overlap(least), overlap(least + 1))
        last = (k + 1) // 2
        yield first, last, k
        first = last + 1


class Grams:
    """Names for the repeated grams of a sequence of words: equal grams have equal names, a gram that occurs once has 0."""

    def __init__(self, words: np.ndarray):
        self.size = 1
        self.names, _ = self._named(np.arange(len(words)), words, np.zeros_like(words), len(words))

    def _named(self, at: np.ndarray, first: np.ndarray, second: np.ndarray, total: int) -> tuple[np.ndarray, np.ndarray]:
        """Names of pairs over all positions, and the positions of repeated ones, sorted by name and then place."""
        keys = first * (total + 1) + second
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        same = keys[1:] == keys[:-1]
        repeated = np.append(same, False) | np.append(False, same) if len(keys) else np.zeros(0, bool)
        starts = np.append(True, ~same)[:len(keys)]
        names = np.zeros(total, np.int64)
        order = at[order[repeated]]
        names[order] = np.cumsum(starts[repeated])
        return names, order

    def _joined(self, apart: int) -> tuple[np.ndarray, np.ndarray]:
        """Names of the grams that two named ones make, the second ``apart`` words after the first."""
        at = np.flatnonzero(self.names[:max(len(self.names) - apart, 0)])
        at = at[self.names[at + apart] > 0]
        return self._named(at, self.names[at], self.names[at + apart], len(self.names))

    def seeds(self, k: int, first: int, last: int) -> tuple[np.ndarray, np.ndarray]:
        """(lag, place) of k-grams whose next occurrence is ``first`` to ``last`` words on. ``k`` must not fall from call to call."""
        while 2 * self.size <= k:
            self.names, _ = self._joined(self.size)
            self.size *= 2
        names, order = self._joined(k - self.size)
        lag = np.diff(order)
        near = (names[order[1:]] == names[order[:-1]]) & (lag >= first) & (lag <= last)
        return lag[near], order[:-1][near]


def agreeing(words: np.ndarray, i: int, j: int, step: int) -> int:
    """How many words agree from places i < j on, forwards (step 1) or backwards (-1)."""
    done, block = 0, 64
    while True:
        left = min(block, len(words) - j - done if step > 0 else i + 1 - done)
        if left <= 0:
            return done
        a, b = (words[p + done:p + done + left] if step > 0 else words[p - done - left + 1:p - done + 1][::-1] for p in (i, j))
        differ = np.flatnonzero(a != b)
        if len(differ):
            return done + int(differ[0])
        done, block = done + left, 2 * block


def periodic_runs(words: np.ndarray, longest: int, times: int, shortest: int) -> list[tuple[int, int, int]]:
    """All maximal runs (start, length, period) of a sequence of word numbers, by start and then period."""
    grams, runs = Grams(words), []
    furthest: dict[int, int] = {}  # per lag, the end of the last diagonal extended
    for first, last, k in seed_sizes(longest, times, shortest):
        lags, places = grams.seeds(k, first, last)
        if not grams.names.any():
            break
        order = np.lexsort((places, lags))
        lags, places = lags[order], places[order]
        follows = (np.diff(lags) == 0) & (np.diff(places) == 1)  # on the same diagonal as the seed before
        heads = np.append(True, ~follows)[:len(lags)]
        for lag, at in zip(lags[heads].tolist(), places[heads].tolist()):
            if at < furthest.get(lag, 0):
                continue
            start = at - agreeing(words, at - 1, at - 1 + lag, -1)
            end = furthest[lag] = at + agreeing(words, at, at + lag, 1)
            if end + lag - start >= max(shortest, times * lag):
                runs.append((start, end + lag - start, lag))
    return sorted(runs, key=lambda r: (r[0], r[2]))


def _together(texts: Iterator[str | None]) -> Iterator[list[list[bytes]]]:
    """Words of consecutive texts, as many texts at a time as ``TOGETHER`` allows."""
    held, size = [], 0
    for text in texts:
        words = text.encode("utf-8", "replace").split() if text else []
        if held and size + len(words) > TOGETHER:
            yield held
            held, size = [], 0
        held.append(words)
        size += len(words)
    if held:
        yield held


def _search(texts: list[list[bytes]], times: int, shortest: int) -> Iterator[tuple[list[dict], str]]:
    """Runs of each text, and its words without the repeats."""
    lengths = [len(words) for words in texts]
    every = pa.array([w for words in texts for w in words], pa.binary()).dictionary_encode()
    # a word counts as another one in each text, so no gram repeats across texts
    numbers = every.indices.to_numpy().astype(np.int64) + np.repeat(np.arange(len(texts)), lengths) * (len(every.dictionary) + 1)
    runs = periodic_runs(np.unique(numbers, return_inverse=True)[1].astype(np.int64), max(lengths), times, shortest)
    base = at = 0
    for words in texts:
        mine, dropped = [], np.zeros(len(words), bool)
        while at < len(runs) and runs[at][0] < base + len(words):
            start, length, period = runs[at][0] - base, *runs[at][1:]
            mine.append({"start": start, "length": length, "period": period})
            dropped[start + period:start + length] = True
            at += 1
        base += len(words)
        kept = [words[i] for i in np.flatnonzero(~dropped)] if mine else words
        yield mine, b" ".join(kept).decode("utf-8")


def _search_batches(batches: Iterator[pa.RecordBatch], times: int, shortest: int) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
    for batch in fuller_batches(batches):
        done = 0
        for texts in _together(text.as_py() for text in batch.column("text")):
            found = list(_search(texts, times, shortest))
            rows = batch.slice(done, len(found))
            done += len(found)
            yield pa.record_batch([*rows.columns, pa.array([runs for runs, _ in found], kind), pa.array([text for _, text in found], pa.string())],
                                  [*batch.schema.names, "runs", "collapsed"])


def find_periodic_runs(texts: DataFrame, text_col: str = "text", keep: list[str] | None = None, times: int = 4, shortest: int = 6) -> DataFrame:
    """The columns ``keep`` (all unless given), ``runs`` and ``collapsed``.

    Words stand between ASCII white space and compare exactly. A run is a
    stretch of at least ``shortest`` words that repeats its first ``period``
    words, ``times`` times or more (4 at least), and that no neighbouring word
    continues; ``runs`` lists start (in words), length and period, by start and
    then period. ``collapsed`` joins the words that are left by single spaces
    when each run keeps its first period only.

    A null or empty text has no runs and an empty ``collapsed``. Each row gives
    one row, repeated ids included. Columns named ``runs`` or ``collapsed`` are replaced.
    """
    if times < 4:
        raise ValueError("times must be 4 or more")
    kept = [c for c in (texts.columns if keep is None else keep) if c not in ("runs", "collapsed")]
    rows = texts.select(F.struct(*kept).alias("row"), F.col(text_col).alias("text"))
    schema = f"row {rows.schema['row'].dataType.simpleString()}, text string, runs {RUNS}, collapsed string"
    return rows.mapInArrow(partial(_search_batches, times=times, shortest=shortest), schema).select("row.*", "runs", "collapsed")


def run_report(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Per document: its runs, the one with most repeats, and digests of all runs and of the collapsed text.

    Repeats compare exactly, as fractions; the earliest and then shortest period wins a tie.
    """
    def more(best, run):
        return F.when(best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best)

    line = F.transform("runs", lambda r: F.concat_ws(",", *(r[name].cast("string") for name in ("start", "length", "period"))))
    text = F.concat(F.array_join(line, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    none = F.lit(None).cast("struct<start:bigint,length:bigint,period:bigint>")
    best = found.withColumn("best", F.aggregate("runs", none, more))
    return best.select(id_col, F.size("runs").cast("bigint").alias("n_runs"), "best.start", "best.length", "best.period",
                       F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
                       F.sha2(text, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
