"""A learned text quality score: kernel ridge regression on document statistics, then isotonic calibration.

Random Fourier features stand in for a Gaussian kernel, so the fit needs only
sums over the labelled rows: each partition adds up its share of the normal
equations, Spark adds the partitions, and the driver solves a system whose size
does not depend on the data.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quay.session import shared_root

#: Features of the kernel approximation, its width in standard deviations, and the ridge penalty per labelled row.
N_FOURIER, WIDTH, PENALTY = 160, 3.0, 1e-4
#: Raw scores are calibrated on a grid of so many steps.
GRID = 1_000
#: Labels out of four hash shares: two fit the ridge, one the calibration, one is held out.
HELD_OUT, CALIBRATES = 2, 3
SEED = 17

LETTERS = np.isin(np.arange(256), [*range(65, 91), *range(97, 123), *range(128, 256)])
UPPER = np.isin(np.arange(256), range(65, 91))
DIGITS = np.isin(np.arange(256), range(48, 58))
SPACES = np.isin(np.arange(256), [32, *range(9, 14)])
STOPS = np.isin(np.arange(256), [*b".,;:?'\"()-"])
SYMBOLS = ~(LETTERS | DIGITS | SPACES | STOPS)
N_STATISTICS = 12


def statistics(text: str | None) -> list[float]:
    """Numbers that describe a text's form: lengths, shares of character classes, repetition."""
    raw = (text or "").encode("utf-8", "replace")
    words = raw.split()
    if not words:
        return [0.0] * N_STATISTICS
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    lines = [line for line in raw.split(b"\n") if line.strip()]
    n, size = len(words), len(raw)
    return [np.log1p(n), size / n, counts[UPPER].sum() / size, counts[DIGITS].sum() / size, counts[STOPS].sum() / n,
            min(3.0, counts[SYMBOLS].sum() / n), counts[LETTERS].sum() / size, np.log(len(set(words))) / np.log(n + 1),
            sum(map(bytes.__eq__, words, words[1:])) / n, len(set(lines)) / len(lines), np.log1p(n / len(lines)),
            sum(map(bytes.islower, words)) / n]


def _statistics_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        stats = [statistics(text.as_py()) for text in batch.column("text")]
        yield pa.record_batch([batch.column("id"), pa.array(stats, pa.list_(pa.float64()))], ["id", "stats"])


@dataclass
class Fourier:
    """Standardizes statistics and maps them to random cosines, whose products approximate the kernel."""

    mean: np.ndarray
    deviation: np.ndarray

    def __post_init__(self):
        rng = np.random.default_rng(SEED)
        self.directions = rng.normal(size=(N_STATISTICS, N_FOURIER)) / WIDTH
        self.phases = rng.uniform(0, 2 * np.pi, N_FOURIER)

    def features(self, stats: np.ndarray) -> np.ndarray:
        scaled = np.clip((stats - self.mean) / self.deviation, -8, 8)
        cosines = np.cos(scaled @ self.directions + self.phases) * np.sqrt(2 / N_FOURIER)
        return np.column_stack([cosines, np.ones(len(stats))])


def _matrix(column: pa.Array | pd.Series) -> np.ndarray:
    values = column.to_pylist() if isinstance(column, pa.Array) else list(column)
    return np.array(values, np.float64).reshape(-1, N_STATISTICS)


def _sum_equations(batches: Iterator[pa.RecordBatch], fourier: Fourier) -> Iterator[pa.RecordBatch]:
    """The partition's sums of products of all pairs of features, and of each feature with the label."""
    size = N_FOURIER + 2
    total = np.zeros((size, size))
    for batch in batches:
        z = fourier.features(_matrix(batch.column("stats")))
        z = np.column_stack([z, batch.column("label").to_numpy(zero_copy_only=False)])
        total += z.T @ z
    if total.any():
        at = np.triu_indices(size)
        yield pa.record_batch([pa.array(at[0] * size + at[1], pa.int32()), pa.array(total[at])], ["cell", "value"])


@dataclass
class QualityModel:
    """Scores statistics between 0 and 1; ``steps`` is the calibrated score at each point of the grid."""

    fourier: Fourier
    weights: np.ndarray
    steps: np.ndarray

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return np.clip(self.fourier.features(stats) @ self.weights, 0, 1)

    def score(self, stats: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(stats) * GRID, np.arange(GRID + 1), self.steps)


def isotonic(means: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The closest non-decreasing values, by pooling neighbours that are out of order."""
    pools: list[list[float]] = []
    for mean, weight in zip(means, weights):
        pools.append([mean, weight, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            m, w, n = pools.pop()
            last = pools[-1]
            last[0] = (last[0] * last[1] + m * w) / (last[1] + w)
            last[1], last[2] = last[1] + w, last[2] + n
    return np.repeat([p[0] for p in pools], [int(p[2]) for p in pools])


def fit_model(labelled: DataFrame, share: Column) -> QualityModel:
    """Fit on rows (stats, label); ``share`` (0 to 3) tells which rows calibrate."""
    ridge, calibrate = labelled.filter(share != CALIBRATES), labelled.filter(share == CALIBRATES)
    each = [s for i in range(N_STATISTICS) for s in (F.avg(F.col("stats")[i]), F.stddev_pop(F.col("stats")[i]))]
    n, *moments = ridge.agg(F.count("*"), *each).first()
    if not n:
        return QualityModel(Fourier(np.zeros(N_STATISTICS), np.ones(N_STATISTICS)), np.zeros(N_FOURIER + 1), np.full(GRID + 1, 0.5))
    mean, deviation = np.array(moments[::2]), np.array(moments[1::2])
    fourier = Fourier(mean, np.where(deviation > 1e-9, deviation, 1.0))

    size = N_FOURIER + 2
    sums = np.zeros((size, size))
    cells = ridge.mapInArrow(partial(_sum_equations, fourier=fourier), "cell int, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    for row in cells.collect():  # one row per pair of features
        i, j = divmod(row["cell"], size)
        sums[i, j] = sums[j, i] = row["value"]
    weights = np.linalg.solve(sums[:-1, :-1] + PENALTY * n * np.eye(size - 1), sums[:-1, -1])
    model = QualityModel(fourier, weights, np.linspace(0, 1, GRID + 1))

    @F.pandas_udf("int")
    def grid_point(stats: pd.Series) -> pd.Series:
        return pd.Series(np.rint(model.raw(_matrix(stats)) * GRID).astype(int))

    points = calibrate.groupBy(grid_point("stats").alias("point")).agg(F.count("*").alias("n"), F.avg("label").alias("mean")).orderBy("point").collect()
    if points:
        at, rows, means = (np.array([p[c] for p in points], float) for c in ("point", "n", "mean"))
        model.steps = np.interp(np.arange(GRID + 1), at, isotonic(means, rows))
    return model


def score_quality(texts: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
                  threshold: float = 0.7) -> DataFrame:
    """``id_col``, ``held_out``, ``score`` (0 to 1) and ``predicted`` (score at or above ``threshold``) of every text.

    Learns from the labelled rows except a quarter, chosen by a hash of the id,
    that stays held out. Only the text enters the score. Null and empty texts
    are scored as texts without words. Null labels and ids teach nothing;
    of several labels for one id the mean counts. Without any labels every score is 0.5.

    Statistics are computed once per text and checkpointed, so neither fit reads the texts again.
    """
    spark = texts.sparkSession
    shared_root(spark)
    rows = texts.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    stats = rows.mapInArrow(_statistics_batches, f"id {id_type}, stats array<double>").checkpoint()
    share = F.crc32(F.col("id").cast("string").cast("binary")) % 4
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label")).dropna().groupBy("id").agg(F.avg("label").alias("label"))
    labelled = stats.join(known.filter(share != HELD_OUT), "id").select("id", "stats", "label")
    model = fit_model(labelled, share)

    @F.pandas_udf("double")
    def score(stats: pd.Series) -> pd.Series:
        return pd.Series(model.score(_matrix(stats)))

    scored = stats.withColumn("score", score("stats"))
    return scored.select(F.col("id").alias(id_col), F.coalesce(share == HELD_OUT, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))
