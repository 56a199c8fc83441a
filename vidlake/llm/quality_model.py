"""Quality classifier: kernel ridge regression on text statistics, with calibrated scores.

Random Fourier features approximate a Gaussian kernel over each document's
statistics, so that the fit needs only sums of outer products.  Tasks sum those over
their rows, Spark adds the sums up, and the driver solves one small system.  An
isotonic curve then turns ridge scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidlake.llm.sums import sum_arrays
from vidlake.llm.words import chunks, split_words

KERNEL_FEATURES = 256
RIDGE = 1.0
SAMPLE_ROWS = 40_000  # labelled documents used for the fit, at most
SCORE_BINS = 2_000
_PIECE_WORDS = 1 << 16
_ROWS_A_STEP = 4_096
_CHARACTERS = ("#*$%&<>", "|", "!", ".,;:", "0123456789")


class QualityModel(NamedTuple):
    """``weights`` is None when there was nothing to learn from; every score is then 0.5."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray | None
    knots: np.ndarray
    levels: np.ndarray


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of statistics per text; null and blank texts give zeros."""
    codes, starts, vocabulary = split_words(texts)
    per_word = np.array(
        [(len(w), len(w) ** 2, w.isupper() and len(w) > 1, w[:1].isupper(), any(map(str.isalpha, w)), len(w) < 4, *(sum(map(w.count, c)) for c in _CHARACTERS)) for w in vocabulary],
        np.float64,
    ).reshape(len(vocabulary), 6 + len(_CHARACTERS))
    counts = np.diff(starts)
    rates = np.zeros((len(counts), per_word.shape[1] + 1))
    for begin in range(0, len(codes), _PIECE_WORDS):  # memory doesn't grow with the length of a text
        piece = codes[begin : begin + _PIECE_WORDS]
        same = piece == np.concatenate((codes[begin - 1 : begin] if begin else [-1], piece[:-1]))
        sums = np.concatenate((np.zeros((1, rates.shape[1])), np.cumsum(np.column_stack((per_word[piece], same)), axis=0)))
        first, last = np.searchsorted(starts, (begin, begin + len(piece)), "right") - 1
        edges = np.clip(starts[first : last + 2] - begin, 0, len(piece))
        rates[first : last + 1] += (sums[edges[1:]] - sums[edges[:-1]])[: len(rates) - first]
    rates /= np.maximum(counts, 1)[:, None]
    variety = np.zeros((len(counts), 2))
    for i, (a, b) in enumerate(zip(starts[:-1], starts[1:], strict=True)):
        if b > a:
            times = np.unique(codes[a:b], return_counts=True)[1]
            variety[i] = len(times) / (b - a) ** 0.9, times.max() / (b - a)
    lines = pc.fill_null(pc.count_substring(texts, "\n"), 0).to_numpy(zero_copy_only=False)
    return np.column_stack((rates, variety, lines / np.maximum(counts, 1), np.log1p(counts)))


def _kernel_features(model: QualityModel, statistics: np.ndarray) -> np.ndarray:
    near = np.tanh((statistics - model.centre) / model.scale / 3) * 3  # keeps outliers within the kernel's reach
    rng = np.random.default_rng(7)
    directions = rng.normal(size=(near.shape[1], KERNEL_FEATURES)) / np.sqrt(near.shape[1])
    phases = rng.uniform(0, 2 * np.pi, KERNEL_FEATURES)
    return np.column_stack((np.cos(near @ directions + phases) * np.sqrt(2 / KERNEL_FEATURES), np.ones(len(near))))


def _sum(rows: DataFrame, compute: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray | None:
    """Sum ``compute(statistics, labels)`` over all rows (label, statistics)."""
    return sum_arrays(rows, lambda b: compute(np.array(b.column("statistics").to_pylist()), b.column("label").to_numpy(zero_copy_only=False)))


def _isotonic(bins: list[tuple[float, float, float]]) -> tuple[np.ndarray, np.ndarray]:
    """Pool adjacent violators over (position, positives, count), ascending; ends of each pool and its rate."""
    pools: list[list[float]] = []
    for position, positives, count in bins:
        pools.append([position, position, positives, count])
        while len(pools) > 1 and pools[-2][2] * pools[-1][3] >= pools[-1][2] * pools[-2][3]:
            _, last, positives_, count_ = pools.pop()
            pools[-1][1:] = [last, pools[-1][2] + positives_, pools[-1][3] + count_]
    knots = np.array([[low, high] for low, high, _, _ in pools]).ravel()
    return knots, np.repeat([p / n for _, _, p, n in pools], 2)


def fit_quality_model(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Learn from ``labels`` (doc_id, label 0 or 1) about ``docs`` (doc_id, text).

    At most ``sample_rows`` labelled documents are used, chosen by a hash of the id;
    null ids and labels are left out, and differing labels of one id are averaged.
    A third of them set the calibration curve and the others the weights.
    """
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("label").cast("double").alias("label")).dropna()
    known = known.groupBy("doc_id").agg(F.avg("label").alias("label"))
    sample = F.broadcast(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, "text"):
            statistics = pa.array(text_statistics(chunk.column("text")).tolist(), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([chunk.column("label"), chunk.column("calibrates"), statistics], ["label", "calibrates", "statistics"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).join(sample, "doc_id")
    texts = texts.withColumn("calibrates", F.pmod(F.xxhash64("doc_id", F.lit("calibration")), F.lit(3)) == 0)
    described = texts.select("text", "label", "calibrates").mapInArrow(describe, "label double, calibrates boolean, statistics array<double>").persist()
    try:
        moments = _sum(described, lambda x, _: np.concatenate(([len(x)], x.sum(0), (x**2).sum(0))))
        if moments is None:
            return QualityModel(np.zeros(0), np.ones(0), None, np.zeros(0), np.zeros(0))
        centre, squares = np.split(moments[1:] / moments[0], 2)
        model = QualityModel(centre, np.sqrt(np.maximum(squares - centre**2, 0)) + 1e-6, np.zeros(KERNEL_FEATURES + 1), np.zeros(0), np.zeros(0))

        def products(statistics: np.ndarray, labels_: np.ndarray) -> np.ndarray:
            features = _kernel_features(model, statistics)
            return np.column_stack((features.T @ features, features.T @ labels_)).ravel()

        summed = _sum(described.where("not calibrates"), products)
        if summed is None:
            summed = _sum(described, products)
        summed = summed.reshape(KERNEL_FEATURES + 1, KERNEL_FEATURES + 2)
        penalty = RIDGE / KERNEL_FEATURES * np.eye(KERNEL_FEATURES + 1)
        penalty[-1, -1] = 1e-9
        model = model._replace(weights=np.linalg.solve(summed[:, :-1] + penalty, summed[:, -1]))

        def histogram(statistics: np.ndarray, labels_: np.ndarray) -> np.ndarray:
            place = _bin(_kernel_features(model, statistics) @ model.weights)
            return np.concatenate((np.bincount(place, labels_, SCORE_BINS), np.bincount(place, minlength=SCORE_BINS)))

        counted = _sum(described.where("calibrates"), histogram)
        if counted is None:
            counted = _sum(described, histogram)
        positives, total = np.split(counted, 2)
        knots, levels = _isotonic([(k, positives[k], total[k]) for k in np.flatnonzero(total)])
        return model._replace(knots=knots, levels=levels)
    finally:
        described.unpersist()


def _bin(ridge_scores: np.ndarray) -> np.ndarray:
    return np.clip((ridge_scores + 0.5) / 2 * SCORE_BINS, 0, SCORE_BINS - 1).astype(np.int64)


def quality_scores(model: QualityModel, texts: pa.Array) -> np.ndarray:
    """Probability of label 1 for each text; within a flat stretch of the curve a trace of the ridge score keeps the order."""
    if model.weights is None:
        return np.full(len(texts), 0.5)
    statistics = text_statistics(texts)
    steps = range(0, max(len(statistics), 1), _ROWS_A_STEP)
    ridge = np.concatenate([_kernel_features(model, statistics[i : i + _ROWS_A_STEP]) @ model.weights for i in steps])
    level = np.interp(np.clip((ridge + 0.5) / 2 * SCORE_BINS, 0, SCORE_BINS - 1), model.knots, model.levels)
    return np.clip(0.998 * level + 0.002 * np.clip((ridge + 0.5) / 2, 0, 1), 0, 1)


def score_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return doc_id and score of every row of ``docs`` (doc_id, text); null texts score like empty ones."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, "text"):
            yield pa.RecordBatch.from_arrays([chunk.column("doc_id"), pa.array(quality_scores(model, chunk.column("text")))], ["doc_id", "score"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(score, "doc_id long, score double")


def keep_good_documents(docs: DataFrame, model: QualityModel, least: float) -> DataFrame:
    """Rows of ``docs``, with all their columns, that score ``least`` or more."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, "text"):
            yield chunk.filter(pa.array(quality_scores(model, chunk.column("text")) >= least))

    return docs.mapInArrow(keep, docs.schema)
