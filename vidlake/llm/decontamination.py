"""Benchmark items that leaked into a corpus.

A document is looked at in windows as long as a benchmark item, wherever it has one of
the item's word shingles, without which no window can resemble the item.  A
multi-index over blocks of bits finds every item whose SimHash is within the radius of
a window's, and the weighted similarity of their shingles then decides.
"""

from __future__ import annotations

import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidlake.llm.words import chunks, split_words, spread

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RADIUS = 19  # of 64 bits; shingle sets 0.8 alike differ in about 10, with a deviation of 3
BLOCKS = 8
BENCHMARK_CHARS = 8 << 20  # of benchmark text that one pass over the corpus holds in memory
_FILTER_BITS = 22
_STEP_BITS = 14  # windows are compared in stretches of this many words, so far apart hits cost no memory
_STEP = np.uint64(0x9E3779B97F4A7C15)
_NEAR_BYTES = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8)) <= RADIUS // BLOCKS


def piece_hashes(word: str) -> list[int]:
    """Hashes of the runs of letters and digits in ``word``, in lower case.

    Apostrophes, accents of their own and invisible format characters such as soft
    hyphens stand inside words; whatever else is no letter or digit ends one.
    """
    plain = word.lower()
    if not plain.isalnum():
        plain = "".join(c if c.isalnum() else "" if c in "'’" or unicodedata.category(c) in ("Mn", "Mc", "Me", "Cf") else " " for c in plain)
    return [xxhash.xxh64_intdigest(piece) | 1 for piece in plain.split()]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and where each text's begin; the last start is the end."""
    codes, starts, vocabulary = split_words(texts)
    pieces = [piece_hashes(word) for word in vocabulary]
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
    hashes = np.fromiter(chain.from_iterable(pieces), np.uint64, int(sizes.sum()))
    lengths = sizes[codes]
    return hashes[spread((np.cumsum(sizes) - sizes)[codes], lengths)], np.concatenate(([0], np.cumsum(lengths)))[starts]


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` word hashes."""
    count = max(0, len(words) - size + 1)
    found = np.zeros(count, np.uint64)
    for k in range(size):
        found = (found ^ words[k : k + count]) * _STEP
        found ^= found >> np.uint64(32)
    return found


def _bits(hashes: np.ndarray) -> np.ndarray:
    return np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def _simhashes(shingles: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """SimHash of each run of ``width`` shingles; a repeated shingle weighs as often as it occurs."""
    sums = np.concatenate((np.zeros((1, 64), np.int64), np.cumsum(_bits(shingles), axis=0, dtype=np.int64)))
    return np.packbits(2 * (sums[starts + width] - sums[starts]) > width, axis=1, bitorder="little")


class SizeClass(NamedTuple):
    """Items of one number of words: their places, fingerprints as 8 bytes, and shingles with weights."""

    items: np.ndarray
    prints: np.ndarray
    near: np.ndarray  # [block, byte]: which items' block is within its share of the radius
    shingles: list[tuple[np.ndarray, np.ndarray]]


class BenchmarkIndex:
    """Benchmark items by size, with the shingles that lead to them."""

    def __init__(self, texts: list[str]):
        hashes, starts = word_hashes(pa.array(texts, pa.string()))
        words = np.split(hashes, starts[1:-1])
        by_size = defaultdict(list)
        for place, item in enumerate(words):
            if len(item):
                by_size[len(item)].append(place)
        self.classes: dict[int, SizeClass] = {}
        self.lookup: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}  # shingle words: filter, hashes, sizes
        led = defaultdict(set)
        for size, places in by_size.items():
            width = min(size, SHINGLE_WORDS)
            found = [shingle_hashes(words[p], width) for p in places]
            prints = np.concatenate([_simhashes(s, np.array([0]), len(s)) for s in found])
            near = np.stack([_NEAR_BYTES[:, prints[:, block]] for block in range(BLOCKS)])
            self.classes[size] = SizeClass(np.array(places), prints, near, [np.unique(s, return_counts=True) for s in found])
            led[width].update((int(h), size) for s in found for h in s)
        for width, pairs in led.items():
            hashes, sizes = (np.array(c, t) for c, t in zip(zip(*sorted(pairs), strict=True), (np.uint64, np.int64), strict=True))
            present = np.zeros(1 << _FILTER_BITS, bool)
            present[hashes >> np.uint64(64 - _FILTER_BITS)] = True
            self.lookup[width] = present, hashes, sizes

    def leaks(self, texts: pa.Array) -> list[tuple[int, int, float, int]]:
        """(row, item, similarity, first word) of the most similar window of each item in each text."""
        hashes, starts = word_hashes(texts)
        found: dict[tuple[int, int], tuple[float, int]] = {}
        for width, (present, known, sizes) in self.lookup.items():
            shingles = shingle_hashes(hashes, width)
            at = np.flatnonzero(present[shingles >> np.uint64(64 - _FILTER_BITS)])
            low, high = np.searchsorted(known, shingles[at], "left"), np.searchsorted(known, shingles[at], "right")
            rows = np.searchsorted(starts, at, "right") - 1
            good = (high > low) & (at + width <= starts[rows + 1])
            at, low, high, rows = at[good], low[good], high[good], rows[good]
            hit_sizes = sizes[spread(low, high - low)]
            hits = np.unique(np.stack((np.repeat(rows, high - low), hit_sizes, np.repeat(at, high - low))), axis=1)
            if not hits.shape[1]:
                continue
            edges = np.flatnonzero(np.concatenate(([True], (hits[:2, 1:] != hits[:2, :-1]).any(0), [True])))
            for a, b in zip(edges[:-1], edges[1:], strict=True):
                row, size = int(hits[0, a]), int(hits[1, a])
                begin, end = int(starts[row]), int(starts[row + 1])
                # Windows that hold one of the hits; a text shorter than the item is one window.
                span = min(size, end - begin)
                first = np.maximum(hits[2, a:b] + width - span, begin)
                last = np.minimum(hits[2, a:b], end - span)
                first[1:] = np.maximum(first[1:], last[:-1] + 1)
                windows = spread(first, np.maximum(last - first + 1, 0))
                if not len(windows):
                    continue
                for part in np.split(windows, np.flatnonzero(np.diff(windows >> _STEP_BITS)) + 1):
                    for item, similarity, place in self._compare(shingles, part, span - width + 1, self.classes[size]):
                        if similarity > found.get((row, item), (0.0, 0))[0]:
                            found[row, item] = similarity, place - begin
        return [(row, item, similarity, place) for (row, item), (similarity, place) in sorted(found.items())]

    @staticmethod
    def _compare(shingles: np.ndarray, windows: np.ndarray, width: int, group: SizeClass) -> Iterator[tuple[int, float, int]]:
        offset = int(windows[0])
        prints = _simhashes(shingles[offset : int(windows[-1]) + width], windows - offset, width)
        candidates = np.zeros((len(windows), len(group.items)), bool)
        for block in range(BLOCKS):
            candidates |= group.near[block][prints[:, block]]
        window, item = np.nonzero(candidates)
        close = np.bitwise_count(prints[window] ^ group.prints[item]).sum(1) <= RADIUS
        for w, k in zip(window[close].tolist(), item[close].tolist(), strict=True):
            start = int(windows[w])
            similarity = weighted_similarity(np.unique(shingles[start : start + width], return_counts=True), group.shingles[k])
            if similarity >= SIMILARITY:
                yield int(group.items[k]), similarity, start


def weighted_similarity(left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]) -> float:
    """Jaccard similarity of two bags of shingles, each given as distinct hashes and counts."""
    _, a, b = np.intersect1d(left[0], right[0], assume_unique=True, return_indices=True)
    common = np.minimum(left[1][a], right[1][b]).sum()
    return float(common / (left[1].sum() + right[1].sum() - common))


def _indexes(spark: SparkSession, benchmark: DataFrame) -> Iterator[tuple]:
    """Broadcast indexes of the benchmark (item_id, text), each over a bounded part of it, with the item ids."""
    items = benchmark.select("item_id", F.col("text").cast("string").alias("text")).where("text is not null").distinct()
    parts = 1 + int(items.agg(F.sum(F.length("text"))).first()[0] or 0) // BENCHMARK_CHARS
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        yield [row.item_id for row in rows], spark.sparkContext.broadcast(BenchmarkIndex([row.text for row in rows]))


def find_leaks(spark: SparkSession, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items in ``docs`` (doc_id, text): doc_id, item_id, similarity and first_word.

    One row for each document and item, with the most similar window.  Case and
    punctuation don't count, and items of fewer than five words must occur whole.
    Null texts, and items without letters or digits, never match.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    kind = benchmark.select("item_id").schema[0].dataType
    found = None
    for ids, index in _indexes(spark, benchmark):

        def search(batches: Iterator[pa.RecordBatch], ids=ids, index=index) -> Iterator[pa.RecordBatch]:
            for chunk in chunks(batches, "text"):
                leaks = index.value.leaks(chunk.column("text"))
                doc_ids = chunk.column("doc_id").take(pa.array([row for row, *_ in leaks], pa.int64()))
                columns = [pa.array([k for _, k, _, _ in leaks], pa.int64()), pa.array([s for *_, s, _ in leaks], pa.float64()), pa.array([w for *_, w in leaks], pa.int64())]
                yield pa.RecordBatch.from_arrays([doc_ids, *columns], ["doc_id", "place", "similarity", "first_word"])

        leaks = rows.mapInArrow(search, "doc_id long, place long, similarity double, first_word long")
        names = spark.createDataFrame(list(enumerate(ids)), f"place long, item_id {kind.simpleString()}")
        part = leaks.join(F.broadcast(names), "place").select("doc_id", "item_id", "similarity", "first_word")
        found = part if found is None else found.union(part)
    return found


def without_leaks(spark: SparkSession, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Rows of ``docs``, with all their columns, that hold no benchmark item."""
    for _, index in _indexes(spark, benchmark):

        def keep(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for chunk in chunks(batches, "text"):
                clean = np.ones(chunk.num_rows, bool)
                clean[[row for row, *_ in index.value.leaks(chunk.column("text"))]] = False
                yield chunk.filter(pa.array(clean))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs
