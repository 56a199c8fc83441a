"""Remove long passages that occur more than once in a corpus.

Every window of ``length`` bytes has an anchor: the place of the smallest hash among
its shorter strings.  Equal windows have equal anchors, so only windows whose anchor
string occurs elsewhere can be repeated, and those of one anchor are compared as a
whole first.  Where neighbouring text differs, which happens at the ends of repeated
passages, their windows are compared one by one.  All comparisons are groupings by
hash, so a passage that a third of the documents share is no special case.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidlake.llm.lookup import look_up
from vidlake.llm.words import chunks, spread
from vidlake.session import fresh_work_dir

LENGTH = 400
ANCHOR = 128  # bytes of the strings that anchors are chosen from
GROUP_WIDTHS = (16, 1)  # windows compared together after those of a whole anchor
_PLACES = np.uint64((1 << 24) - 1)
_PIECE = 1 << 22  # bytes handled at once; far fewer than the places an anchor's key can hold
_LEFT, _RIGHT = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_BYTES = np.random.default_rng(3).integers(0, 1 << 64, 256, np.uint64)


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of strings put together from two parts."""
    mixed = left * _LEFT
    mixed ^= mixed >> np.uint64(31)
    mixed += right
    mixed *= _RIGHT
    mixed ^= mixed >> np.uint64(29)
    return mixed


def string_hashes(data: np.ndarray, lengths: tuple[int, ...]) -> list[np.ndarray]:
    """For each length, the hash of the string of that many bytes at every place."""
    found: list[np.ndarray | None] = [None] * len(lengths)
    done = [0] * len(lengths)
    power, size = _BYTES[data], 1
    while size <= max(lengths):
        for k, length in enumerate(lengths):
            if length & size:
                count = len(data) - done[k] - size + 1
                found[k] = power[:count] if found[k] is None else _joined(found[k][:count], power[done[k] :][:count])
                done[k] += size
        power, size = _joined(power[:-size], power[size:]), 2 * size
    return found


def anchored_runs(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: its hash, the run's content hash, first and last window start, anchor's place."""
    parts = []
    for start in range(0, len(data) - length + 1, _PIECE):
        piece = data[start : start + _PIECE + length - 1]
        anchors, windows = string_hashes(piece, (ANCHOR, length))
        keys = (anchors & ~_PLACES) | np.arange(len(anchors), dtype=np.uint64)
        width, size = length - ANCHOR + 1, 1
        while 2 * size <= width:
            keys, size = np.minimum(keys[:-size], keys[size:]), 2 * size
        keys = np.minimum(keys[: len(windows)], keys[width - size :]) if width > size else keys
        places = (keys & _PLACES).astype(np.int64)
        first = np.flatnonzero(np.concatenate(([True], places[1:] != places[:-1])))
        last = np.append(first[1:], len(places)) - 1
        parts.append((anchors[places[first]].view(np.int64), _content(windows, first, last), first + start, last + start, places[first] + start))
    return tuple(np.concatenate(p) for p in zip(*parts, strict=True)) if parts else tuple(np.empty(0, np.int64) for _ in range(5))


def _content(windows: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Hash of all the text under the windows from ``first`` to ``last``, which overlap."""
    return _joined(_joined(windows[first], windows[last]), (last - first).astype(np.uint64)).view(np.int64)


def split_runs(data: np.ndarray, length: int, width: int, first: np.ndarray, last: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, ...]:
    """Cut runs into groups of up to ``width`` windows: run, key, content hash, first and last window start.

    Groups are cut at fixed distances from the anchor.  The key is the hash of the text
    that all ``width`` windows of such a group have in common, so groups that share a
    window share their key.
    """
    begin = max(0, int(first.min()) - width)
    common, windows = string_hashes(data[begin : int(last.max()) + width + length], (length - width + 1, length))
    low = (first - place) // width
    counts = (last - place) // width - low + 1
    run = np.repeat(np.arange(len(first)), counts)
    cuts = spread(low, counts) * width + place[run]
    low, high = np.maximum(cuts, first[run]), np.minimum(cuts + width - 1, last[run])
    return run, common[cuts + width - 1 - begin].view(np.int64), _content(windows, low - begin, high - begin), low, high


def without_windows(data: bytes, starts: np.ndarray, ends: np.ndarray) -> tuple[int, int, bytes]:
    """Remove the bytes of ``[starts[i], ends[i])``: bytes removed, runs removed, the rest."""
    steps = np.zeros(len(data) + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, ends, -1)
    gone = np.cumsum(steps[:-1]) > 0
    spans = int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1])) if len(gone) else 0
    return int(gone.sum()), spans, np.frombuffer(data, np.uint8)[~gone].tobytes()


def remove_repeats(spark: SparkSession, docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Remove from each text of ``docs`` (doc_id, text) the bytes of repeated windows.

    A byte goes if a string of ``length`` UTF-8 bytes that covers it also starts
    anywhere else in the corpus, the same text included.  Returns doc_id, n_bytes,
    n_removed, n_spans (removed runs), kept_sha256 and the text that is left for every row; a null text has no
    bytes, and texts shorter than ``length`` stay whole.  A character that is cut apart is left out of the text.  ``length`` must exceed the
    anchor length of 128 bytes.
    """
    if length <= ANCHOR:
        raise ValueError(f"length must be more than {ANCHOR} bytes")
    path = fresh_work_dir(spark, "repeats")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    texts = texts.select("doc_id", F.xxhash64("text").alias("text_hash"), F.encode("text", "UTF-8").alias("data"))

    def find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, "data"):
            data = [value.as_buffer() for value in chunk.column("data")]
            runs = [anchored_runs(np.frombuffer(d, np.uint8), length) for d in data]
            lists = [pa.array([r[k] for r in runs], pa.list_(pa.int64() if k < 2 else pa.int32())) for k in range(5)]
            yield pa.RecordBatch.from_arrays([chunk.column("doc_id"), chunk.column("text_hash"), *lists], ["doc_id", "text_hash", *_RUN])

    schema = "doc_id long, text_hash long, key array<long>, content array<long>, first array<int>, last array<int>, place array<int>"
    texts.mapInArrow(find_runs, schema).write.parquet(f"{path}/rows")
    rows = spark.read.parquet(f"{path}/rows")
    groups = rows.select("text_hash", F.explode(F.arrays_zip(*_RUN)).alias("r")).select("text_hash", "r.*", F.lit(False).alias("known"))
    repeated, models = _compare(spark, groups, f"{path}/compared")

    # Read the texts behind shared anchors once more, one document for each different text.
    shared = repeated.select("text_hash").union(models.select("text_hash")).distinct()
    wanted = rows.groupBy("text_hash").agg(F.min("doc_id").alias("doc_id")).join(shared, "text_hash")
    same = texts["doc_id"].eqNullSafe(wanted["doc_id"]) & (texts["text_hash"] == wanted["text_hash"])
    texts.join(wanted, same, "left_semi").select("text_hash", "data").write.parquet(f"{path}/texts")
    again = spark.read.parquet(f"{path}/texts")

    for width in GROUP_WIDTHS:

        def split(batches: Iterator[pa.RecordBatch], width: int = width) -> Iterator[pa.RecordBatch]:
            for chunk in chunks(batches, "data"):
                for text_hash, data, runs in zip(*(chunk.column(c) for c in ("text_hash", "data", "runs")), strict=True):
                    runs = runs.values.flatten()  # first, last, place, known
                    run, *columns = split_runs(np.frombuffer(data.as_buffer(), np.uint8), length, width, *(r.to_numpy().astype(np.int64) for r in runs[:3]))
                    arrays = [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int32(), pa.int32()), strict=True)]
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(run), text_hash.as_py())), *arrays, *(r.take(pa.array(run)) for r in runs[2:])], ["text_hash", *_RUN, "known"])

        runs = models.groupBy("text_hash").agg(F.collect_list(F.struct("first", "last", "place", "known")).alias("runs"))
        groups = again.join(runs, "text_hash").select("text_hash", "data", "runs").mapInArrow(split, "text_hash long, key long, content long, first int, last int, place int, known boolean")
        # A document that is in the table twice was read twice, but its groups count once.
        groups.distinct().write.parquet(f"{path}/groups-{width}")
        more, models = _compare(spark, spark.read.parquet(f"{path}/groups-{width}"), f"{path}/compared-{width}")
        repeated = repeated.union(more)
    found = repeated.distinct().groupBy("text_hash").agg(F.collect_list(F.struct("first", "last")).alias("repeated"))
    copies = rows.groupBy("text_hash").agg(F.count("*").alias("copies"))
    found.join(copies, "text_hash").write.parquet(f"{path}/found")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, "data"):
            results = []
            for data, runs in zip(chunk.column("data"), chunk.column("repeated"), strict=True):
                whole = data.as_buffer()
                removed, spans, rest = 0, 0, whole.to_pybytes()
                if runs.is_valid:
                    first, last = (runs.values.field(k).to_numpy().astype(np.int64) for k in ("first", "last"))
                    removed, spans, rest = without_windows(whole, first, last + length)
                results.append((whole.size, removed, spans, hashlib.sha256(rest).hexdigest(), rest.decode("utf-8", "ignore")))
            columns = [pa.array(c, t) for c, t in zip(zip(*results, strict=True), (*[pa.int64()] * 3, pa.string(), pa.string()), strict=True)]
            yield pa.RecordBatch.from_arrays([chunk.column("doc_id"), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "text"])

    whole = look_up(texts, spark.read.parquet(f"{path}/found"), ["text_hash"], "copies", F.col("doc_id"))
    return whole.select("doc_id", "data", "repeated").mapInArrow(remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, text string")


_RUN = ("key", "content", "first", "last", "place")


def _compare(spark: SparkSession, groups: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Compare groups of windows (text_hash, the columns of a run, and known, if found to be repeated before).

    Returns the groups that are repeated as a whole, and one model of each different
    content for keys under which contents differ: those are to be compared more finely.
    """
    keys = groups.groupBy("key").agg(F.count("*").alias("n"), F.min("content").alias("low"), F.max("content").alias("high")).where("n > 1")
    keys.select("key", "n", (F.col("low") != F.col("high")).alias("mixed")).write.parquet(f"{path}-keys")
    found = look_up(groups, spark.read.parquet(f"{path}-keys"), ["key"], "n", F.col("text_hash"))
    found.where("mixed is not null").drop("key", "n").write.parquet(path)
    shared = spark.read.parquet(path)
    model = F.min(F.struct("text_hash", "first", "last", "place")).alias("model")
    contents = shared.where("mixed").groupBy("content").agg(model, F.max("known").alias("before"), F.count("*").alias("n"))
    contents.select("content", "model.*", (F.col("before") | (F.col("n") > 1)).alias("known"), "n").write.parquet(f"{path}-contents")
    contents = spark.read.parquet(f"{path}-contents")
    mixed = shared.where("mixed and not known").select("text_hash", "first", "last", "content")
    judged = look_up(mixed, contents.select("content", "n", F.col("known").alias("again")), ["content"], "n", F.col("text_hash")).where("again")
    whole = shared.where("not mixed and not known").select("text_hash", "first", "last")
    return whole.union(judged.select("text_hash", "first", "last")), contents.drop("n")
