"""Near-duplicate documents by SimHash.

Two fingerprints within the radius agree on all but that many of eight or more
blocks of bits, so grouping by every choice of the other blocks misses no pair.  In
each group the fingerprints stand as vertical bit planes: one word operation compares
a fingerprint with 64 others, carry-save counters add the differences up, and a word
whose counters are all beyond the radius is left.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidlake.llm.components import join_sets
from vidlake.llm.words import chunks
from vidlake.operators.linking import connected_components
from vidlake.session import fresh_work_dir

SEED = 42
_PLANES_A_STEP = 8
_QUERIES_A_STEP = 1 << 14


def fingerprint(text: str, shingle_words: int) -> int:
    """SimHash of a text's word shingles, repeats included: a bit is set if most hashes have it.

    A-Z count as lower case and words end at ASCII white space.  A text of fewer words
    is one shingle, and one without words has fingerprint zero.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(joined, SEED)
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts, ends = [0, *(gaps + 1).tolist()], [*gaps.tolist(), len(joined)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, ends[shingle_words - 1 :])], "<u8")
    counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 12):
        part = hashes[start : start + (1 << 12)]
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, text_hash and fp, the fingerprint as a signed long."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, "text"):
            found = np.array([fingerprint(t or "", shingle_words) for t in chunk.column("text").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([chunk.column("doc_id"), chunk.column("text_hash"), pa.array(found.view(np.int64))], ["doc_id", "text_hash", "fp"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).withColumn("text_hash", F.xxhash64("text"))
    return rows.mapInArrow(compute, "doc_id long, text_hash long, fp long")


def _beyond(counters: list[np.ndarray], radius: int) -> np.ndarray:
    """Bits whose counter (lowest plane first, the last one sticky) exceeds ``radius``."""
    over, equal = counters[-1].copy(), ~counters[-1]
    for place in reversed(range(len(counters) - 1)):
        if radius >> place & 1:
            equal &= counters[place]
        else:
            over |= equal & counters[place]
            equal &= ~counters[place]
    return over


def link_groups(values: np.ndarray, ends: np.ndarray, radius: int) -> np.ndarray:
    """Smallest row that each row is linked with inside its group.

    ``values`` are fingerprints (uint64) and ``ends[i]`` the end of row ``i``'s group.
    """
    count = len(values)
    parents = np.arange(count)
    bits = np.unpackbits(values.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    padded = np.zeros((64, -(-count // 64) * 64), np.uint8)
    padded[:, :count] = bits.T
    planes = np.packbits(padded, axis=1, bitorder="little").view("<u8")
    ones = ~np.uint64(0)
    width = max(1, radius.bit_length()) + 1

    for begin in range(0, count, _QUERIES_A_STEP):
        rows = np.arange(begin, min(count, begin + _QUERIES_A_STEP))
        rows = rows[ends[rows] - rows > 1]
        words = (rows + 1) // 64
        while len(rows):
            # Only later rows of the same group count in a word.
            low, high = np.maximum(rows + 1 - 64 * words, 0), np.minimum(ends[rows] - 64 * words, 64)
            wanted = (ones << low.astype(np.uint64)) & (ones >> (64 - high).astype(np.uint64))
            live, counters = np.arange(len(rows)), [np.zeros(len(rows), np.uint64) for _ in range(width)]
            for first in range(0, 64, _PLANES_A_STEP):
                for plane in range(first, first + _PLANES_A_STEP):
                    carry = planes[plane, words[live]] ^ (bits[rows[live], plane].astype(np.uint64) * ones)
                    for place in range(width - 1):
                        counters[place], carry = counters[place] ^ carry, counters[place] & carry
                    counters[-1] |= carry
                near = wanted[live] & ~_beyond(counters, radius)
                going = near != 0
                live, counters, near = live[going], [c[going] for c in counters], near[going]
                if not len(live):
                    break
            matches = np.unpackbits(near.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            query, bit = np.nonzero(matches)
            join_sets(parents, rows[live[query]], 64 * words[live[query]] + bit)
            words = words + 1
            going = 64 * words < ends[rows]
            rows, words = rows[going], words[going]
    join_sets(parents, np.arange(count), parents.copy())
    while not np.array_equal(above := parents[parents], parents):
        parents = above
    return parents


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect all different fingerprints of ``prints`` (fp) within ``radius`` bits.

    Not every pair is returned: each group gives one link per fingerprint at most,
    which joins the same components.  A group holds no more than 2 ** 16 fingerprints
    for a radius of two, since its members agree on the other 48 bits.
    """
    blocks = max(8, 2 * radius)
    edges = [64 * k // blocks for k in range(blocks + 1)]
    masks = []
    for left_out in combinations(range(blocks), radius):
        mask = (1 << 64) - 1
        for k in left_out:
            mask &= ~((1 << edges[k + 1]) - (1 << edges[k]))
        masks.append(mask - (1 << 64) if mask >> 63 else mask)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left: list[np.ndarray] = []
        for batch in batches:
            rows = np.stack([batch.column(c).to_numpy() for c in ("choice", "agreed", "fp")])
            rows = np.concatenate((*left, rows), axis=1)
            new = np.flatnonzero((rows[:2, 1:] != rows[:2, :-1]).any(0)) + 1
            cut = int(new[-1]) if len(new) else 0  # the last group may go on in the next batch
            yield from compare(rows[:, :cut])
            left = [rows[:, cut:]]
        if left:
            yield from compare(left[0])

    def compare(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        if rows.shape[1] < 2:
            return
        starts = np.flatnonzero(np.concatenate(([True], (rows[:2, 1:] != rows[:2, :-1]).any(0))))
        sizes = np.diff([*starts, rows.shape[1]])
        shared = np.repeat(sizes > 1, sizes)
        sizes = sizes[sizes > 1]
        if len(sizes):
            values = rows[2, shared]
            roots = link_groups(values.view(np.uint64), np.repeat(np.cumsum(sizes), sizes), radius)
            linked = roots != np.arange(len(roots))
            yield pa.RecordBatch.from_arrays([pa.array(values[linked]), pa.array(values[roots[linked]])], ["a", "b"])

    choices = F.explode(F.array(*(F.struct(F.lit(k).cast("long").alias("choice"), F.col("fp").bitwiseAND(F.lit(m).cast("long")).alias("agreed")) for k, m in enumerate(masks))))
    keyed = prints.select("fp").distinct().select("fp", choices.alias("c")).select("c.choice", "c.agreed", "fp")
    return keyed.repartition("choice", "agreed").sortWithinPartitions("choice", "agreed").mapInArrow(link, "a long, b long").distinct()


def near_duplicates(spark: SparkSession, docs: DataFrame, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """Group the rows of ``docs`` (doc_id, text) whose fingerprints are linked.

    Returns doc_id, fingerprint (16 hex digits), component_id (the smallest doc_id that
    chains of links reach, the row's own included), text_hash, and group_key, which
    tells groups apart even where doc_ids repeat.  Null texts are empty, and all empty
    texts are duplicates of each other.  A component_id is null only if no row of the
    group has a doc_id.
    """
    path = fresh_work_dir(spark, "fingerprints")
    fingerprints(docs, shingle_words).write.parquet(path)
    prints = spark.read.schema("doc_id long, text_hash long, fp long").parquet(path)
    roots = connected_components(spark, near_links(prints, radius))
    firsts = prints.groupBy("fp").agg(F.min("doc_id").alias("first"))
    rooted = firsts.join(roots, firsts.fp == roots.node, "left").select("fp", "first", F.coalesce("root", "fp").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    classes = rooted.join(smallest, "root").select("fp", "root", "component_id")
    shown = F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint")
    return prints.join(classes, "fp").select("doc_id", shown, "component_id", "text_hash", F.col("root").alias("group_key"))


def first_of_each_group(spark: SparkSession, docs: DataFrame, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """Keep one row, with all its columns, of each group of near duplicates: the one with the smallest doc_id."""
    grouped = near_duplicates(spark, docs, shingle_words, radius)
    rows = grouped.groupBy("group_key", "doc_id", "text_hash").agg(F.count("*").alias("copies"))
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")
    path = fresh_work_dir(spark, "kept-documents")
    kept = rows.groupBy("group_key").agg(F.min_by(F.struct("doc_id", "text_hash", "copies"), order).alias("kept"))
    kept.select("kept.*").toDF("kept_id", "kept_hash", "copies").write.parquet(path)
    chosen = spark.read.parquet(path)
    same = docs["doc_id"].cast("long").eqNullSafe(chosen["kept_id"]) & (F.xxhash64(docs["text"].cast("string")) == chosen["kept_hash"])
    found = docs.join(chosen, same, "left_semi")
    # A kept row may itself be repeated, id and text alike; only then is another pass needed.
    return found if chosen.where("copies > 1").isEmpty() else found.dropDuplicates(["doc_id", "text"])
