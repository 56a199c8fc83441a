"""Phrases whose words occur together more often than apart, per language.

The corpus is cut into a few shards, each mined completely at a proportionally lower support.
A phrase that is frequent enough over all must reach that in at least one shard, so only phrases that do are
counted exactly in a second pass.  Shards compare phrases by hash, merged range by range;
the locally frequent ones set bits of a filter of fixed size, so a full filter costs time
but loses nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vidlake.llm.lookup import look_up
from vidlake.llm.words import Words, chunks, split_words
from vidlake.session import stored

SUPPORT = 10
SHARDS = 4
ABSORBED_PERCENT = 50  # a phrase goes if a longer one accounts for this much of it
FILTER_BITS = 28
RANGE_BYTES = 16 << 20  # text per range of hashes, which bounds what one merge holds
CHUNK_BYTES = 3 << 20  # counting takes some 40 times the memory of its text
SCORE_UNIT = 1_000_000
UNKNOWN_LANGUAGE = "und"
_COUNT_BITS = 4  # of a hash, to carry its count up to 15
_ODD = tuple(np.uint64(m) for m in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9))


def split_pieces(texts: pa.Array) -> Words:
    """Words between blanks and tabs, A-Z in lower case; ``.`` stands for each mark or line end that closes a piece."""
    lowered = pc.ascii_lower(pc.fill_null(texts, ""))
    return split_words(pc.replace_substring_regex(lowered, r"[.,;:!?\n-\r]", " . "))


def _phrase_starts(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which words are real, and where phrases of two and three words start."""
    real = np.ones(len(words.codes) + 2, bool)
    real[-2:] = False
    if "." in words.vocabulary:
        real[:-2] = words.codes != words.vocabulary.index(".")
    joined = real[:-2] & real[1:-1]
    ends = words.starts[1:] - 1
    joined[ends[ends >= 0]] = False
    return real[:-2], np.flatnonzero(joined), np.flatnonzero(joined[:-1] & joined[1:])


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * _ODD[0]
    return values ^ (values >> np.uint64(29))


def _phrase_hashes(words: Words, languages: np.ndarray, pairs: np.ndarray, triples: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the phrases; ``languages`` holds a hash for each word."""
    known = np.fromiter((xxhash.xxh64_intdigest(w) for w in words.vocabulary), np.uint64, len(words.vocabulary))[words.codes]
    two = _mixed(known[pairs] * _ODD[1] + known[pairs + 1] + languages[pairs])
    three = _mixed((known[triples] * _ODD[1] + known[triples + 1]) * _ODD[2] + known[triples + 2] + languages[triples])
    return two, three


def _language_of_words(chunk: pa.RecordBatch, words: Words) -> tuple[np.ndarray, list[str], np.ndarray]:
    """Language of each word as a code and as a hash."""
    coded = chunk.column("lang").dictionary_encode()
    names = coded.dictionary.to_pylist()
    codes = np.repeat(coded.indices.to_numpy(zero_copy_only=False), np.diff(words.starts))
    return codes, names, np.array([xxhash.xxh64_intdigest(n, 1) for n in names], np.uint64)[codes]


def _local_support(support: int, shards: int) -> int:
    """A phrase below this in every shard is below ``support`` over all."""
    return -(-support // shards)


def frequent_phrase_filter(docs: DataFrame, support: int, shards: int, filter_bits: int) -> np.ndarray:
    """Bits, by the first ``filter_bits`` bits of a hash, of all phrases that reach the local support in a shard."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    range_bits = min(max(4, (size // RANGE_BYTES).bit_length()), filter_bits - 3)
    range_starts = np.arange(1 << range_bits, dtype=np.uint64) << np.uint64(64 - range_bits)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() % shards
        for chunk in chunks(batches, "text", CHUNK_BYTES):
            words = split_pieces(chunk.column("text"))
            _, pairs, triples = _phrase_starts(words)
            hashes = np.concatenate(_phrase_hashes(words, _language_of_words(chunk, words)[2], pairs, triples))
            hashes, times = np.unique(hashes >> np.uint64(_COUNT_BITS), return_counts=True)
            packed = (hashes << np.uint64(_COUNT_BITS)) | np.minimum(times, (1 << _COUNT_BITS) - 1).astype(np.uint64)
            edges = [*np.searchsorted(packed, range_starts).tolist(), len(packed)]
            parts = [(number, packed[a:b].tobytes()) for number, (a, b) in enumerate(zip(edges, edges[1:])) if b > a]
            yield pa.RecordBatch.from_arrays(
                [pa.array([n for n, _ in parts], pa.int32()), pa.array([shard] * len(parts), pa.int32()), pa.array([p for _, p in parts], pa.binary())],
                ["number", "shard", "hashes"])

    least = _local_support(support, shards)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((n.as_py(), s.as_py(), h) for b in batches for n, s, h in zip(b.column("number"), b.column("shard"), b.column("hashes")))
        for number, in_range in groupby(rows, lambda r: r[0]):
            bits = np.zeros(1 << (filter_bits - range_bits), bool)
            for _, in_shard in groupby(in_range, lambda r: r[1]):
                packed = np.sort(np.concatenate([np.frombuffer(h.as_buffer(), np.uint64) for _, _, h in in_shard]))
                hashes = packed >> np.uint64(_COUNT_BITS)
                firsts = np.flatnonzero(np.concatenate(([True], hashes[1:] != hashes[:-1])))
                often = np.add.reduceat(packed & np.uint64((1 << _COUNT_BITS) - 1), firsts) >= least
                places = packed[firsts[often]] >> np.uint64(64 - filter_bits)
                bits[places.astype(np.int64) - (number << (filter_bits - range_bits))] = True
            yield pa.RecordBatch.from_arrays([pa.array([number], pa.int32()), pa.array([np.packbits(bits).tobytes()], pa.binary())], ["number", "bits"])

    counted = docs.mapInArrow(count, "number int, shard int, hashes binary")
    merged = counted.repartition("number").sortWithinPartitions("number", "shard").mapInArrow(merge, "number int, bits binary")
    found = np.zeros((1 << range_bits, 1 << (filter_bits - range_bits - 3)), np.uint8)
    for row in merged.toLocalIterator():
        found[row.number] = np.frombuffer(row.bits, np.uint8)
    return found.ravel()


def phrase_counts(spark: SparkSession, docs: DataFrame, support: int = SUPPORT, shards: int = SHARDS, filter_bits: int = FILTER_BITS) -> DataFrame:
    """Exact occurrences f of every word and phrase with ``support`` or more: (lang, size, phrase, f).

    ``size`` is the number of words; size 0 holds each language's number of words.
    """
    if support > (shards * ((1 << _COUNT_BITS) - 1)):
        raise ValueError("more shards are needed for this support")
    likely = spark.sparkContext.broadcast(frequent_phrase_filter(docs, support, shards, filter_bits).tobytes())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(likely.value, np.uint8)

        def passes(hashes: np.ndarray) -> np.ndarray:
            places = hashes >> np.uint64(64 - filter_bits)
            return bits[places >> np.uint64(3)] >> (np.uint64(7) - (places & np.uint64(7))).astype(np.uint8) & 1 == 1

        for chunk in chunks(batches, "text", CHUNK_BYTES):
            words = split_pieces(chunk.column("text"))
            if not len(words.codes):
                continue
            real, pairs, triples = _phrase_starts(words)
            language, names, language_hash = _language_of_words(chunk, words)
            two, three = _phrase_hashes(words, language_hash, pairs, triples)
            names, vocabulary = pa.array(names, pa.string()), pa.array(words.vocabulary, pa.string())
            totals = np.bincount(language[real], minlength=len(names))
            yield _counted(names, np.arange(len(names)), 0, pa.array([""] * len(names)), totals)
            for size, starts in ((1, np.flatnonzero(real)), (2, pairs[passes(two)]), (3, triples[passes(three)])):
                columns = [words.codes[starts + place] for place in range(size)] + [language[starts]]
                columns, times = _distinct_rows(columns)
                parts = [vocabulary.take(pa.array(c)) for c in columns[:-1]]
                yield _counted(names, columns[-1], size, pc.binary_join_element_wise(*parts, " ") if size > 1 else parts[0], times)

    found = docs.mapInArrow(count, "lang string, size int, phrase string, f long")
    return found.groupBy("lang", "size", "phrase").agg(F.sum("f").alias("f")).where((F.col("size") == 0) | (F.col("f") >= support))


def _distinct_rows(columns: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
    """Distinct rows of equally long columns, and how often each occurs."""
    order = np.lexsort(columns)
    columns = [c[order] for c in columns]
    new = np.ones(len(order), bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    firsts = np.flatnonzero(new)
    return [c[firsts] for c in columns], np.diff(np.append(firsts, len(order)))


def _counted(names: pa.Array, languages: np.ndarray, size: int, phrases: pa.Array, times: np.ndarray) -> pa.RecordBatch:
    sizes = pa.array(np.full(len(times), size, np.int32))
    return pa.RecordBatch.from_arrays([names.take(pa.array(languages)), sizes, phrases, pa.array(times.astype(np.int64))], ["lang", "size", "phrase", "f"])


def _absorbed(candidates: DataFrame) -> Column:
    return F.coalesce(F.col("longer") * 100 >= F.col("f") * ABSORBED_PERCENT, F.lit(False))


def _without_absorbed(candidates: DataFrame) -> DataFrame:
    """Drop phrases of two words that lie in a phrase of three which makes up half of them or more."""
    words = F.split("phrase", " ")
    inner = F.explode(F.array(*[F.concat_ws(" ", words[i], words[i + 1]) for i in (0, 1)]))
    longer = candidates.where("size = 3").select("lang", inner.alias("phrase"), F.col("f").alias("longer"))
    both = candidates.select("lang", "phrase", "size", "f", F.lit(None).cast("long").alias("longer")).unionByName(longer, allowMissingColumns=True)
    both = both.groupBy("lang", "phrase").agg(F.max("size").alias("size"), F.max("f").alias("f"), F.max("longer").alias("longer"))
    return both.where(~_absorbed(both)).drop("longer")


def _scored(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    """Add l, r and score of each phrase's lowest-scoring cut; among equals, of the first."""
    words = F.split("phrase", " ")
    cuts = [F.array(*[F.struct(F.lit(k).alias("k"), F.lit(side).alias("side"), F.array_join(part, " ").alias("part"))
                      for side, part in (("l", F.slice(words, 1, k)), ("r", F.slice(words, k + 1, 2)))]) for k in (1, 2)]
    parts = candidates.select("lang", "phrase", "size", "f", F.explode(F.when(F.col("size") == 2, cuts[0]).otherwise(F.concat(*cuts))).alias("cut"))
    parts = parts.select("lang", "phrase", F.col("f").alias("a"), F.col("cut.k").alias("k"), F.col("cut.side").alias("side"), F.col("cut.part").alias("part"))
    known = counts.where("size > 0").select("lang", F.col("phrase").alias("part"), "f")
    found = look_up(parts, known, ["lang", "part"], "f", F.col("phrase"))
    cut = found.groupBy("lang", "phrase", "a", "k").agg(*[F.max(F.when(F.col("side") == s, F.col("f"))).alias(s) for s in "lr"])
    # Exact at any size: the products are decimals of 38 digits.
    score = F.expr(f"({SCORE_UNIT}BD * cast(a as decimal(16,0)) * cast(a as decimal(16,0))) div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))")
    best = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("best")
    return cut.groupBy("lang", "phrase", "a").agg(best).select("lang", "phrase", "a", "best.l", "best.r", "best.score")


def collocations(spark: SparkSession, docs: DataFrame, most: int, support: int = SUPPORT, shards: int = SHARDS, filter_bits: int = FILTER_BITS) -> DataFrame:
    """The ``most`` best phrases of two or three words per language of ``docs`` (lang, text).

    Columns: lang, rank, phrase, a (its occurrences), l and r (those of its two parts), n (words of
    the language) and score (a * a / (l * r) in millionths).  Pieces end at ``.,;:!?`` and line ends, and phrases lie within them.
    Null texts are empty, a null language is ``und``.  A language without frequent phrases has no rows.
    """
    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"), F.col("text").cast("string").alias("text"))
    counts = stored(phrase_counts(spark, texts, support, shards, filter_bits), "phrase-counts")
    scored = _scored(_without_absorbed(counts.where("size > 1")), counts)
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    deal = F.pmod(F.xxhash64("phrase"), F.lit(64))  # no task ranks all phrases of a common language
    first = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang", deal).orderBy(*order))).where(F.col("rank") <= most)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= most)
    totals = counts.where("size = 0").select("lang", F.col("f").alias("n"))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
