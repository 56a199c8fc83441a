"""Token-id files with random access: directly addressable codes.

A file is a Parquet table of segments in corpus order.  A segment holds whole
documents; its ids are cut into chunks of 8 bits, lowest first.  Level 0 has the
first chunk of every id, and each next level only those of ids that go on, as a
bitmap beside each level says.  A rank directory counts the bitmap's ones before
each block, so the place of one id's next chunk is found without decoding others.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vidlake.llm.tokenizing import text_encoder, with_end
from vidlake.llm.words import chunks

CHUNK_BITS = 8
RANK_BLOCK_BYTES = 64

SEGMENT_SCHEMA = (
    "part int, segment int, part_start long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, "
    "levels array<struct<chunks: binary, more: binary, ranks: binary>>"
)
_LEVEL = pa.struct([("chunks", pa.binary()), ("more", pa.binary()), ("ranks", pa.binary())])


def pack_ids(ids: np.ndarray) -> list[dict[str, bytes]]:
    """Split ids into chunk levels with continuation bitmaps and rank directories."""
    levels, rest = [], ids.astype(np.uint32)
    while len(rest) or not levels:
        higher = rest >> CHUNK_BITS
        more = np.packbits(higher > 0, bitorder="little")
        ones = np.add.reduceat(np.bitwise_count(more).astype(np.uint32), np.arange(0, len(more), RANK_BLOCK_BYTES)) if len(more) else np.empty(0, np.uint32)
        ranks = np.cumsum(ones, dtype=np.uint32) - ones
        levels.append({"chunks": rest.astype(np.uint8).tobytes(), "more": more.tobytes(), "ranks": ranks.astype("<u4").tobytes()})
        rest = higher[higher > 0]
    return levels


def unpack_ids(levels: list[dict[str, bytes]]) -> np.ndarray:
    """All ids of a segment."""
    ids = np.frombuffer(levels[0]["chunks"], np.uint8).astype(np.uint32)
    places = np.arange(len(ids))
    for depth, level in enumerate(levels[1:], 1):
        above = levels[depth - 1]["more"]
        places = places[np.unpackbits(np.frombuffer(above, np.uint8), count=len(places), bitorder="little").astype(bool)]
        ids[places] |= np.frombuffer(level["chunks"], np.uint8).astype(np.uint32) << (CHUNK_BITS * depth)
    return ids


def id_at(levels: list[dict[str, bytes]], place: int) -> int:
    """One id of a segment, read from one chunk a level."""
    value = 0
    for depth, level in enumerate(levels):
        value |= level["chunks"][place] << (CHUNK_BITS * depth)
        byte, bit = divmod(place, 8)
        if not level["more"][byte] >> bit & 1:
            break
        block = byte // RANK_BLOCK_BYTES
        before = int.from_bytes(level["more"][block * RANK_BLOCK_BYTES : byte], "little").bit_count()
        before += (level["more"][byte] & ((1 << bit) - 1)).bit_count()
        place = int.from_bytes(level["ranks"][4 * block : 4 * block + 4], "little") + before
    return value


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int) -> None:
    """Encode ``docs`` (doc_id, text) in ascending doc_id order into a new folder.

    Each document ends with ``end_id``; a null text is empty and has that id alone.
    Rows without a doc_id come first, and rows that share one stand side by side.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, written = text_encoder(tokenizer_path), TaskContext.get().partitionId(), 0
        for number, chunk in enumerate(chunks(batches, "text")):
            ids, starts = with_end(*encoder.encode(chunk.column("text")), end_id)
            columns = [[part], [number], [written], [len(ids)], [chunk.column("doc_id").to_pylist()], [np.diff(starts)]]
            types = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64())]
            arrays = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
            names = ["part", "segment", "part_start", "n_tokens", "doc_ids", "doc_tokens", "levels"]
            yield pa.RecordBatch.from_arrays([*arrays, pa.array([pack_ids(ids)], pa.list_(_LEVEL))], names)
            written += len(ids)

    ordered = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
        .withColumn("tie", F.xxhash64("text"))
        .repartitionByRange("doc_id", "tie")
        .sortWithinPartitions("doc_id", "tie")
        .select("doc_id", "text")
    )
    ordered.mapInArrow(encode, SEGMENT_SCHEMA).write.parquet(path)


def read_segments(spark: SparkSession, path: str) -> DataFrame:
    """Segments with ``start``, the number of ids in the corpus before each."""
    segments = spark.read.schema(SEGMENT_SCHEMA).parquet(path)
    # One short row for each task of the write, so the offsets are small whatever the corpus.
    parts = segments.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    before = F.coalesce(F.sum("total").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = parts.select("part", before.alias("part_offset"))
    return segments.join(F.broadcast(offsets), "part").withColumn("start", F.col("part_offset") + F.col("part_start")).drop("part_offset")


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the files: doc_id, start, n_tokens and ids_crc32, the unsigned CRC-32 of its ids as little-endian 32-bit integers."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack_ids(row["levels"]).astype("<u4")
                lengths = np.array(row["doc_tokens"], np.int64)
                ends = np.cumsum(lengths)
                sums = [zlib.crc32(ids[e - n : e]) for e, n in zip(ends.tolist(), lengths.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + ends - lengths), pa.array(lengths), pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    wanted = read_segments(spark, path).select("start", "doc_ids", "doc_tokens", "levels")
    return wanted.mapInArrow(digest, "doc_id long, start long, n_tokens long, ids_crc32 long")


def read_tokens(spark: SparkSession, path: str, places: DataFrame) -> DataFrame:
    """Ids at single places of the corpus: ``places`` (place) gives (place, token_id).

    Places are matched to segments by range; only the segments that hold one are
    opened, and each id is looked up by itself.  Null places and those outside the
    corpus have no row.
    """

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                found = [id_at(row["levels"], p - row["start"]) for p in row["places"]]
                yield pa.RecordBatch.from_arrays([pa.array(row["places"], pa.int64()), pa.array(found, pa.int64())], ["place", "token_id"])

    segments = read_segments(spark, path).where("n_tokens > 0")
    # Segments and places meet in blocks of places, so no range join is needed.
    block = F.expr("start div 16777216")
    asked = places.select(F.col("place").cast("long").alias("place")).where("place is not null").distinct()
    spans = segments.select("start", "n_tokens", F.explode(F.sequence(block, F.expr("(start + n_tokens - 1) div 16777216"))).alias("block"))
    hits = asked.withColumn("block", F.expr("place div 16777216")).join(spans, "block").where("place >= start and place < start + n_tokens")
    wanted = hits.groupBy("start").agg(F.collect_list("place").alias("places"))
    return segments.select("start", "levels").join(wanted, "start").mapInArrow(look_up, "place long, token_id long")
