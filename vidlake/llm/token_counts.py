"""Token counts of documents in flat token files that have no index.

A flat file is a run of token ids, cut into blocks of equal size wherever that
falls; only the end-of-document id tells documents apart.  Each block is searched
for that id on its own, and running sums over the blocks join what a cut parted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vidlake.llm.tokenizing import text_encoder, with_end
from vidlake.llm.words import chunks

BLOCK_IDS = 1 << 19
FILES = "part int, block int, ids binary, doc_ids array<long>, kind string"
ID_TYPE = "<u2"  # holds vocabularies of up to 65,536 ids


def write_flat_tokens(docs: DataFrame, path: str, tokenizer_path: str, end_id: int, block_ids: int = BLOCK_IDS) -> None:
    """Write the ids of ``docs`` (doc_id, text) below ``path``, each text followed by ``end_id``.

    ``kind=tokens`` has the flat files as numbered blocks of 16-bit ids, one file for
    each part of the input, in its order; ``kind=order`` lists each part's doc_ids in
    the same order.  Null texts are empty.  Strings of special tokens in a text are
    encoded as ordinary text, so that no text can hold the end id by itself.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = text_encoder(tokenizer_path, plain_specials=True), TaskContext.get().partitionId()
        if encoder.tokenizer.get_vocab_size() > 1 << 16:
            raise ValueError("flat token files hold 16-bit ids; this tokenizer has more")

        def row(kind: str, number: int, ids: bytes | None, doc_ids: list | None) -> pa.RecordBatch:
            arrays = [pa.array([part], pa.int32()), pa.array([number], pa.int32()), pa.array([ids], pa.binary())]
            return pa.RecordBatch.from_arrays([*arrays, pa.array([doc_ids], pa.list_(pa.int64())), pa.array([kind])], ["part", "block", "ids", "doc_ids", "kind"])

        left, block, number = np.empty(0, ID_TYPE), 0, 0
        for chunk in chunks(batches, "text"):
            ids, _ = with_end(*encoder.encode(chunk.column("text")), end_id)
            left = np.concatenate((left, ids.astype(ID_TYPE)))
            whole = len(left) // block_ids * block_ids
            for start in range(0, whole, block_ids):
                yield row("tokens", block, left[start : start + block_ids].tobytes(), None)
                block += 1
            left = left[whole:]
            yield row("order", number, None, chunk.column("doc_id").to_pylist())
            number += 1
        if len(left):
            yield row("tokens", block, left.tobytes(), None)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    encoded = rows.mapInArrow(encode, FILES)
    encoded.write.partitionBy("kind").option("compression", "zstd").parquet(path)


def count_documents(blocks: DataFrame, end_id: int) -> DataFrame:
    """Find the documents of flat files from their ``blocks`` (part, block, ids).

    One row per document: part, place (0, 1, ... within the part), start (ids of the
    part before it) and n_tokens, which leaves out the end id.  Ids behind a part's
    last end id belong to no document.
    """

    def find_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.frombuffer(ids.as_buffer(), ID_TYPE) for ids in batch.column("ids")]
            ends = pa.array([np.flatnonzero(ids == end_id) for ids in found], pa.list_(pa.int64()))
            sizes = pa.array([len(ids) for ids in found], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("part"), batch.column("block"), sizes, ends], ["part", "block", "size", "ends"])

    found = blocks.select("part", "block", "ids").mapInArrow(find_ends, "part int, block int, size long, ends array<long>")
    earlier = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    found = found.withColumn("offset", F.coalesce(F.sum("size").over(earlier), F.lit(0)))
    last = F.when(F.size("ends") > 0, F.col("offset") + F.element_at("ends", -1) + 1)
    found = found.withColumn("last", last)
    found = found.select(
        "part",
        "ends",
        "offset",
        F.coalesce(F.max("last").over(earlier), F.lit(0)).alias("open"),
        F.coalesce(F.sum(F.size("ends")).over(earlier), F.lit(0)).alias("before"),
    )
    each = found.select("part", "offset", "open", "before", "ends", F.posexplode("ends").alias("k", "end"))
    start = F.when(F.col("k") == 0, F.col("open")).otherwise(F.col("offset") + F.expr("ends[k - 1]") + 1)
    return each.select("part", (F.col("before") + F.col("k")).alias("place"), start.alias("start"), (F.col("offset") + F.col("end") - start).alias("n_tokens"))


def document_token_counts(spark: SparkSession, path: str, end_id: int) -> DataFrame:
    """Per document below ``path`` (see ``write_flat_tokens``): doc_id, part, place, start and n_tokens."""
    files = spark.read.schema(FILES).parquet(path)
    counted = count_documents(files.where("kind = 'tokens'"), end_id)
    earlier = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    order = files.where("kind = 'order'").select("part", "block", "doc_ids")
    order = order.withColumn("before", F.coalesce(F.sum(F.size("doc_ids")).over(earlier), F.lit(0)))
    order = order.select("part", "before", F.posexplode("doc_ids").alias("k", "doc_id")).select("part", (F.col("before") + F.col("k")).alias("place"), "doc_id")
    return counted.join(order, ["part", "place"]).select("doc_id", "part", "place", "start", "n_tokens")
