"""Drop republished copies from a topic stream, keeping each payload's first copy.

Payloads are keyed by their SHA-256 digest; per digest the state keeps the
earliest copy (broker timestamp, then partition, then offset).  Because a copy
arriving in a later micro-batch can still be earlier, the result is kept as a
change table and each digest resolves to its minimum copy when read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidlake.entities import Entity
from vidlake.functions.codec import decode_records
from vidlake.sources.topic import subscribe
from vidlake.streaming.state import BATCHES_A_SNAPSHOT, compact, version_writer, versions

FIRST_SCHEMA = "digest string, first struct<timestamp: timestamp, partition: int, offset: bigint, value: binary>"


def first_copies(stream: DataFrame) -> DataFrame:
    rows = stream.where(F.col("value").isNotNull() & (F.length("value") > 0))
    return rows.groupBy(F.sha2("value", 256).alias("digest")).agg(
        F.min(F.struct("timestamp", "partition", "offset", "value")).alias("first")
    )


def update_distinct_payloads(
    spark: SparkSession, entity: Entity, topic_path: str | None, output_path: str, checkpoint_path: str,
    kind: str = "file", batches_a_snapshot: int = BATCHES_A_SNAPSHOT, **source_options,
) -> DataFrame:
    """Consume new messages of the entity's topic and return every distinct payload, decoded."""
    stream = subscribe(spark, entity.topic, path=topic_path, kind=kind, **source_options)
    query = (
        first_copies(stream).writeStream.outputMode("update")
        .foreachBatch(version_writer(output_path))
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    compact(spark, output_path, FIRST_SCHEMA, earliest, batches_a_snapshot)
    return distinct_payloads(spark, entity, output_path)


def earliest(rows: DataFrame) -> DataFrame:
    """Resolve versions to each payload's earliest copy."""
    return rows.groupBy("digest").agg(F.min("first").alias("first"), F.max("batch_id").alias("batch_id"))


def distinct_payloads(spark: SparkSession, entity: Entity, output_path: str) -> DataFrame:
    """Every distinct payload seen so far, from its earliest copy, decoded."""
    firsts = earliest(versions(spark, output_path, FIRST_SCHEMA)).select("first.*")
    return decode_records(firsts, entity, keep=("partition", "offset"))
