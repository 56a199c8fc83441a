"""Running comment and commenter counts per video and posting day, from the topic.

Each comment message contributes two facts: its comment id and its author key.
Facts are de-duplicated in the state store (keyed by the whole fact, so a hot
video's facts spread over all state partitions), and the surviving new facts
are counted per (video_id, posted_date).  Republished copies therefore count
once, and late messages still count because no watermark drops them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidlake.entities import COMMENT
from vidlake.functions.codec import decode_records
from vidlake.functions.parsing import author_key, has_author_key, utc_day
from vidlake.sources.topic import subscribe
from vidlake.streaming.state import BATCHES_A_SNAPSHOT, compact, latest, version_writer, versions

KEYS = ["video_id", "posted_date"]
SCHEMA = "video_id string, posted_date date, comments bigint, authors bigint"


def running_counts(stream: DataFrame) -> DataFrame:
    rows = decode_records(stream, COMMENT).where(
        F.col("video_id").isNotNull() & F.col("comment_id").isNotNull() & F.col("published_at").isNotNull()
    ).withColumn("posted_date", utc_day("published_at"))
    both = F.array(
        F.struct(F.lit("comment").alias("kind"), F.col("comment_id").alias("fact")),
        F.struct(F.lit("author").alias("kind"), author_key("author").alias("fact")),
    )
    facts = rows.select(*KEYS, F.inline(both)).where(
        (F.col("kind") == "comment") | has_author_key("fact")
    ).dropDuplicates([*KEYS, "kind", "fact"])
    return facts.groupBy(*KEYS).agg(
        F.count_if(F.col("kind") == "comment").alias("comments"),
        F.count_if(F.col("kind") == "author").alias("authors"),
    )


def update_comment_counts(
    spark: SparkSession, topic_path: str | None, output_path: str, checkpoint_path: str, kind: str = "file",
    batches_a_snapshot: int = BATCHES_A_SNAPSHOT, **source_options,
) -> DataFrame:
    """Consume new comment messages, update the counts, and return the current counts."""
    stream = subscribe(spark, COMMENT.topic, path=topic_path, kind=kind, **source_options)
    query = (
        running_counts(stream).writeStream.outputMode("update")
        .foreachBatch(version_writer(output_path))
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    compact(spark, output_path, SCHEMA, latest(KEYS), batches_a_snapshot)
    return current_counts(spark, output_path)


def current_counts(spark: SparkSession, output_path: str) -> DataFrame:
    return latest(KEYS)(versions(spark, output_path, SCHEMA)).select(*KEYS, "comments", "authors")
