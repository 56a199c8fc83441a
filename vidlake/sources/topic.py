"""Message topics: publishing records and subscribing to them.

A topic is either a Kafka topic or a *file topic*: a folder (or one Parquet
file) of records shaped like the rows a Kafka consumer sees — ``topic``,
``partition``, ``offset``, ``timestamp``, ``timestamp_type``, ``key``,
``value``.  File topics need no broker, which makes every stage testable
offline; Kafka is selected with ``kind="kafka"``.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vidlake.functions.codec import encode_json
from vidlake.functions.parsing import utc_midnight
from vidlake.session import path_exists

TOPIC_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestamp_type", T.IntegerType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def _stream_path(spark: SparkSession, path: str) -> str:
    """The file stream source needs a folder or a glob; a single file becomes a glob."""
    if _is_file(spark, path):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_topic(spark: SparkSession, path: str, topic: str | None = None) -> DataFrame:
    """Batch read of a file topic, optionally narrowed to one topic name."""
    df = spark.read.schema(TOPIC_SCHEMA).parquet(path)
    return df.where(F.col("topic") == topic) if topic else df


def subscribe(
    spark: SparkSession,
    topic: str,
    path: str | None = None,
    kind: str = "file",
    bootstrap_servers: str | None = None,
    starting_offsets: str = "earliest",
    fail_on_data_loss: bool = False,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the messages of one topic.

    For Kafka, the first run starts at ``starting_offsets`` (``earliest`` by
    default, so the first day's messages are not skipped) and expired offsets
    are tolerated unless ``fail_on_data_loss``.  A file topic starts at its
    first file; the stream checkpoint remembers which files were read.
    """
    if kind == "kafka":
        return (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", topic)
            .option("startingOffsets", starting_offsets)
            .option("failOnDataLoss", str(fail_on_data_loss).lower())
            .load()
        )
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_stream_path(spark, path)).where(F.col("topic") == topic)


def next_offset(spark: SparkSession, path: str, topic: str) -> int:
    """The first offset that no message of a file topic has yet."""
    if not path_exists(spark, path):
        return 0
    last = read_topic(spark, path, topic).agg(F.max("offset")).first()[0]
    return 0 if last is None else last + 1


def as_messages(values: DataFrame, topic: str, published: date | None = None, first_offset: int = 0) -> DataFrame:
    """Encoded records (a ``value`` column) as keyless messages in topic-row shape.

    Each partition's offsets count up from ``first_offset``.  The message time is
    00:00 UTC of the ``published`` day, so publishing never reads a clock and a
    day published in two attempts carries one time.
    """
    stamp = utc_midnight(published) if published else F.lit(None).cast("timestamp")
    return values.select(
        F.lit(topic).alias("topic"),
        F.spark_partition_id().alias("partition"),
        # The id's lower 33 bits number the rows of a partition.
        (F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) + F.lit(first_offset)).alias("offset"),
        stamp.alias("timestamp"),
        F.lit(1).alias("timestamp_type"),
        F.lit(None).cast("binary").alias("key"),
        "value",
    )


def is_published(spark: SparkSession, path: str, run_date: date) -> bool:
    """Whether the publish log in the topic's folder says that run_date is complete."""
    if not path_exists(spark, f"{path}/_publish_log"):
        return False
    log = spark.read.parquet(f"{path}/_publish_log")
    return log.where(F.col("run_date") == F.lit(run_date)).limit(1).count() > 0


def _not_yet_sent(values: DataFrame, path: str, topic: str, run_date: date) -> DataFrame | None:
    """The values that an attempt stopped before its log entry did not write, or None; repeats count."""
    spark = values.sparkSession
    if not path_exists(spark, path):
        return values
    sent = read_topic(spark, path, topic).where(F.col("timestamp") == utc_midnight(run_date)).select("value")
    if sent.isEmpty():
        return values
    missing = values.exceptAll(sent)
    return None if missing.isEmpty() else missing


def publish(
    records: DataFrame,
    topic: str,
    fields: list[str],
    path: str,
    run_date: date | None = None,
    kind: str = "file",
    bootstrap_servers: str | None = None,
) -> bool:
    """Publish each record as one keyless JSON message; False if all of run_date's were there.

    A publish log below ``path`` names the complete days, for Kafka topics too, so
    running an extract again does not send the day twice.  A file topic that holds
    part of a day, because an attempt was stopped, gets only the missing messages.
    A Kafka topic gets the whole day again in that case: at least once.
    """
    spark = records.sparkSession
    if run_date is not None and is_published(spark, path, run_date):
        return False
    values = records.select(encode_json(fields).alias("value"))
    if kind == "kafka":
        (values.write.format("kafka")
         .option("kafka.bootstrap.servers", bootstrap_servers)
         .option("topic", topic).save())
    else:
        if run_date is not None:
            values = _not_yet_sent(values, path, topic, run_date)
        if values is not None:
            # New files land directly in the topic folder, where a file stream finds them;
            # the log folder starts with '_' so readers of the topic skip it.
            messages = as_messages(values, topic, run_date, next_offset(spark, path, topic))
            messages.write.mode("append").parquet(path)
    if run_date is not None:
        (spark.createDataFrame([(run_date,)], "run_date date")
         .write.mode("append").parquet(f"{path}/_publish_log"))
    return values is not None
