"""Checks on the message topic: quality, lost offsets, republished payloads, backlog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vidlake.entities import BY_TOPIC
from vidlake.functions.codec import is_json_object, message_text
from vidlake.functions.parsing import is_integer_text, parse_day_text, parse_iso_utc, utc_day

_FIELDS = T.MapType(T.StringType(), T.StringType())


def _decoded(messages: DataFrame) -> DataFrame:
    text = message_text("value")
    return messages.select(
        "*",
        utc_day("timestamp").alias("broker_date"),
        is_json_object(text).alias("_decodable"),
        F.from_json(text, _FIELDS).alias("_fields"),
    )


def _id_field() -> F.Column:
    expr = None
    for topic, entity in BY_TOPIC.items():
        branch = F.when(F.col("topic") == topic, F.col("_fields")[entity.key])
        expr = branch if expr is None else expr.when(F.col("topic") == topic, F.col("_fields")[entity.key])
    return expr


def _is_text(field: str) -> Column:
    """Whether a message holds a field as text, not as a number or anything else."""
    value = F.try_variant_get(F.try_parse_json(message_text()), f"$.{field}", "variant")
    return F.coalesce(F.schema_of_variant(value) == "STRING", F.lit(False))


def message_quality_report(messages: DataFrame) -> DataFrame:
    """Per topic and broker day: undecodable messages, missing ids, bad instants and counters."""
    rows = _decoded(messages)
    decodable = F.col("_decodable")
    published = F.col("_fields")["published_at"]
    bad_counter = F.exists(
        F.map_entries("_fields"),
        lambda e: e["key"].endswith("_count") & e["value"].isNotNull() & ~is_integer_text(e["value"]),
    )
    return rows.groupBy("topic", "broker_date").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(~decodable).alias("undecodable"),
        F.count_if(decodable & _id_field().isNull()).alias("missing_id"),
        F.count_if(decodable & published.isNotNull() & parse_iso_utc(published).isNull() & _is_text("published_at")).alias("bad_published_at"),
        F.count_if(decodable & F.coalesce(bad_counter, F.lit(False))).alias("bad_counter"),
    )


def offset_gap_report(messages: DataFrame, bucket_bits: int = 16) -> DataFrame:
    """Maximal runs of absent offsets inside each topic partition.

    Offsets are bucketed into ranges of 2^bucket_bits: gaps inside a bucket come
    from a window over that bucket alone, gaps between buckets from a window over
    one summary row per bucket.  A partition with billions of offsets is thus
    spread over many tasks instead of one.
    """
    offsets = messages.select("topic", "partition", "offset").distinct()
    offsets = offsets.withColumn("_bucket", F.shiftright("offset", bucket_bits))
    in_bucket = Window.partitionBy("topic", "partition", "_bucket").orderBy("offset")
    inner = offsets.withColumn("_prev", F.lag("offset").over(in_bucket)).where(
        F.col("offset") - F.col("_prev") > 1
    ).select("topic", "partition", (F.col("_prev") + 1).alias("gap_start"), (F.col("offset") - 1).alias("gap_end"))
    buckets = offsets.groupBy("topic", "partition", "_bucket").agg(
        F.min("offset").alias("_lo"), F.max("offset").alias("_hi")
    )
    across = Window.partitionBy("topic", "partition").orderBy("_bucket")
    between = buckets.withColumn("_prev_hi", F.lag("_hi").over(across)).where(
        F.col("_lo") - F.col("_prev_hi") > 1
    ).select("topic", "partition", (F.col("_prev_hi") + 1).alias("gap_start"), (F.col("_lo") - 1).alias("gap_end"))
    gaps = inner.unionByName(between)
    return gaps.withColumn("missing", F.col("gap_end") - F.col("gap_start") + 1)


def republished_messages(messages: DataFrame) -> DataFrame:
    """Byte-identical payloads published two or more times on one topic."""
    rows = messages.where(F.col("value").isNotNull() & (F.length("value") > 0))
    # Equal payloads meet by their digest, so payloads themselves are never shuffled.
    groups = rows.groupBy("topic", F.sha2("value", 256).alias("_digest")).agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(F.struct("timestamp", "partition", "offset")).alias("_first"),
        F.max("timestamp").alias("last_timestamp"),
    )
    return groups.where(F.col("copies") >= 2).select(
        "topic", F.col("_first.partition").alias("first_partition"), F.col("_first.offset").alias("first_offset"),
        "copies", "last_timestamp",
    )


def record_day() -> F.Column:
    """The day a decoded message describes: its 'date' for snapshots, posting day for comments."""
    fields = F.col("_fields")
    return (
        F.when(F.col("topic") == "comment_feed", utc_day(parse_iso_utc(fields["published_at"])))
        .when(F.col("topic").isin("channel_stats", "video_stats"), parse_day_text(fields["date"]))
    )


def topic_backlog_by_day(messages: DataFrame) -> DataFrame:
    """Per topic and broker day: messages describing an earlier day and the largest lag."""
    rows = _decoded(messages).withColumn("_record_day", record_day())
    lag = F.datediff("broker_date", "_record_day")
    late = F.coalesce(F.col("_record_day") < F.col("broker_date"), F.lit(False))
    return rows.groupBy("topic", "broker_date").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(late).alias("late"),
        F.max(F.when(late, lag)).cast("int").alias("max_lag_days"),
    )
