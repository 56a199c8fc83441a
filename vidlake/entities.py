"""The three entities that flow from the API to the warehouse.

One description per entity drives the whole path: which fields a message
carries, which of them are counters, how the lake and warehouse rows look, the
topic it travels on and the catalog table it is published to.  The load, publish
and profiling code is written once against these descriptions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

PARTITION_COLUMNS = ("year", "month", "day")


@dataclass(frozen=True)
class Entity:
    name: str
    topic: str
    table: str
    fields: tuple[str, ...]          # message fields, in stored order
    counters: tuple[str, ...]        # message fields that hold counters
    timestamps: tuple[str, ...]      # ISO-8601 instants
    days: tuple[str, ...]            # 'YYYY-MM-DD' dates stored as midnight UTC
    key: str                         # the field that identifies a record
    record_day: str                  # lake column whose UTC day is the record's own day

    @property
    def message_schema(self) -> T.StructType:
        """All fields as strings: counters and instants are parsed after decoding."""
        return T.StructType([T.StructField(f, T.StringType()) for f in self.fields])

    def column_type(self, field: str) -> T.DataType:
        if field in self.counters:
            return T.LongType()
        if field in self.timestamps or field in self.days:
            return T.TimestampType()
        return T.StringType()

    @property
    def record_schema(self) -> T.StructType:
        """Typed columns of a lake row, without the load partition columns."""
        return T.StructType([T.StructField(f, self.column_type(f)) for f in self.fields])

    @property
    def lake_schema(self) -> T.StructType:
        parts = [T.StructField(p, T.IntegerType()) for p in PARTITION_COLUMNS]
        return T.StructType(list(self.record_schema.fields) + parts)

    @property
    def lake_columns(self) -> list[str]:
        return list(self.fields) + list(PARTITION_COLUMNS)


CHANNEL = Entity(
    name="channel",
    topic="channel_stats",
    table="channel_data_analytics",
    fields=("channel_id", "title", "description", "published_at", "country",
            "view_count", "subscriber_count", "video_count", "date"),
    counters=("view_count", "subscriber_count", "video_count"),
    timestamps=("published_at",),
    days=("date",),
    key="channel_id",
    record_day="date",
)

VIDEO = Entity(
    name="video",
    topic="video_stats",
    table="video_data_analytics",
    fields=("channel_id", "video_id", "title", "description", "published_at",
            "view_count", "like_count", "comment_count", "date"),
    counters=("view_count", "like_count", "comment_count"),
    timestamps=("published_at",),
    days=("date",),
    key="video_id",
    record_day="date",
)

COMMENT = Entity(
    name="comment",
    topic="comment_feed",
    table="comment_data_analytics",
    fields=("channel_id", "video_id", "comment_id", "text", "author",
            "published_at", "like_count"),
    counters=("like_count",),
    timestamps=("published_at",),
    days=(),
    key="comment_id",
    record_day="published_at",
)

ENTITIES = {e.name: e for e in (CHANNEL, VIDEO, COMMENT)}
BY_TOPIC = {e.topic: e for e in (CHANNEL, VIDEO, COMMENT)}
