"""Catching up after an outage: all waiting messages, each under the day it was sent.

The daily load stamps what it reads with the day of the run.  After missed days that would
file their messages under the wrong date, so here a message's load day is its broker day.
One drain of a topic lands all waiting days, and one write publishes all days that changed.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidlake.entities import CHANNEL, COMMENT, VIDEO, Entity
from vidlake.plans.layout import Layout
from vidlake.session import path_exists
from vidlake.sources.changes import changed_days, log_processed
from vidlake.sources.lake import load_day, read_lake
from vidlake.sources.warehouse import ensure_database, ensure_table, write_days
from vidlake.streaming.load import load_messages

ENTITIES = (CHANNEL, VIDEO, COMMENT)


def load_backlog(spark: SparkSession, entity: Entity, layout: Layout, topic_path: str | None = None) -> None:
    """Land all messages that wait on the entity's topic in its lake, by broker day.

    ``topic_path`` replaces the layout's file topic; a Kafka topic is read if the layout names servers.
    """
    load_messages(spark, entity, None, topic_path or layout.topic(entity), layout.lake(entity), layout.checkpoint(entity), **layout.read_options)


def publish_changed_days(spark: SparkSession, entity: Entity, layout: Layout) -> list[date]:
    """Replace each day of the catalog table whose lake files changed since it was published; return those days."""
    ensure_database(spark, layout.database, layout.database_location)
    name = ensure_table(spark, layout.database, entity.table, entity, layout.warehouse(entity))
    if not path_exists(spark, layout.lake(entity)):
        return []
    lake = read_lake(spark, layout.lake(entity), entity)
    changed = changed_days(spark, lake, layout.published_log, entity.name)
    if changed:
        write_days(spark, lake, name, entity, changed)
        log_processed(spark, layout.published_log, entity.name, changed)
    return list(changed)


def catch_up(spark: SparkSession, layout: Layout, topic_path: str | None = None, entities: Iterable[Entity] = ENTITIES) -> None:
    """Load and publish every waiting day of all topics.  A run that was stopped anywhere is completed by the next."""
    for entity in entities:
        load_backlog(spark, entity, layout, topic_path)
        publish_changed_days(spark, entity, layout)


def published_messages(spark: SparkSession, layout: Layout) -> DataFrame:
    """All rows of the three published tables under common columns."""
    out = None
    for entity in ENTITIES:
        def column(name: str, kind: str = "string", source: str | None = None):
            held = (source or name) in entity.fields
            return (F.col(source or name) if held else F.lit(None)).cast(kind).alias(name)

        rows = spark.table(f"`{layout.database}`.`{entity.table}`").select(
            F.lit(entity.name).alias("entity"), load_day().alias("load_date"), column("channel_id"), column("video_id"), column("comment_id"),
            column("text", source="text" if entity is COMMENT else "title"), column("published_at", "timestamp"),
            column("view_count", "bigint"), column("like_count", "bigint"))
        out = rows if out is None else out.unionByName(rows)
    return out
