"""User-written SQL over the published channel, video and comment tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vidlake.entities import CHANNEL, COMMENT, ENTITIES, VIDEO
from vidlake.plans.layout import Layout
from vidlake.sources.warehouse import ensure_database, ensure_table, query, write_lake

# Example report: per channel, its latest subscriber count, videos seen and
# comments stored since a given day.  Each table is aggregated before the join.
CHANNEL_ACTIVITY_SQL = f"""
WITH channels AS (
  SELECT channel_id, max_by(subscriber_count, date) AS subscribers
  FROM {CHANNEL.table} WHERE channel_id IS NOT NULL GROUP BY channel_id
), videos AS (
  SELECT channel_id, count(DISTINCT video_id) AS videos, max(view_count) AS max_views
  FROM {VIDEO.table} WHERE channel_id IS NOT NULL AND date >= :since GROUP BY channel_id
), comments AS (
  SELECT channel_id, count(*) AS comments, count(DISTINCT lower(trim(author))) AS commenters
  FROM {COMMENT.table} WHERE channel_id IS NOT NULL AND published_at >= :since GROUP BY channel_id
)
SELECT coalesce(c.channel_id, v.channel_id, m.channel_id) AS channel_id,
       c.subscribers, coalesce(v.videos, 0) AS videos, v.max_views,
       coalesce(m.comments, 0) AS comments, coalesce(m.commenters, 0) AS commenters
FROM channels c
FULL OUTER JOIN videos v ON v.channel_id = c.channel_id
FULL OUTER JOIN comments m ON m.channel_id = coalesce(c.channel_id, v.channel_id)
"""


def run_sql(spark: SparkSession, text: str, layout: Layout, args: dict | None = None) -> DataFrame:
    """Run SQL with named parameters over a deployment's published tables."""
    published_tables(spark, layout)
    return query(spark, text, args, layout.database)


def published_tables(spark: SparkSession, layout: Layout) -> dict[str, str]:
    """Full table name per entity; tables that the session's catalog does not know yet are registered."""
    ensure_database(spark, layout.database, layout.database_location)
    return {e.name: ensure_table(spark, layout.database, e.table, e, layout.warehouse(e)) for e in (CHANNEL, VIDEO, COMMENT)}


def publish_lakes(spark: SparkSession, lakes: dict[str, DataFrame], layout: Layout) -> None:
    """Fill new published tables with all load days of the lakes, named by entity."""
    tables = published_tables(spark, layout)
    for name, lake in lakes.items():
        write_lake(spark, lake, tables[name], ENTITIES[name])
