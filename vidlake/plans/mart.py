"""The channel reporting mart: a catalog table derived from the published tables.

A refresh looks for load days that changed since the last one.  New days can only change
reports from the earliest date of their records on, so only those are computed again.
A load day that was replaced may have lost records of any date, which takes a full build.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidlake.entities import CHANNEL, COMMENT, VIDEO, Entity
from vidlake.functions.parsing import utc_day
from vidlake.operators.channel_mart import MART_COLUMNS, channel_day_mart, channel_titles
from vidlake.plans.adhoc import published_tables
from vidlake.plans.layout import Layout
from vidlake.session import stored
from vidlake.sources.changes import changed_days, log_processed, processed_versions
from vidlake.sources.lake import load_day
from vidlake.sources.warehouse import overwrite_partitions

MART_TABLE = "channel_day_mart"
SCHEMA = ("channel_id string, title string, subscribers bigint, subscriber_gain bigint, videos bigint, new_videos bigint, "
          "total_views bigint, view_gain bigint, comments bigint, commenters bigint, report_date date")
EVER = date(1000, 1, 1)  # earlier than any record


def mart_name(layout: Layout) -> str:
    return f"`{layout.database}`.`{MART_TABLE}`"


def _ensure_mart(spark: SparkSession, layout: Layout) -> DataFrame:
    spark.sql(f"CREATE TABLE IF NOT EXISTS {mart_name(layout)} ({SCHEMA}) USING parquet PARTITIONED BY (report_date) "
              f"LOCATION '{layout.root}/warehouse/{MART_TABLE}'")
    return spark.table(mart_name(layout))


def _first_date(table: DataFrame, entity: Entity, days: list[date]) -> date | None:
    """Earliest record date that new load days can have an effect on."""
    new = table.where(load_day().isin(days))
    if entity is COMMENT:  # an earlier copy of a comment takes the place of a later one, which may have another date
        new = table.join(new.select("comment_id").distinct(), "comment_id", "left_semi")
    return new.agg(F.min(utc_day(entity.record_day))).first()[0]


def _titled_since(mart: DataFrame, channels: DataFrame) -> date | None:
    """Earliest report of a channel whose title isn't the one reported."""
    other = mart.join(channel_titles(channels).withColumnRenamed("title", "_title"), "channel_id").where(~F.col("title").eqNullSafe(F.col("_title")))
    return other.agg(F.min("report_date")).first()[0]


def refresh_channel_mart(spark: SparkSession, layout: Layout) -> list[date]:
    """Bring the mart up to date with the published tables; return the report dates written.

    Without changed load days nothing is written.  A refresh that was stopped is repeated by the next one.
    """
    names = published_tables(spark, layout)
    mart = _ensure_mart(spark, layout)
    tables, changed, firsts = {}, {}, []
    for entity in (CHANNEL, VIDEO, COMMENT):
        table = tables[entity.name] = spark.table(names[entity.name])
        days = changed[entity.name] = changed_days(spark, table, layout.mart_log, entity.name)
        if days:
            replaced = days.keys() & processed_versions(spark, layout.mart_log, entity.name).keys()
            firsts.append(EVER if replaced else _first_date(table, entity, list(days)))
    if not any(changed.values()):
        return []
    firsts = [d for d in (*firsts, _titled_since(mart, tables["channel"])) if d is not None]
    written: list[date] = []
    if firsts:
        since = min(firsts)
        rows = stored(channel_day_mart(*tables.values(), since=None if since == EVER else since), "channel-mart")
        written = sorted(r[0] for r in rows.select("report_date").distinct().collect())
        before = {r[0] for r in mart.where(F.col("report_date") >= F.lit(since)).select("report_date").distinct().collect()}
        overwrite_partitions(spark, mart_name(layout), rows, ["report_date"])
        for gone in sorted(before - set(written)):
            columns = ", ".join(c for c in mart.columns if c != "report_date")
            spark.sql(f"INSERT OVERWRITE TABLE {mart_name(layout)} PARTITION (report_date = DATE'{gone}') SELECT {columns} FROM {mart_name(layout)} WHERE false")
    for source, versions in changed.items():
        log_processed(spark, layout.mart_log, source, versions)
    return written


def channel_mart(spark: SparkSession, layout: Layout) -> DataFrame:
    return spark.table(mart_name(layout)).select(*MART_COLUMNS)
