"""The three daily jobs: channel snapshots, video snapshots and new comments.

Each job runs the same three stages for one explicit ``run_date`` (UTC):

1. *extract* - flatten that day's landed API pages into message records,
   quarantining incomplete items in a rejects folder, and publish the records
   as JSON messages on the entity's topic (a day already published is skipped);
2. *load* - drain the topic into the date-partitioned lake with a checkpointed
   stream, stamping rows with the load day;
3. *publish* - replace the run_date partition of the catalog table with the
   lake's rows for that day.

Rerunning a day therefore leaves the table unchanged.  Jobs never read a clock.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vidlake.entities import CHANNEL, COMMENT, PARTITION_COLUMNS, VIDEO, Entity
from vidlake.functions.parsing import parse_iso_utc
from vidlake.operators.channels import last_items
from vidlake.operators.comments import RECORD_FIELDS, trim_to_cut, feed_cuts, feed_pages, matching_items
from vidlake.operators.validation import enforce, split_valid
from vidlake.operators.videos import channel_uploads, chosen_video_items, video_id_batches
from vidlake.plans.layout import Layout
from vidlake.plans.publish import publish_day
from vidlake.sources.lake import read_lake
from vidlake.sources.pages import CHANNEL_FIELDS, fields, for_days
from vidlake.sources.day_outputs import write_day_output
from vidlake.sources.topic import is_published, publish
from vidlake.sources.warehouse import ensure_database, ensure_table, table_day, write_day
from vidlake.streaming.load import load_messages

SLICES_PER_DAY = 16  # tasks that a backfill's rows of one day are spread over


def _counter_text(c: str) -> Column:
    """Counter text as sent on the topic; an absent counter is sent as "0"."""
    return F.coalesce(F.col(c), F.lit("0"))


def _set_rejects_aside(rejects: DataFrame, layout: Layout, entity: Entity, run_date: date, strict: bool) -> None:
    enforce(write_day_output(rejects, layout.rejects(entity), run_date), strict)


def _already_published(spark: SparkSession, entity: Entity, layout: Layout, run_date: date) -> bool:
    return is_published(spark, layout.topic(entity), run_date)


def _publish(records: DataFrame, entity: Entity, layout: Layout, run_date: date) -> None:
    publish(records, entity.topic, list(entity.fields), layout.topic(entity), run_date, **layout.topic_options)


def load_day(spark: SparkSession, entity: Entity, layout: Layout, run_date: date) -> None:
    """Drain the entity's topic into its lake, stamped with run_date."""
    load_messages(spark, entity, run_date, layout.topic(entity), layout.lake(entity), layout.checkpoint(entity),
                  **layout.read_options)


def publish_lake_day(spark: SparkSession, entity: Entity, layout: Layout, run_date: date,
                     mode: str = "overwrite") -> DataFrame:
    """Publish the lake's rows loaded on run_date to the catalog table."""
    lake = read_lake(spark, layout.lake(entity), entity)
    return publish_day(spark, lake, entity, run_date, layout.database, layout.warehouse(entity), mode,
                       layout.database_location)


def _finish(spark: SparkSession, entity: Entity, layout: Layout, run_date: date, mode: str) -> DataFrame:
    load_day(spark, entity, layout, run_date)
    return publish_lake_day(spark, entity, layout, run_date, mode)


def channel_records(channel_pages: DataFrame, run_date: date) -> tuple[DataFrame, DataFrame]:
    """(message records, rejected items) of run_date's channel pages.

    Each request keeps its last returned item, as the collector's loop overwrites
    earlier ones; an item lacking a required field is rejected.
    """
    wanted = fields(CHANNEL_FIELDS, "id", "title", "description", "publishedAt", "country",
                    "viewCount", "subscriberCount", "videoCount")
    last = last_items(for_days(channel_pages, run_date, run_date), wanted)
    valid, rejects = split_valid(last, "channels")
    records = valid.select(
        F.col("item.id").alias("channel_id"),
        F.col("item.title").alias("title"),
        F.col("item.description").alias("description"),
        F.col("item.publishedAt").alias("published_at"),
        F.col("item.country").alias("country"),
        _counter_text("item.viewCount").alias("view_count"),
        _counter_text("item.subscriberCount").alias("subscriber_count"),
        _counter_text("item.videoCount").alias("video_count"),
        F.lit(run_date.isoformat()).alias("date"),
    )
    return records, rejects.select("snapshot_date", "request_key", "page_no", "pos", "missing")


def extract_channels(spark: SparkSession, channel_pages: DataFrame, run_date: date, layout: Layout,
                     strict: bool = False) -> None:
    """Put run_date's channel records on their topic, unless they are there."""
    if not _already_published(spark, CHANNEL, layout, run_date):
        records, rejects = channel_records(channel_pages, run_date)
        _set_rejects_aside(rejects, layout, CHANNEL, run_date, strict)
        _publish(records, CHANNEL, layout, run_date)


def run_channels(spark: SparkSession, channel_pages: DataFrame, run_date: date, layout: Layout,
                 strict: bool = False, mode: str = "overwrite") -> DataFrame:
    """Daily channel snapshots: pages -> topic -> lake -> run_date partition of the table."""
    extract_channels(spark, channel_pages, run_date, layout, strict)
    return _finish(spark, CHANNEL, layout, run_date, mode)


def day_listings(channel_pages: DataFrame, playlist_pages: DataFrame, run_date: date) -> DataFrame:
    """run_date's (channel, video) listings from each channel's uploads playlist."""
    return channel_uploads(for_days(channel_pages, run_date, run_date), for_days(playlist_pages, run_date, run_date))


def video_records(listings: DataFrame, video_pages: DataFrame, run_date: date) -> tuple[DataFrame, DataFrame]:
    """(message records, rejected items): each listing joined to that day's chosen detail item.

    Of several items with one id only the chosen one counts; an item without an id
    is rejected.
    """
    valid, rejects = split_valid(chosen_video_items(for_days(video_pages, run_date, run_date)), "videos")
    joined = listings.join(valid.select("video_id", "item"), on="video_id", how="inner")
    records = joined.select(
        "channel_id", "video_id",
        F.col("item.title").alias("title"),
        F.col("item.description").alias("description"),
        F.col("item.publishedAt").alias("published_at"),
        _counter_text("item.viewCount").alias("view_count"),
        _counter_text("item.likeCount").alias("like_count"),
        _counter_text("item.commentCount").alias("comment_count"),
        F.lit(run_date.isoformat()).alias("date"),
    )
    return records, rejects.select("snapshot_date", "request_key", "page_no", "pos", "missing")


def extract_videos(spark: SparkSession, channel_pages: DataFrame, playlist_pages: DataFrame, video_pages: DataFrame,
                   run_date: date, layout: Layout, strict: bool = False, batch_size: int = 50) -> None:
    """Put run_date's video records on their topic, unless they are there; write the id batches."""
    if not _already_published(spark, VIDEO, layout, run_date):
        # The day's listings feed the manifest and the records: computed once.
        listings = day_listings(channel_pages, playlist_pages, run_date).persist()
        write_day_output(video_id_batches(listings, batch_size), layout.manifest("video_batches"), run_date)
        records, rejects = video_records(listings, video_pages, run_date)
        _set_rejects_aside(rejects, layout, VIDEO, run_date, strict)
        _publish(records, VIDEO, layout, run_date)
        listings.unpersist()


def run_videos(spark: SparkSession, channel_pages: DataFrame, playlist_pages: DataFrame, video_pages: DataFrame,
               run_date: date, layout: Layout, strict: bool = False, mode: str = "overwrite",
               batch_size: int = 50) -> DataFrame:
    """Daily video snapshots: uploads -> id batches -> details -> topic -> lake -> table."""
    extract_videos(spark, channel_pages, playlist_pages, video_pages, run_date, layout, strict, batch_size)
    return _finish(spark, VIDEO, layout, run_date, mode)


def comment_items_of_day(comment_pages: DataFrame, run_date: date) -> DataFrame:
    """run_date's feeds cut at the first comment from another day, one row per kept item."""
    pages = feed_pages(for_days(comment_pages, run_date, run_date), RECORD_FIELDS)
    kept = trim_to_cut(pages, feed_cuts(pages))
    return kept.select("snapshot_date", F.col("video_id").alias("request_key"), "page_no",
                       F.posexplode("items").alias("pos", "item"))


def _comment_columns(typed: bool) -> list[Column]:
    published = F.col("item.publishedAt")
    return [
        "channel_id", "video_id",
        F.col("item.id").alias("comment_id"),
        F.col("item.textDisplay").alias("text"),
        F.col("item.authorDisplayName").alias("author"),
        (parse_iso_utc(published) if typed else published).alias("published_at"),
        F.col("item.likeCount").alias("like_count"),
    ]


def comment_records(listings: DataFrame, items: DataFrame, typed: bool = False) -> tuple[DataFrame, DataFrame]:
    """(records, rejected items): every kept, complete item once per listing of its video."""
    valid, rejects = split_valid(items, "comment_threads")
    joined = valid.withColumnRenamed("request_key", "video_id").join(
        listings.select("snapshot_date", "channel_id", "video_id"), on=["snapshot_date", "video_id"], how="inner"
    )
    rejected = rejects.select("snapshot_date", "request_key", "page_no", "pos", "missing")
    return joined.select("snapshot_date", *_comment_columns(typed)), rejected


def extract_comments(spark: SparkSession, channel_pages: DataFrame, playlist_pages: DataFrame,
                     comment_pages: DataFrame, run_date: date, layout: Layout, strict: bool = False) -> None:
    """Put run_date's comment records on their topic, unless they are there."""
    if not _already_published(spark, COMMENT, layout, run_date):
        listings = day_listings(channel_pages, playlist_pages, run_date)
        # The day's kept feed items feed both the rejects and the records: cut once.
        kept = comment_items_of_day(comment_pages, run_date).persist()
        records, rejects = comment_records(listings, kept)
        _set_rejects_aside(rejects, layout, COMMENT, run_date, strict)
        _publish(records.drop("snapshot_date"), COMMENT, layout, run_date)
        kept.unpersist()


def run_comments(spark: SparkSession, channel_pages: DataFrame, playlist_pages: DataFrame,
                 comment_pages: DataFrame, run_date: date, layout: Layout, strict: bool = False,
                 mode: str = "overwrite") -> DataFrame:
    """Daily new comments: listed videos' feeds, newest first, up to the first other-day comment."""
    extract_comments(spark, channel_pages, playlist_pages, comment_pages, run_date, layout, strict)
    return _finish(spark, COMMENT, layout, run_date, mode)


def backfill_comments(spark: SparkSession, channel_pages: DataFrame, playlist_pages: DataFrame,
                      comment_pages: DataFrame, first_date: date, last_date: date, layout: Layout,
                      strict: bool = False) -> DataFrame:
    """Rebuild the comment table for every day in [first_date, last_date].

    Each day keeps every comment of that day's feeds posted on that day, wherever
    it stands.  All days are computed in one job and staged partitioned by day;
    the table's partitions are then replaced one day at a time in date order, so
    days outside the range stay intact and a second backfill changes nothing.
    """
    listings = channel_uploads(for_days(channel_pages, first_date, last_date),
                               for_days(playlist_pages, first_date, last_date))
    items = matching_items(for_days(comment_pages, first_date, last_date)).withColumnRenamed(
        "video_id", "request_key"
    )
    # Pages are read once: rejects and records both come from the staged items.
    items_path = layout.staging("backfill_items")
    items.write.parquet(items_path)
    records, rejects = comment_records(listings, spark.read.parquet(items_path), typed=True)
    rejects_path = layout.staging("backfill_rejects")
    rejects.write.parquet(rejects_path)
    enforce(spark.read.parquet(rejects_path), strict)
    staged_path = layout.staging("backfill_comments")
    # Few files a day, and no day in a single task.
    slice_of_day = F.pmod(F.xxhash64("comment_id"), F.lit(SLICES_PER_DAY))
    (records.withColumns({"year": F.year("snapshot_date"), "month": F.month("snapshot_date"),
                          "day": F.dayofmonth("snapshot_date")})
     .drop("snapshot_date").repartition(*PARTITION_COLUMNS, slice_of_day)
     .write.partitionBy(*PARTITION_COLUMNS).parquet(staged_path))
    staged = read_lake(spark, staged_path, COMMENT)
    ensure_database(spark, layout.database, layout.database_location)
    name = ensure_table(spark, layout.database, COMMENT.table, COMMENT, layout.warehouse(COMMENT))
    day = first_date
    while day <= last_date:
        rows = staged.where((F.col("year") == day.year) & (F.col("month") == day.month) & (F.col("day") == day.day))
        write_day(spark, rows, name, COMMENT, day)
        day += timedelta(days=1)
    return spark.table(name).where(
        F.make_date("year", "month", "day").between(F.lit(first_date), F.lit(last_date))
    )


def table_rows(spark: SparkSession, layout: Layout, entity: Entity, run_date: date) -> DataFrame:
    """The published rows of one entity for one day."""
    return table_day(spark, f"`{layout.database}`.`{entity.table}`", run_date)

