"""Channel pages: items, the uploads playlist and the collector's chosen item."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vidlake.sources.pages import CHANNEL_FIELDS, fields, page_items


def channel_page_items(channel_pages: DataFrame) -> DataFrame:
    """Every item of every distinct channel page, API text values unparsed."""
    items = page_items(channel_pages, CHANNEL_FIELDS)
    return items.select(
        "snapshot_date", "request_key", "page_no", "pos",
        F.col("item.id").alias("channel_id"),
        F.col("item.title").alias("title"),
        F.col("item.description").alias("description"),
        F.col("item.publishedAt").alias("published_at_text"),
        F.col("item.country").alias("country"),
        F.col("item.viewCount").alias("view_count_text"),
        F.col("item.subscriberCount").alias("subscriber_count_text"),
        F.col("item.videoCount").alias("video_count_text"),
        F.col("item.uploads").alias("uploads_playlist"),
    )


def uploads_playlists(channel_pages: DataFrame) -> DataFrame:
    """Uploads playlist of each channel request and day, from its first item.

    The first item is the one at the lowest (page_no, pos); later items on the
    page are ignored even when they name another playlist.
    """
    items = page_items(channel_pages, fields(CHANNEL_FIELDS, "uploads"))
    first = items.groupBy("snapshot_date", "request_key").agg(
        F.min_by(F.col("item.uploads"), F.struct("page_no", "pos")).alias("playlist_id")
    )
    return first.where(F.col("playlist_id").isNotNull()).select(
        "snapshot_date", F.col("request_key").alias("channel_id"), "playlist_id"
    )


def last_items(channel_pages: DataFrame, item_fields: dict[str, str] = CHANNEL_FIELDS) -> DataFrame:
    """Per (snapshot_date, request_key): the last item returned, and how many there were."""
    items = page_items(channel_pages, item_fields)
    last = items.groupBy("snapshot_date", "request_key").agg(
        F.max_by(F.struct("page_no", "pos", "item"), F.struct("page_no", "pos")).alias("_last"),
        F.count("*").cast("int").alias("items_returned"),
    )
    return last.select("snapshot_date", "request_key", "_last.*", "items_returned")


def last_channel_item(channel_pages: DataFrame) -> DataFrame:
    """The item an overwrite-in-a-loop collector keeps: the last one returned."""
    return last_items(channel_pages, fields(CHANNEL_FIELDS, "id", "title")).select(
        "snapshot_date", "request_key",
        F.col("item.id").alias("channel_id"),
        F.col("item.title").alias("title"),
        "items_returned",
    )


def channel_hidden_subscribers(channel_pages: DataFrame) -> DataFrame:
    """Channels whose subscriber count was hidden, with the days and periods it stayed hidden.

    Each channel request and day is judged by its last returned item, as the
    snapshot job uses.  A period is a run of hidden days with no visible or
    missing day in between.
    """
    last = last_items(channel_pages, fields(CHANNEL_FIELDS, "id", "hiddenSubscriberCount")).select(
        "snapshot_date", F.col("request_key").alias("channel_id"),
        F.coalesce(F.col("item.hiddenSubscriberCount"), F.lit(False)).alias("hidden"),
    )
    hidden = last.where("hidden")
    w = Window.partitionBy("channel_id").orderBy("snapshot_date")
    starts = hidden.withColumn("_prev", F.lag("snapshot_date").over(w)).withColumn(
        "_start", F.col("_prev").isNull() | (F.datediff("snapshot_date", "_prev") > 1))
    return starts.groupBy("channel_id").agg(
        F.count(F.lit(1)).alias("hidden_days"),
        F.min("snapshot_date").alias("first_hidden"),
        F.max("snapshot_date").alias("last_hidden"),
        F.count_if("_start").alias("periods"),
    )
