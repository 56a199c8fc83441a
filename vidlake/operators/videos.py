"""Playlist and video-detail pages: listings, id batches and typed detail rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vidlake.functions.parsing import counter_or_zero, parse_iso_utc
from vidlake.operators.channels import uploads_playlists
from vidlake.operators.ordering import asc, first_per_group
from vidlake.operators.ranking import number_within_groups
from vidlake.sources.pages import PLAYLIST_FIELDS, VIDEO_FIELDS, fields, page_items

VIDEO_COUNTERS = [("view_count", "viewCount"), ("like_count", "likeCount"), ("comment_count", "commentCount")]
DETAIL_FIELDS = fields(VIDEO_FIELDS, "id", "channelId", "title", "description", "publishedAt",
                       "viewCount", "likeCount", "commentCount")


def playlist_video_ids(playlist_pages: DataFrame) -> DataFrame:
    """Video ids of every playlist page in feed order; duplicates and private entries kept."""
    items = page_items(playlist_pages, PLAYLIST_FIELDS)
    return items.select(
        "snapshot_date", F.col("request_key").alias("playlist_id"), "page_no", "pos",
        F.col("item.videoId").alias("video_id"),
    ).where(F.col("video_id").isNotNull())


def channel_uploads(channel_pages: DataFrame, playlist_pages: DataFrame) -> DataFrame:
    """Each channel's listed uploads per snapshot day, with the listing's place."""
    playlists = uploads_playlists(channel_pages)
    listed = playlist_video_ids(playlist_pages)
    return listed.join(playlists, on=["snapshot_date", "playlist_id"], how="inner").select(
        "snapshot_date", "channel_id", "video_id", "page_no", "pos"
    )


def video_id_batches(uploads: DataFrame, size: int = 50) -> DataFrame:
    """Cut each channel's ordered listings into lookup batches of ``size`` ids.

    Listings are numbered per (snapshot_date, channel_id) in (page_no, pos)
    order with a skew-safe numbering; each batch collects at most ``size`` ids.
    """
    numbered = number_within_groups(
        uploads, ["snapshot_date", "channel_id"], [F.col("page_no").asc(), F.col("pos").asc()], "_n"
    )
    batched = numbered.withColumn("batch_no", F.floor((F.col("_n") - 1) / size).cast("int"))
    grouped = batched.groupBy("snapshot_date", "channel_id", "batch_no").agg(
        F.sort_array(F.collect_list(F.struct("_n", "video_id"))).alias("_ids")
    )
    return grouped.select(
        "snapshot_date", "channel_id", "batch_no",
        F.array_join(F.transform("_ids", lambda x: x["video_id"]), ",").alias("ids"),
        F.size("_ids").cast("int").alias("n_ids"),
    )


def detail_columns(item: str = "item") -> list:
    return [
        F.col(f"{item}.id").alias("video_id"),
        F.col(f"{item}.channelId").alias("channel_id"),
        F.col(f"{item}.title").alias("title"),
        F.col(f"{item}.description").alias("description"),
        parse_iso_utc(F.col(f"{item}.publishedAt")).alias("published_at"),
        *[counter_or_zero(F.col(f"{item}.{api}")).alias(name) for name, api in VIDEO_COUNTERS],
    ]


def video_detail_items(video_pages: DataFrame) -> DataFrame:
    """One typed row per returned video detail item and day."""
    items = page_items(video_pages, DETAIL_FIELDS)
    return items.select("snapshot_date", "request_key", "page_no", "pos", *detail_columns())


def video_titles(video_pages: DataFrame) -> DataFrame:
    """(snapshot_date, video_id, title) of every detail item; descriptions are never read."""
    items = page_items(video_pages, fields(VIDEO_FIELDS, "id", "title"))
    return items.select("snapshot_date", F.col("item.id").alias("video_id"), F.col("item.title").alias("title"))


def chosen_video_items(video_pages: DataFrame, wanted: Column | None = None) -> DataFrame:
    """One detail item per (snapshot_date, id): smallest request_key, then earliest place.

    Items without an id are no copies of each other: all of them stay.  With ``wanted``
    only items that meet this condition on ``item`` are chosen from.
    """
    items = page_items(video_pages, DETAIL_FIELDS).withColumn("video_id", F.col("item.id"))
    items = items if wanted is None else items.where(wanted)
    place = F.when(F.col("video_id").isNull(), F.struct("request_key", "page_no", "pos"))
    return first_per_group(
        items.withColumn("_place", place), ["snapshot_date", "video_id", "_place"],
        [asc("request_key"), asc("page_no"), asc("pos")],
        ["snapshot_date", "video_id", "request_key", "page_no", "pos", "item"],
    )


def complete_video_items(video_pages: DataFrame) -> DataFrame:
    """The chosen detail items among those that have all fields a snapshot needs."""
    complete = F.lit(True)
    for name in ("id", "title", "description", "publishedAt"):
        complete &= F.col(f"item.{name}").isNotNull()
    return chosen_video_items(video_pages, complete)


def missing_video_details(uploads: DataFrame, video_pages: DataFrame) -> DataFrame:
    """Listed videos for which that day's detail lookups returned no item."""
    returned = page_items(video_pages, fields(VIDEO_FIELDS, "id")).select(
        "snapshot_date", F.col("item.id").alias("video_id")).where(
        F.col("video_id").isNotNull()
    ).distinct()
    missing = uploads.join(returned, on=["snapshot_date", "video_id"], how="left_anti")
    return missing.groupBy("snapshot_date", "channel_id", "video_id").agg(F.count("*").alias("listings"))
