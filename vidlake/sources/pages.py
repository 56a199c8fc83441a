"""Landed API response pages.

Each endpoint lands one row per response page: ``request_key`` (what was
asked for), ``page_no`` (order within one request on one day), the page tokens,
the ``items`` array and ``snapshot_date``.  A page may land more than once;
rows that agree on ``(snapshot_date, request_key, page_no)`` are copies.

Readers name the item fields they need.  Each field is taken from the items
as its own array *before* copies are removed, which lets the Parquet scan read
just those leaves (a feed check never reads comment texts, a counter check
never reads descriptions); the arrays are zipped back into slim items after.

Copies are rare, so the keys are counted first, and only pages that may have
landed more than once are shuffled.  What is known of repeated keys is a bitmap
of fixed size: where many keys share it, more pages are shuffled, and the result
is the same.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PAGE_KEY = ["snapshot_date", "request_key", "page_no"]

# Endpoint names and the table each one lands in, in reporting order.
ENDPOINT_TABLES = {
    "channels": "channel_pages",
    "playlist_items": "playlist_pages",
    "videos": "video_pages",
    "comment_threads": "comment_pages",
}

BITMAP_BITS = 32_768  # in one of Spark's bitmaps
BITMAPS = 64

_TOP = "snippet.topLevelComment.snippet"

# Item fields used per endpoint: short name -> path inside an item.
CHANNEL_FIELDS = {
    "id": "id", "title": "snippet.title", "description": "snippet.description",
    "publishedAt": "snippet.publishedAt", "country": "snippet.country",
    "viewCount": "statistics.viewCount", "subscriberCount": "statistics.subscriberCount",
    "videoCount": "statistics.videoCount", "hiddenSubscriberCount": "statistics.hiddenSubscriberCount",
    "uploads": "contentDetails.relatedPlaylists.uploads",
}
PLAYLIST_FIELDS = {"videoId": "snippet.resourceId.videoId"}
VIDEO_FIELDS = {
    "id": "id", "channelId": "snippet.channelId", "title": "snippet.title",
    "description": "snippet.description", "publishedAt": "snippet.publishedAt",
    "viewCount": "statistics.viewCount", "likeCount": "statistics.likeCount",
    "commentCount": "statistics.commentCount",
}
COMMENT_FIELDS = {
    "id": "id", "textDisplay": f"{_TOP}.textDisplay", "authorDisplayName": f"{_TOP}.authorDisplayName",
    "publishedAt": f"{_TOP}.publishedAt", "likeCount": f"{_TOP}.likeCount",
    "totalReplyCount": "snippet.totalReplyCount",
}


def fields(catalog: dict[str, str], *names: str) -> dict[str, str]:
    """The named subset of an endpoint's item fields."""
    return {n: catalog[n] for n in names}


def for_days(pages: DataFrame, first: date | None = None, last: date | None = None) -> DataFrame:
    """Keep pages fetched between ``first`` and ``last`` (inclusive); pushed to the scan."""
    out = pages
    if first is not None:
        out = out.where(F.col("snapshot_date") >= F.lit(first))
    if last is not None:
        out = out.where(F.col("snapshot_date") <= F.lit(last))
    return out


def _may_repeat(pages: DataFrame) -> Column:
    """False only for pages that landed once."""
    place = F.pmod(F.xxhash64(*PAGE_KEY), F.lit(BITMAPS * BITMAP_BITS))
    number, bit = F.floor(place / BITMAP_BITS), place % BITMAP_BITS
    repeated = pages.groupBy(*PAGE_KEY).agg(F.count("*").alias("copies")).where("copies > 1")
    bitmaps = repeated.groupBy(number.alias("number")).agg(F.bitmap_construct_agg(bit).alias("bits"))
    known = bitmaps.agg(F.map_from_entries(F.collect_list(F.struct("number", "bits")))).scalar()
    byte = F.substring(known[number], F.floor(bit / 8).cast("int") + 1, F.lit(1))
    return F.coalesce(F.getbit(F.conv(F.hex(byte), 16, 10).cast("bigint"), (bit % 8).cast("int")) == 1, F.lit(False))


def distinct_pages(pages: DataFrame, item_fields: dict[str, str], *extra: str) -> DataFrame:
    """One row per landed page, ``items`` narrowed to ``item_fields``.

    Later copies of the same page count once; ``extra`` page columns are kept.
    """
    arrays = [F.col(f"items.{path}").alias(name) for name, path in item_fields.items()]
    narrow = pages.select(*PAGE_KEY, *extra, *arrays)
    may_repeat = _may_repeat(pages)
    distinct = narrow.where(~may_repeat).union(narrow.where(may_repeat).dropDuplicates(PAGE_KEY))
    return distinct.select(*PAGE_KEY, *extra, F.arrays_zip(*[F.col(n) for n in item_fields]).alias("items"))


def page_keys(pages: DataFrame, *extra: str) -> DataFrame:
    """One row per landed page with only key and ``extra`` columns (no items read)."""
    return pages.select(*PAGE_KEY, *extra).dropDuplicates(PAGE_KEY)


def page_items(pages: DataFrame, item_fields: dict[str, str], *extra: str) -> DataFrame:
    """One row per item of each distinct page, with its 0-based position ``pos``.

    ``item`` holds the requested fields under their short names.  Pages with an
    empty item list give no rows.
    """
    return distinct_pages(pages, item_fields, *extra).select(
        *PAGE_KEY, *extra, F.posexplode("items").alias("pos", "item")
    )
