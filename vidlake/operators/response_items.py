"""Items of all four endpoints' pages under common columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidlake.sources.pages import PAGE_KEY, page_items

_COMMENT = "snippet.topLevelComment.snippet"
# Where each endpoint's items hold their id, text and time.
ITEM_VALUES = {
    "channels": ("id", "snippet.title", "snippet.publishedAt"),
    "playlist_items": ("snippet.resourceId.videoId", "snippet.title", "snippet.publishedAt"),
    "videos": ("id", "snippet.title", "snippet.publishedAt"),
    "comment_threads": ("id", f"{_COMMENT}.textDisplay", f"{_COMMENT}.publishedAt"),
}


def response_items(pages: dict[str, DataFrame]) -> DataFrame:
    """One row per item of each distinct page; ``pages`` maps endpoints to their page tables."""
    out = None
    for endpoint, table in pages.items():
        names = ("item_id", "text", "published_at_text")
        items = page_items(table, dict(zip(names, ITEM_VALUES[endpoint], strict=True)), "next_page_token")
        rows = items.select(F.lit(endpoint).alias("endpoint"), *PAGE_KEY, "pos", "next_page_token", *[F.col(f"item.{n}").alias(n) for n in names])
        out = rows if out is None else out.unionByName(rows)
    return out
