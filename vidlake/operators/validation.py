"""Required-field checks: split items into valid rows and named rejects.

An incomplete item is quarantined with the list of fields it lacks instead of
aborting the run, so one bad channel cannot stop all the others.  ``strict``
mode restores fail-fast behaviour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vidlake.sources.pages import CHANNEL_FIELDS, COMMENT_FIELDS, VIDEO_FIELDS, fields, page_items

# Required item fields per endpoint, in reporting order (short names of the page readers).
REQUIRED_FIELDS = {
    "channels": ["id", "title", "description", "publishedAt"],
    "videos": ["id", "title", "description", "publishedAt"],
    "comment_threads": ["id", "textDisplay", "authorDisplayName", "publishedAt"],
}
_CATALOGS = {"channels": CHANNEL_FIELDS, "videos": VIDEO_FIELDS, "comment_threads": COMMENT_FIELDS}


class RejectedItemsError(ValueError):
    """Raised in strict mode when any item lacks a required field."""


def missing_fields(endpoint: str, item: str = "item") -> Column:
    """Comma-separated names of the missing required fields; NULL when complete.

    A field is missing when it, or any struct above it, is NULL; empty text is present.
    """
    names = [F.when(F.col(f"{item}.{name}").isNull(), F.lit(name)) for name in REQUIRED_FIELDS[endpoint]]
    joined = F.concat_ws(",", *names)
    return F.when(joined != "", joined)


def split_valid(items: DataFrame, endpoint: str, item: str = "item") -> tuple[DataFrame, DataFrame]:
    """(valid items, rejected items with a ``missing`` column)."""
    tagged = items.withColumn("missing", missing_fields(endpoint, item))
    valid = tagged.where(F.col("missing").isNull()).drop("missing")
    rejects = tagged.where(F.col("missing").isNotNull())
    return valid, rejects


def reject_rows(rejects: DataFrame, endpoint: str) -> DataFrame:
    """Rejected items in the common report shape."""
    return rejects.select(
        F.lit(endpoint).alias("endpoint"), "snapshot_date", "request_key", "page_no", "pos", "missing"
    )


def rejected_items(channel_pages: DataFrame, video_pages: DataFrame, comment_pages: DataFrame) -> DataFrame:
    """Every landed item lacking a required field, across the three detail endpoints."""
    out = None
    for endpoint, pages in (("channels", channel_pages), ("videos", video_pages), ("comment_threads", comment_pages)):
        items = page_items(pages, fields(_CATALOGS[endpoint], *REQUIRED_FIELDS[endpoint]))
        _, rejects = split_valid(items, endpoint)
        rows = reject_rows(rejects, endpoint)
        out = rows if out is None else out.unionByName(rows)
    return out


def enforce(rejects: DataFrame, strict: bool) -> None:
    """In strict mode, fail when any item was rejected."""
    if strict and rejects.limit(1).count() > 0:
        raise RejectedItemsError("items lacking required fields were found; see the rejects output")
