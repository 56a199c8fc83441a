"""Comment-thread feeds: flattening, the same-day take-while cut and feed checks.

A video's feed on one day is its comment pages in (page_no, pos) order, newest
first.  The collector keeps the leading run of comments posted on the fetch
day and stops at the first comment from any other day (a NULL date stops it
too).  That cut is computed without a per-feed window: each page reports the
first failing position of its own item array, a partial aggregation finds each
feed's earliest failing (page_no, pos), and pages are then trimmed with
``slice`` before they are exploded.  A hot video's feed is therefore never
gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vidlake.functions.parsing import date_prefix, parse_iso_utc
from vidlake.operators.ranking import top_k_per_group
from vidlake.session import stored
from vidlake.sources.pages import COMMENT_FIELDS, distinct_pages, fields, page_items

FEED = ["snapshot_date", "video_id"]
# Fields a collected comment record needs.
RECORD_FIELDS = fields(COMMENT_FIELDS, "id", "textDisplay", "authorDisplayName", "publishedAt", "likeCount")
# Fields the feed cut itself needs.
CUT_FIELDS = fields(COMMENT_FIELDS, "id", "publishedAt")


def thread_columns(item: str = "item") -> list[Column]:
    return [
        F.col(f"{item}.id").alias("comment_id"),
        F.col(f"{item}.textDisplay").alias("text"),
        F.col(f"{item}.authorDisplayName").alias("author"),
        F.col(f"{item}.publishedAt").alias("published_at_text"),
        parse_iso_utc(F.col(f"{item}.publishedAt")).alias("published_at"),
        F.col(f"{item}.likeCount").alias("like_count"),
        F.col(f"{item}.totalReplyCount").alias("reply_count"),
    ]


def comment_thread_items(comment_pages: DataFrame) -> DataFrame:
    """One typed row per thread of every distinct comment page, at its feed place."""
    items = page_items(comment_pages, COMMENT_FIELDS)
    return items.select(
        "snapshot_date", F.col("request_key").alias("video_id"), "page_no", "pos", *thread_columns()
    )


def posted_on(day_text: Column):
    """Item test: the publishedAt text before its first 'T' equals ``day_text``; NULL fails."""
    return lambda x: F.coalesce(date_prefix(x["publishedAt"]) == day_text, F.lit(False))


def feed_pages(comment_pages: DataFrame, item_fields: dict[str, str] = CUT_FIELDS) -> DataFrame:
    """Distinct feed pages with per-page counts and the page's first failing position.

    ``item_fields`` are the item fields kept for the rows that survive the cut;
    ``publishedAt`` is always read, as the cut is decided on it.
    """
    test = posted_on(F.col("snapshot_date").cast("string"))
    first_fail = F.array_position(F.transform("items", test), False)
    return distinct_pages(comment_pages, {**item_fields, **fields(COMMENT_FIELDS, "publishedAt")}).select(
        "snapshot_date", F.col("request_key").alias("video_id"), "page_no", "items",
        F.size("items").cast("bigint").alias("n_items"),
        F.size(F.filter("items", test)).cast("bigint").alias("n_same"),
        F.when(first_fail > 0, (first_fail - 1).cast("int")).alias("break_pos"),
    )


def feed_cuts(pages: DataFrame) -> DataFrame:
    """Per feed: item count, same-day count and the earliest failing (page_no, pos)."""
    return pages.groupBy(*FEED).agg(
        F.sum("n_items").alias("items"),
        F.sum("n_same").alias("same_day"),
        F.min(F.when(F.col("break_pos").isNotNull(), F.struct("page_no", "break_pos"))).alias("cut"),
    )


def trim_to_cut(pages: DataFrame, cuts: DataFrame) -> DataFrame:
    """Pages trimmed to the items before their feed's cut (pages after it are dropped).

    The join brings one cut row per feed to its pages; AQE broadcasts the cuts
    when they are small and otherwise splits a hot feed's pages over tasks.
    """
    joined = pages.join(cuts.select(*FEED, "cut"), on=FEED, how="inner")
    keep = (
        F.when(F.col("cut").isNull(), F.col("n_items"))
        .when(F.col("page_no") < F.col("cut.page_no"), F.col("n_items"))
        .when(F.col("page_no") == F.col("cut.page_no"), F.col("cut.break_pos"))
        .otherwise(F.lit(0))
    ).cast("int")
    trimmed = joined.withColumn("_keep", keep).where(F.col("_keep") > 0)
    return trimmed.withColumn("items", F.slice("items", 1, F.col("_keep"))).drop("_keep", "cut")


def take_while_items(comment_pages: DataFrame, item_fields: dict[str, str] = CUT_FIELDS) -> DataFrame:
    """Items of the leading same-day run of every feed, one row per item."""
    pages = feed_pages(comment_pages, item_fields)
    kept = trim_to_cut(pages, feed_cuts(pages))
    return kept.select(*FEED, "page_no", F.posexplode("items").alias("pos", "item"))


def same_day_comment_feed(comment_pages: DataFrame) -> DataFrame:
    """The comments the collector keeps from every feed on every day."""
    items = take_while_items(comment_pages)
    return items.select(
        *FEED, "page_no", "pos", F.col("item.id").alias("comment_id"),
        parse_iso_utc(F.col("item.publishedAt")).alias("published_at"),
    )


def feed_cut_diagnostics(comment_pages: DataFrame) -> DataFrame:
    """Per feed: items, kept by take-while, kept by a plain date filter, first break index.

    Pages are read once, into a stored summary of a few numbers a page.
    """
    pages = stored(feed_pages(comment_pages, fields(COMMENT_FIELDS, "publishedAt")).drop("items"), "feed-pages")
    cuts = feed_cuts(pages)
    cut_pages = cuts.where(F.col("cut").isNotNull()).select(*FEED, F.col("cut.page_no").alias("_cut_page"))
    before = (
        pages.select(*FEED, "page_no", "n_items")
        .join(cut_pages, on=FEED, how="inner")
        .where(F.col("page_no") < F.col("_cut_page"))
        .groupBy(*FEED).agg(F.sum("n_items").alias("_before"))
    )
    # A feed whose pages are all empty has no items, hence no row.
    out = cuts.where(F.col("items") > 0).join(before, on=FEED, how="left")
    first_break = F.when(
        F.col("cut").isNotNull(), F.coalesce(F.col("_before"), F.lit(0)) + F.col("cut.break_pos")
    ).cast("bigint")
    return out.select(
        *FEED, "items",
        F.coalesce(first_break, F.col("items")).alias("take_while"),
        "same_day",
        first_break.alias("first_break_pos"),
    )


def repeated_feed_threads(comment_pages: DataFrame) -> DataFrame:
    """Threads found at two or more places of one day's feed of a video."""
    items = page_items(comment_pages, fields(COMMENT_FIELDS, "id")).select(
        "snapshot_date", F.col("request_key").alias("video_id"), "page_no", "pos", F.col("item.id").alias("comment_id")
    ).where(F.col("comment_id").isNotNull())
    grouped = items.groupBy("snapshot_date", "video_id", "comment_id").agg(
        F.count("*").alias("occurrences"), F.min(F.struct("page_no", "pos")).alias("_first")
    )
    return grouped.where(F.col("occurrences") >= 2).select(
        "snapshot_date", "video_id", "comment_id", "occurrences",
        F.col("_first.page_no").alias("first_page_no"), F.col("_first.pos").alias("first_pos"),
    )


def matching_items(comment_pages: DataFrame) -> DataFrame:
    """Items posted on their feed's fetch day, wherever they stand in the feed.

    The plain date filter used to rebuild past days: NULL dates are dropped and
    other-day comments are skipped rather than ending the feed.
    """
    items = page_items(comment_pages, RECORD_FIELDS).withColumnRenamed("request_key", "video_id")
    return items.where(posted_on(F.col("snapshot_date").cast("string"))(F.col("item")))


def comment_reply_leaders(comment_pages: DataFrame, k: int = 5) -> DataFrame:
    """Per feed and day, the k threads with the most replies (ties by thread id).

    Threads repeated in the feed count once, at their reply count's maximum.
    """
    items = page_items(comment_pages, fields(COMMENT_FIELDS, "id", "totalReplyCount")).where(
        F.col("item.id").isNotNull() & F.col("item.totalReplyCount").isNotNull())
    threads = items.groupBy("snapshot_date", F.col("request_key").alias("video_id"), F.col("item.id").alias("comment_id")).agg(
        F.max("item.totalReplyCount").alias("replies"))
    top = top_k_per_group(threads, FEED, [F.col("replies").desc(), F.col("comment_id").asc()], k)
    return top.select(*FEED, "rank", "comment_id", "replies")
