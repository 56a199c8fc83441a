"""Analytics over the stored comments.

Everything starts from :func:`dedup_comment_lake`, which resolves republished,
reloaded and repeated copies to one row per comment.  Commenters are
identified by :func:`~vidlake.functions.parsing.author_key`, so names that
differ only in case or surrounding spaces are one person.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidlake.functions.parsing import author_key, has_author_key, utc_day
from vidlake.operators.ordering import asc, desc, first_per_group
from vidlake.operators.ranking import number_within_groups, top_k_per_group
from vidlake.sources.lake import load_day

DEDUP_COLUMNS = ["comment_id", "channel_id", "video_id", "text", "author", "published_at", "like_count", "loaded_on"]


def dedup_comment_lake(comment_lake: DataFrame) -> DataFrame:
    """One row per comment_id: earliest load, then most likes, then smallest values."""
    rows = comment_lake.where(F.col("comment_id").isNotNull()).withColumn("loaded_on", load_day())
    order = [asc("year"), asc("month"), asc("day"), desc("like_count"),
             asc("channel_id"), asc("video_id"), asc("text"), asc("author"), asc("published_at")]
    return first_per_group(rows, ["comment_id"], order, DEDUP_COLUMNS)


def with_author_key(comments: DataFrame) -> DataFrame:
    return comments.withColumn("author_key", author_key("author"))


def daily_comment_volume(comments: DataFrame) -> DataFrame:
    """Per video and posting day (UTC): comments, distinct commenters and likes."""
    rows = with_author_key(comments).where(F.col("video_id").isNotNull() & F.col("published_at").isNotNull())
    rows = rows.withColumn("posted_date", utc_day("published_at"))
    return rows.groupBy("video_id", "posted_date").agg(
        F.count("*").alias("comments"),
        F.count_distinct(F.when(has_author_key("author_key"), F.col("author_key"))).alias("authors"),
        F.sum(F.coalesce(F.col("like_count"), F.lit(0))).cast("bigint").alias("likes"),
    )


def top_commenters_per_channel(comments: DataFrame, k: int = 10) -> DataFrame:
    """Each channel's k most active commenters (ties by author key)."""
    rows = with_author_key(comments).where(F.col("channel_id").isNotNull() & has_author_key("author_key"))
    counts = rows.groupBy("channel_id", "author_key").agg(F.count("*").alias("comments"))
    top = top_k_per_group(counts, ["channel_id"], [F.col("comments").desc(), F.col("author_key").asc()], k)
    return top.select("channel_id", "rank", "author_key", "comments")


def top_liked_comments_per_video(comments: DataFrame, k: int = 5) -> DataFrame:
    """Each video's k most liked comments (ties by comment id)."""
    rows = comments.where(F.col("video_id").isNotNull() & F.col("like_count").isNotNull())
    top = top_k_per_group(rows, ["video_id"], [F.col("like_count").desc(), F.col("comment_id").asc()], k)
    return top.select("video_id", "rank", "comment_id", "like_count", "text")


def cross_channel_commenters(comments: DataFrame) -> DataFrame:
    """Commenters seen on at least two channels, with channel, comment and video counts."""
    rows = with_author_key(comments).where(F.col("channel_id").isNotNull() & has_author_key("author_key"))
    per_author = rows.groupBy("author_key").agg(
        F.count_distinct("channel_id").alias("channels"),
        F.count("*").alias("comments"),
        F.count_distinct("video_id").alias("videos"),
    )
    return per_author.where(F.col("channels") >= 2)


def newest_first_positions(comment_lake: DataFrame) -> DataFrame:
    """Feed position of each stored comment in a newest-first request of its video."""
    triples = comment_lake.where(F.col("video_id").isNotNull() & F.col("comment_id").isNotNull()).select(
        "video_id", "comment_id", "published_at"
    ).distinct()
    order = [F.col("published_at").desc_nulls_last(), F.col("comment_id").asc()]
    numbered = number_within_groups(triples, ["video_id"], order, "feed_pos")
    return numbered.select("video_id", F.col("feed_pos").cast("bigint"), "comment_id", "published_at")
