"""Channel reporting: audience, videos and comments per channel and day."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidlake.functions.parsing import author_key, has_author_key, utc_day, utc_midnight
from vidlake.operators import comment_lake, video_history

KEY = ["channel_id", "report_date"]
COUNTS = ["videos", "new_videos", "total_views", "comments", "commenters"]  # 0 where nothing is known
LEVELS = ["subscribers", "subscriber_gain", "view_gain"]                    # NULL there
MART_COLUMNS = [*KEY, "title", "subscribers", "subscriber_gain", "videos", "new_videos", "total_views", "view_gain", "comments", "commenters"]


def channel_titles(channels: DataFrame) -> DataFrame:
    """Each channel's first known title, which later snapshots don't change."""
    known = channels.where(F.col("channel_id").isNotNull() & F.col("title").isNotNull())
    return known.groupBy("channel_id").agg(F.min_by("title", F.struct(F.col("date").isNull(), "date", "year", "month", "day", "title")).alias("title"))


def _from_day(rows: DataFrame, since: date | None) -> DataFrame:
    """Snapshots from the day before ``since`` on, which that day's gains are taken against."""
    return rows if since is None else rows.where(F.col("date") >= utc_midnight(since - timedelta(days=1)))


def channel_day_mart(channels: DataFrame, videos: DataFrame, comments: DataFrame, since: date | None = None) -> DataFrame:
    """One row per channel and day with a channel snapshot, a video snapshot or a new comment.

    ``since`` leaves out earlier days.  All parts are aggregated per channel and day and then
    added up in one grouping, so no large table is joined.
    """
    recent = _from_day(channels, since)
    levels = video_history.channel_day_snapshots(recent).select(
        "channel_id", F.col("snapshot_date").alias("report_date"), F.col("subscriber_count").alias("subscribers"))
    growth = video_history.channel_daily_growth(recent).select("channel_id", F.col("snapshot_date").alias("report_date"), "subscriber_gain")

    snapshots = video_history.video_day_snapshots(_from_day(videos, since))
    summary = video_history.channel_day_summary(snapshots).select("channel_id", F.col("snapshot_date").alias("report_date"), "videos", "total_views")
    gains = video_history.video_daily_view_gain(snapshots).groupBy("channel_id", F.col("snapshot_date").alias("report_date")).agg(F.sum("view_gain").alias("view_gain"))
    # First appearances need the whole history, but no counters.
    firsts = video_history.new_videos_per_day(video_history.video_day_snapshots(videos))
    firsts = firsts.select("channel_id", F.col("first_seen").alias("report_date"), "new_videos")

    posted = comment_lake.dedup_comment_lake(comments).withColumns({"report_date": utc_day("published_at"), "_author": author_key("author")})
    if since is not None:
        posted = posted.where(F.col("report_date") >= F.lit(since))
    volume = posted.groupBy(*KEY).agg(F.count("*").alias("comments"), F.count_distinct(F.when(has_author_key("_author"), F.col("_author"))).alias("commenters"))

    parts = levels
    for part in (growth, summary, gains, firsts, volume):
        parts = parts.unionByName(part, allowMissingColumns=True)
    whole = parts.where(F.col("channel_id").isNotNull() & F.col("report_date").isNotNull())
    if since is not None:
        whole = whole.where(F.col("report_date") >= F.lit(since))
    sums = [F.sum(c).alias(c) for c in LEVELS] + [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in COUNTS]
    return whole.groupBy(*KEY).agg(*sums).join(channel_titles(channels), "channel_id", "left").select(*MART_COLUMNS)
