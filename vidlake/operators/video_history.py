"""Video and channel history from the lake's daily snapshots.

The lake holds cumulative counters per video and snapshot day, with repeats,
reloads and late copies.  :func:`video_day_snapshots` reduces them to one clean
row per video and UTC day; the other operators derive latest state, gains,
rankings and gaps from it.  Windows here are partitioned by a single video or
channel, whose rows are bounded by the number of snapshot days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vidlake.functions.parsing import utc_day, utc_midnight
from vidlake.operators.ordering import asc, desc, first_per_group
from vidlake.operators.ranking import top_k_per_group
from vidlake.sources.lake import load_day

SNAPSHOT_COLUMNS = ["video_id", "snapshot_date", "channel_id", "title", "published_at",
                    "view_count", "like_count", "comment_count", "loaded_on"]
COUNTERS = ["view_count", "like_count", "comment_count"]


def _latest_load_order(*counters: str) -> list[Column]:
    return [desc("year"), desc("month"), desc("day"), *[desc(c) for c in counters]]


def video_day_snapshots(video_lake: DataFrame) -> DataFrame:
    """One snapshot per (video_id, UTC day of date): latest load, highest counters, smallest text."""
    rows = video_lake.where(F.col("video_id").isNotNull() & F.col("date").isNotNull()).select(
        "*", utc_day("date").alias("snapshot_date"), load_day().alias("loaded_on")
    )
    order = _latest_load_order(*COUNTERS) + [asc("channel_id"), asc("title"), asc("published_at")]
    return first_per_group(rows, ["video_id", "snapshot_date"], order, SNAPSHOT_COLUMNS)


def latest_video_snapshot(snapshots: DataFrame) -> DataFrame:
    """Each video's most recent snapshot, with its first snapshot day and snapshot count."""
    cols = ["snapshot_date", "channel_id", "title", "published_at", *COUNTERS]
    per_video = snapshots.groupBy("video_id").agg(
        F.max_by(F.struct(*cols), F.col("snapshot_date")).alias("_last"),
        F.min("snapshot_date").alias("first_snapshot"),
        F.count("*").alias("snapshots"),
    )
    return per_video.select("video_id", *[F.col(f"_last.{c}").alias(c) for c in cols], "first_snapshot", "snapshots")


def _previous(df: DataFrame, key: str, cols: list[str]) -> DataFrame:
    w = Window.partitionBy(key).orderBy("snapshot_date")
    return df.select("*", *[F.lag(c).over(w).alias(f"prev_{c}") for c in ["snapshot_date", *cols]])


def video_daily_view_gain(snapshots: DataFrame) -> DataFrame:
    """Per-day gains of the cumulative counters, where the previous day was snapshotted."""
    prev = _previous(snapshots, "video_id", COUNTERS)
    consecutive = prev.where(F.col("prev_snapshot_date") == F.date_sub("snapshot_date", 1))
    return consecutive.select(
        "video_id", "snapshot_date", "channel_id", "view_count",
        (F.col("view_count") - F.col("prev_view_count")).alias("view_gain"),
        (F.col("like_count") - F.col("prev_like_count")).alias("like_gain"),
        (F.col("comment_count") - F.col("prev_comment_count")).alias("comment_gain"),
    )


def unusual_view_gains(gains: DataFrame, factor: float = 3.0) -> DataFrame:
    """Judge each view gain against the median of the video's gains in the seven days before.

    Days with fewer than three earlier gains are not judged.  A gain is unusual when
    it is positive and above ``factor`` times that median.
    """
    week = Window.partitionBy("video_id").orderBy(F.unix_date("snapshot_date")).rangeBetween(-7, -1)
    judged = gains.where(F.col("view_gain").isNotNull()).select(
        "video_id", "snapshot_date", "channel_id", "view_gain",
        F.percentile("view_gain", F.lit(0.5)).over(week).alias("baseline"),
        F.count("view_gain").over(week).cast("int").alias("days"),
    ).where(F.col("days") >= 3)
    unusual = (F.col("view_gain") > 0) & (F.col("view_gain") > F.lit(factor) * F.col("baseline"))
    return judged.withColumn("unusual", unusual)


def channel_day_snapshots(channel_lake: DataFrame) -> DataFrame:
    """One snapshot per (channel_id, UTC day): latest load, then highest counters."""
    rows = channel_lake.where(F.col("channel_id").isNotNull() & F.col("date").isNotNull()).select(
        "*", utc_day("date").alias("snapshot_date")
    )
    order = _latest_load_order("subscriber_count", "view_count", "video_count")
    cols = ["channel_id", "snapshot_date", "subscriber_count", "view_count", "video_count"]
    return first_per_group(rows, ["channel_id", "snapshot_date"], order, cols)


def channel_daily_growth(channel_lake: DataFrame) -> DataFrame:
    """Per-day gains in subscribers, views and videos of each channel."""
    counters = ["subscriber_count", "view_count", "video_count"]
    prev = _previous(channel_day_snapshots(channel_lake), "channel_id", counters)
    consecutive = prev.where(F.col("prev_snapshot_date") == F.date_sub("snapshot_date", 1))
    return consecutive.select(
        "channel_id", "snapshot_date", "subscriber_count",
        (F.col("subscriber_count") - F.col("prev_subscriber_count")).alias("subscriber_gain"),
        (F.col("view_count") - F.col("prev_view_count")).alias("view_gain"),
        (F.col("video_count") - F.col("prev_video_count")).alias("video_gain"),
    )


def top_videos_by_view_gain(gains: DataFrame, k: int = 10) -> DataFrame:
    """Each channel's k videos with the largest view gain per day."""
    rows = gains.where(F.col("view_gain").isNotNull() & F.col("channel_id").isNotNull())
    top = top_k_per_group(rows, ["channel_id", "snapshot_date"],
                          [F.col("view_gain").desc(), F.col("video_id").asc()], k)
    return top.select("channel_id", "snapshot_date", "rank", "video_id", "view_gain")


def video_engagement_rates(latest: DataFrame) -> DataFrame:
    """Like and comment rates per view of each video's latest snapshot."""
    views = F.col("view_count")

    def rate(c: str) -> Column:
        return F.when(views.isNotNull() & (views != 0) & F.col(c).isNotNull(), F.col(c).cast("double") / views.cast("double"))

    return latest.select("video_id", "channel_id", "snapshot_date", "view_count",
                         rate("like_count").alias("like_rate"), rate("comment_count").alias("comment_rate"))


def channel_day_summary(snapshots: DataFrame) -> DataFrame:
    """Per channel and day: videos seen and their total views, likes and comments."""
    rows = snapshots.where(F.col("channel_id").isNotNull())
    return rows.groupBy("channel_id", "snapshot_date").agg(
        F.count_distinct("video_id").alias("videos"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(f"total_{c.split('_')[0]}s") for c in COUNTERS],
    )


def new_videos_per_day(snapshots: DataFrame) -> DataFrame:
    """Per channel and day, the videos seen for the first time, and how many were new uploads."""
    firsts = snapshots.groupBy("video_id").agg(
        F.min("snapshot_date").alias("first_seen"),
        F.min_by(F.struct("channel_id", "published_at"), F.col("snapshot_date")).alias("_first"),
    )
    span_start = snapshots.agg(F.min("snapshot_date").alias("_span_start")).withColumn("_one", F.lit(1))
    # The span start is a global aggregate: exactly one row, so broadcasting it is bounded.
    rows = firsts.withColumn("_one", F.lit(1)).join(F.broadcast(span_start), on="_one", how="inner")
    in_span = F.col("_first.published_at") >= utc_midnight(F.col("_span_start"))
    rows = rows.where(F.col("_first.channel_id").isNotNull())
    return rows.groupBy(F.col("_first.channel_id").alias("channel_id"), "first_seen").agg(
        F.count("*").alias("new_videos"),
        F.count_if(F.coalesce(in_span, F.lit(False))).alias("published_in_span"),
    )


def videos_missing_from_snapshot(snapshots: DataFrame) -> DataFrame:
    """Days strictly between a video's snapshots on which it was not captured."""
    prev = _previous(snapshots.select("video_id", "snapshot_date"), "video_id", [])
    gaps = prev.where(F.datediff("snapshot_date", "prev_snapshot_date") > 1)
    days = F.sequence(F.date_add("prev_snapshot_date", 1), F.date_sub("snapshot_date", 1))
    return gaps.select("video_id", F.explode(days).alias("missing_date"))


def counter_regressions(snapshots: DataFrame) -> DataFrame:
    """Counters that decreased against the video's previous snapshot."""
    prev = _previous(snapshots, "video_id", COUNTERS)
    stacked = prev.select(
        "video_id", "snapshot_date", F.col("prev_snapshot_date").alias("previous_date"),
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("counter"), F.col(f"prev_{c}").alias("previous"), F.col(c).alias("current"))
            for c in COUNTERS
        ])).alias("_c"),
    )
    return stacked.where(F.col("_c.current") < F.col("_c.previous")).select(
        "video_id", "snapshot_date", "_c.counter", "previous_date", "_c.previous", "_c.current"
    )


def video_title_history(detail_items: DataFrame) -> DataFrame:
    """Validity ranges of each video's title over its snapshot days."""
    per_day = detail_items.where(F.col("video_id").isNotNull()).groupBy("video_id", "snapshot_date").agg(
        F.max("title").alias("title")
    )
    w = Window.partitionBy("video_id").orderBy("snapshot_date")
    marked = per_day.withColumn("_prev_title", F.lag("title").over(w)).withColumn("_rn", F.row_number().over(w))
    starts = marked.where((F.col("_rn") == 1) | ~F.col("title").eqNullSafe(F.col("_prev_title")))
    return starts.select(
        "video_id", F.col("snapshot_date").alias("valid_from"), "title",
        F.lead("snapshot_date").over(w).alias("valid_to"),
    )


def comment_collection_coverage(gains: DataFrame, volume: DataFrame) -> DataFrame:
    """Reported comment gains against comments collected for the same video and day."""
    reported = gains.where(F.col("comment_gain").isNotNull()).select(
        "video_id", "snapshot_date", F.col("comment_gain").alias("reported")
    )
    collected = volume.select("video_id", F.col("posted_date").alias("snapshot_date"), F.col("comments").alias("collected"))
    joined = reported.join(collected, on=["video_id", "snapshot_date"], how="left")
    joined = joined.withColumn("collected", F.coalesce("collected", F.lit(0)).cast("bigint"))
    return joined.select("video_id", "snapshot_date", "reported", "collected",
                         (F.col("reported") - F.col("collected")).alias("gap"))
