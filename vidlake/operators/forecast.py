"""Forecasts of cumulative view counts from each video's own snapshots."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DAYS_AHEAD = 7
RECENT_DAYS = 7
LEAST_SNAPSHOTS = 3


def forecast_video_views(snapshots: DataFrame, as_of: date, days_ahead: int = DAYS_AHEAD) -> DataFrame:
    """Expected view count of every video for each of the days after ``as_of``.

    A video is expected to keep the typical daily gain of its last week: the median slope
    between its latest snapshot and those of the ``RECENT_DAYS`` days before, so a single
    wrong or corrected counter doesn't bend the line.  Videos without snapshots in that week
    take all of theirs.  Counts never fall.  Snapshots after ``as_of`` are not read.
    """
    known = snapshots.where((F.col("snapshot_date") <= F.lit(as_of)) & F.col("view_count").isNotNull())
    days = F.array_sort(F.collect_list(F.struct("snapshot_date", "view_count")))  # at most one a day
    videos = known.groupBy("video_id").agg(days.alias("days")).where(F.size("days") >= LEAST_SNAPSHOTS)
    videos = videos.withColumn("last", F.element_at("days", -1))
    earlier = F.slice("days", 1, F.size("days") - 1)
    recent = F.filter(earlier, lambda d: F.date_diff(F.col("last.snapshot_date"), d["snapshot_date"]) <= RECENT_DAYS)
    slopes = F.array_sort(F.transform(
        F.when(F.size(recent) > 0, recent).otherwise(earlier),
        lambda d: (F.col("last.view_count") - d["view_count"]) / F.date_diff(F.col("last.snapshot_date"), d["snapshot_date"])))
    videos = videos.select("video_id", "last", slopes.alias("slopes"))
    low, high = (F.element_at("slopes", F.floor((F.size("slopes") + n) / 2).cast("int")) for n in (1, 2))
    ahead = F.explode(F.sequence(F.date_add(F.lit(as_of), 1), F.date_add(F.lit(as_of), days_ahead)))
    daily = videos.select("video_id", "last", F.greatest((low + high) / 2, F.lit(0.0)).alias("gain"), ahead.alias("forecast_date"))
    gained = F.round(F.col("gain") * F.date_diff("forecast_date", "last.snapshot_date")).cast("bigint")
    return daily.select("video_id", "forecast_date", F.col("last.view_count").alias("last_views"),
                        (F.col("last.view_count") + gained).alias("forecast_views"))


def forecast_errors(forecasts: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per forecast day that already has snapshots: median error of the forecasts, and of repeating the last count."""
    seen = snapshots.where("view_count is not null").select("video_id", F.col("snapshot_date").alias("forecast_date"), "view_count")
    both = forecasts.join(seen, ["video_id", "forecast_date"])
    return both.groupBy("forecast_date").agg(
        F.count("*").alias("videos"),
        F.median(F.abs(F.col("forecast_views") - F.col("view_count"))).alias("forecast_error"),
        F.median(F.abs(F.col("last_views") - F.col("view_count"))).alias("last_views_error"),
    )
