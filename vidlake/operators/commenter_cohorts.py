"""How many of a channel's new commenters come back on later days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vidlake.functions.parsing import author_key, has_author_key, utc_day


def commenter_retention(comments: DataFrame) -> DataFrame:
    """Returning commenters per channel, day of their first comment there, and days since.

    ``comments`` holds each comment once.  Comments are first reduced to one row per
    commenter and day, so a busy channel reaches the window, which is keyed by
    commenter as well, in many small groups.  A cohort's size is its number on day 0.
    """
    active = comments.select(
        "channel_id", author_key("author").alias("author_key"), utc_day("published_at").alias("day")
    ).where(F.col("channel_id").isNotNull() & F.col("day").isNotNull() & has_author_key("author_key")).distinct()
    first = F.min("day").over(Window.partitionBy("channel_id", "author_key"))
    returned = active.withColumn("cohort_date", first).groupBy(
        "channel_id", "cohort_date", F.date_diff("day", "cohort_date").alias("days_later")
    ).agg(F.count("*").alias("returned"))
    cohort = Window.partitionBy("channel_id", "cohort_date")
    size = F.max(F.when(F.col("days_later") == 0, F.col("returned"))).over(cohort)
    return returned.withColumn("cohort_size", size).select(
        "channel_id", "cohort_date", "days_later", "cohort_size", "returned",
        (F.col("returned") / F.col("cohort_size")).alias("return_share"),
    )
