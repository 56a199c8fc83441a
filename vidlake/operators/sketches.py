"""Bounded-error summaries for groups too large to count exactly.

* distinct commenters: one HyperLogLog sketch per video;
* view quantiles: Greenwald-Khanna summaries (``percentile_approx``);
* heavy commenters: frequent-item summaries with a fixed number of counters, one
  per partition, merged in the same aggregation that counts the comments.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidlake.functions.parsing import author_key, has_author_key


def approx_distinct_commenters(comments: DataFrame, log_size: int = 14) -> DataFrame:
    """Distinct author keys per video, estimated by one HyperLogLog sketch each.

    Sketches of 2 ** ``log_size`` registers are merged before the shuffle, so a video
    with a large share of all comments costs no more than any other; small groups
    are held as lists of hashes and come out exact.
    """
    rows = comments.where(F.col("video_id").isNotNull()).select(
        "video_id", author_key("author").alias("author_key")
    ).where(has_author_key("author_key"))
    sketch = F.hll_sketch_agg("author_key", F.lit(log_size))
    return rows.groupBy("video_id").agg(F.hll_sketch_estimate(sketch).alias("approx_authors"))


def approx_view_quantiles(latest: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of each channel's latest view counts.

    The returned values are observed view counts whose rank error is at most
    n / ``accuracy``.
    """
    rows = latest.where(F.col("channel_id").isNotNull() & F.col("view_count").isNotNull())
    per_channel = rows.groupBy("channel_id").agg(
        F.count(F.lit(1)).alias("videos"),
        F.percentile_approx("view_count", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return per_channel.select(
        "channel_id", "videos", *[F.col("_q")[i].cast("bigint").alias(n) for i, n in enumerate(("p50", "p90", "p99"))]
    )


def approx_top_commenters(comments: DataFrame, support: float = 0.001, error: float = 0.0005) -> DataFrame:
    """Author keys with about ``support`` of all comments or more, with estimated counts.

    Every key with count >= support*N is returned, none below (support-error)*N,
    and each estimate is within error*N of the exact count.
    """
    # A summary of m counters is off by less than 3 * N / m.
    tracked, most = math.ceil(8 / error), math.ceil(1 / (support - error))
    keys = comments.select(author_key("author").alias("key")).where(has_author_key("key"))
    summary = keys.agg(F.expr(f"approx_top_k(key, {most}, {tracked})").alias("top"), F.count("*").alias("n"))
    return summary.select("n", F.inline("top")).where(F.col("count") >= (support - error / 2) * F.col("n")).select(
        F.col("item").alias("author_key"), F.col("count").cast("bigint").alias("approx_comments")
    )
