"""Video snapshots that landed responses call for, against those that the lake holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidlake.functions.parsing import counter_or_zero
from vidlake.operators.videos import complete_video_items
from vidlake.operators.video_history import video_day_snapshots

KEY = ["video_id", "snapshot_date"]
COUNTERS = {"views": ("viewCount", "view_count"), "likes": ("likeCount", "like_count"), "comments": ("commentCount", "comment_count")}


def reconcile_video_lake(video_pages: DataFrame, video_lake: DataFrame) -> DataFrame:
    """One row per video and day that is missing from the lake, unexpected there, or has other counters.

    Only days with landed pages are compared.  A counter that is NULL on both sides is the same.
    """
    landed = complete_video_items(video_pages).select(
        *KEY, F.lit(True).alias("_landed"), *[counter_or_zero(F.col(f"item.{api}")).alias(f"landed_{c}") for c, (api, _) in COUNTERS.items()])
    days = video_pages.select("snapshot_date").distinct()
    held = video_day_snapshots(video_lake).join(days, "snapshot_date", "left_semi").select(
        *KEY, F.lit(True).alias("_held"), *[F.col(column).alias(f"lake_{c}") for c, (_, column) in COUNTERS.items()])
    same = F.lit(True)
    for c in COUNTERS:
        same &= F.col(f"landed_{c}").eqNullSafe(F.col(f"lake_{c}"))
    status = F.when(F.col("_held").isNull(), "missing").when(F.col("_landed").isNull(), "unexpected").when(~same, "different")
    both = landed.join(held, KEY, "full").withColumn("status", status).where("status is not null")
    return both.select(*KEY, "status", *[f"{side}_{c}" for c in COUNTERS for side in ("landed", "lake")])
