"""Repairing the video lake from the landed API responses.

Counters that were stored as NULL are restored file by file, each new file taking the old one's
place in a single rename; snapshots that were lost are appended to their day.  Both steps look at what the
lake holds, so a stopped run is completed by the next, and a repaired lake is left as it is.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vidlake.entities import PARTITION_COLUMNS, VIDEO
from vidlake.functions.parsing import utc_day, utc_midnight
from vidlake.operators.videos import complete_video_items, detail_columns
from vidlake.plans.catch_up import publish_changed_days
from vidlake.plans.layout import Layout
from vidlake.session import stored
from vidlake.sources.files import rewrite_files
from vidlake.sources.lake import read_lake, stamp_from

KEY = ["video_id", "snapshot_date"]


def _lacks_counter() -> Column:
    """Rows of a known video and day without some counter."""
    missing = reduce(or_, [F.col(c).isNull() for c in VIDEO.counters])
    return F.col("video_id").isNotNull() & F.col("date").isNotNull() & missing


def _with_landed(rows: DataFrame, landed: DataFrame, how: str) -> DataFrame:
    """Lake rows beside the landed snapshot of the same video and day, its counters as ``landed_*``."""
    counters = landed.select(*KEY, *[F.col(c).alias(f"landed_{c}") for c in VIDEO.counters])
    return rows.withColumn("snapshot_date", utc_day("date")).join(counters, KEY, how)


def restore_counters(spark: SparkSession, landed: DataFrame, layout: Layout) -> None:
    """Fill counters that are NULL in the lake; files without such a row aren't written."""
    lake = read_lake(spark, layout.lake(VIDEO), VIDEO).where(_lacks_counter())
    fillable = reduce(or_, [F.col(c).isNull() & F.col(f"landed_{c}").isNotNull() for c in VIDEO.counters])
    found = _with_landed(lake.select("*", F.col("_metadata.file_path").alias("file")), landed, "inner").where(fillable)
    files = [r.file for r in found.select("file").distinct().collect()]  # names of files only

    def fill(rows: DataFrame) -> DataFrame:
        restored = _with_landed(rows.where(_lacks_counter()), landed, "left").withColumns(
            {c: F.coalesce(c, f"landed_{c}") for c in VIDEO.counters})
        return rows.where(~_lacks_counter()).unionByName(restored.select(*rows.columns))

    if files:
        rewrite_files(spark, files, VIDEO.record_schema, fill, layout.staging("repair"))


def add_lost_snapshots(spark: SparkSession, landed: DataFrame, layout: Layout) -> None:
    """Append landed snapshots whose video and day the lake doesn't hold, under their own day."""
    held = read_lake(spark, layout.lake(VIDEO), VIDEO).select("video_id", utc_day("date").alias("snapshot_date"))
    lost = stored(landed.join(held, KEY, "left_anti"), "lost-snapshots")
    if not lost.isEmpty():
        rows = stamp_from(lost.withColumn("date", utc_midnight("snapshot_date")), "snapshot_date").select(*VIDEO.lake_columns)
        rows.hint("rebalance", *PARTITION_COLUMNS).write.mode("append").partitionBy(*PARTITION_COLUMNS).parquet(layout.lake(VIDEO))


def repair_video_lake(spark: SparkSession, video_pages: DataFrame, layout: Layout) -> DataFrame:
    """Repair the stored lake, publish the load days that changed, and return the lake."""
    landed = stored(complete_video_items(video_pages).drop("video_id").select("snapshot_date", *detail_columns()), "landed-snapshots")
    restore_counters(spark, landed, layout)
    add_lost_snapshots(spark, landed, layout)
    publish_changed_days(spark, VIDEO, layout)
    return read_lake(spark, layout.lake(VIDEO), VIDEO)
