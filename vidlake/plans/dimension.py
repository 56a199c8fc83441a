"""A current-state video table maintained by merging load days in order.

The table is cut into buckets by a hash of ``video_id``.  Merging a load day reads
and writes only the buckets that hold one of the day's videos, in a version folder
named uniquely per attempt, and then appends the day, that folder and its buckets to
a merge log.  The log is the commit: a run stopped midway resumes from the next
unmerged day, a day already in the log is never merged again, and a half-written
attempt is simply never referenced.  Each bucket's rows are in the last version that
wrote it.

The table grows by linear hashing: once its buckets hold more rows than one task should
merge, the next buckets in turn are split in two, and all others stay as they are.  A split
is a version in the log like any other, without a load day.

The merge keeps, per video, the snapshot that :func:`video_day_snapshots`
prefers: the later snapshot day, then the later load, then higher counters.
Late rows therefore never overwrite newer data, and merging the same day twice
yields the same table.
"""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from vidlake.operators.video_history import video_day_snapshots
from vidlake.session import path_exists
from vidlake.sources.lake import for_load_day, load_day

LEAST_BUCKETS = 8
ROWS_A_BUCKET = 5_000_000  # of the lake when the table is new, else of the table; one task merges a bucket
VALUES = ["channel_id", "title", "published_at", "view_count", "like_count", "comment_count", "last_snapshot", "loaded_on"]
PREFERENCE = ["last_snapshot", "loaded_on", "view_count", "like_count", "comment_count"]
DIMENSION_SCHEMA = (
    "video_id string, channel_id string, title string, published_at timestamp, view_count bigint, "
    "like_count bigint, comment_count bigint, last_snapshot date, loaded_on date, first_seen date"
)
LOG_SCHEMA = "version int, load_day date, folder string, buckets array<int>, bucket_count int, emptied array<int>"
COLUMNS = ["video_id", "channel_id", "title", "view_count", "like_count", "comment_count",
           "last_snapshot", "first_seen"]


def _merge_log(spark: SparkSession, root: str) -> list[Row]:
    if not path_exists(spark, f"{root}/_merge_log"):  # nothing merged yet
        return []
    # The log has one row per merged load day: a small, bounded list.
    return sorted(spark.read.schema(LOG_SCHEMA).parquet(f"{root}/_merge_log").collect(), key=lambda r: r["version"])


def _read_buckets(spark: SparkSession, root: str, log: list[Row], wanted: set[int] | None = None) -> DataFrame:
    """The table's rows in the ``wanted`` buckets (all by default)."""
    latest = {}
    for merge in log:
        latest |= dict.fromkeys(merge["buckets"], merge["folder"])
        latest = {b: folder for b, folder in latest.items() if b not in (merge["emptied"] or ())}
    paths = [f"{root}/{folder}/bucket={b}" for b, folder in sorted(latest.items()) if wanted is None or b in wanted]
    if not paths:
        return spark.createDataFrame([], DIMENSION_SCHEMA)
    return spark.read.schema(DIMENSION_SCHEMA).parquet(*paths)


def current(spark: SparkSession, root: str) -> DataFrame:
    """The table after the last committed merge."""
    return _read_buckets(spark, root, _merge_log(spark, root))


def _doubled(first: int, count: int) -> int:
    """Largest number of buckets up to ``count`` that doubling ``first`` gives."""
    while first * 2 <= count:
        first *= 2
    return first


def _bucket(first: int, count: int) -> Column:
    """Bucket of a video in a table that began with ``first`` buckets and has ``count``."""
    whole = _doubled(first, count)
    split, unsplit = (F.pmod(F.xxhash64("video_id"), F.lit(n)).cast("int") for n in (whole * 2, whole))
    return F.when(split < count, split).otherwise(unsplit)


def _sources(first: int, count: int, wanted: int) -> set[int]:
    """The existing buckets whose rows move when a table of ``count`` buckets gets ``wanted``."""
    sources = set()
    for new in range(count, wanted):
        while new >= count:
            new -= _doubled(first, new)
        sources.add(new)
    return sources


def _commit(spark: SparkSession, root: str, log: list[Row], **merge) -> None:
    """Add a version to the log on storage and to ``log``."""
    row = Row(**{"version": log[-1]["version"] + 1 if log else 1, "load_day": None, "emptied": []} | merge)
    rows = spark.createDataFrame([tuple(row[c.split()[0]] for c in LOG_SCHEMA.split(", "))], LOG_SCHEMA)
    rows.write.mode("append").parquet(f"{root}/_merge_log")
    log.append(row)


def _new_folder(log: list[Row]) -> str:
    return f"v={log[-1]['version'] + 1 if log else 1:06d}-{uuid.uuid4().hex[:8]}"


def split_buckets(spark: SparkSession, root: str, log: list[Row], wanted: int) -> None:
    """Give the table ``wanted`` buckets; only those that are split are read and written."""
    first, count = log[0]["bucket_count"], log[-1]["bucket_count"]
    sources = _sources(first, count, wanted)
    folder = _new_folder(log)
    rows = _read_buckets(spark, root, log, sources).withColumn("bucket", _bucket(first, wanted))
    rows.repartition("bucket").write.partitionBy("bucket").parquet(f"{root}/{folder}")
    # One number for each bucket that holds rows: at most ``wanted``.
    filled = _written_buckets(spark, f"{root}/{folder}")
    _commit(spark, root, log, folder=folder, buckets=filled, bucket_count=wanted, emptied=sorted(sources - set(filled)))


def _written_buckets(spark: SparkSession, path: str) -> list[int]:
    rows = spark.read.schema(f"{DIMENSION_SCHEMA}, bucket int").parquet(path).select("bucket").distinct()
    return sorted(r["bucket"] for r in rows.collect())


def merge_day(table: DataFrame, day_rows: DataFrame, first: int = LEAST_BUCKETS, count: int | None = None) -> DataFrame:
    """Merge one load day's snapshots into the table (insert new videos, update older ones)."""
    incoming = video_day_snapshots(day_rows).withColumnRenamed("snapshot_date", "last_snapshot")
    both = table.unionByName(incoming.withColumn("first_seen", F.col("last_snapshot")))
    # Dealt by bucket, as it is stored: the aggregation needs no second shuffle.
    merged = both.withColumn("bucket", _bucket(first, count or first)).repartition("bucket").groupBy("bucket", "video_id").agg(
        F.max_by(F.struct(*VALUES), F.struct(*PREFERENCE)).alias("_latest"), F.min("first_seen").alias("first_seen"))
    return merged.select("video_id", "_latest.*", "first_seen", "bucket")


def upsert_video_dimension(
    spark: SparkSession, video_lake: DataFrame, root: str, buckets: int | None = None, rows_a_bucket: int = ROWS_A_BUCKET
) -> DataFrame:
    """Merge every load day of the lake not yet merged; a day that arrives late gives the same table.

    A new table gets ``buckets`` buckets, by default as many as the lake's size asks for.  An
    existing one gets more before the merge if its buckets hold over ``rows_a_bucket`` rows on average.
    """
    log = _merge_log(spark, root)
    if log:
        done = [merge["load_day"] for merge in log if merge["load_day"]]
        video_lake = video_lake.where(~load_day().isin(done))  # on partition columns: merged days aren't read
        first, count = log[0]["bucket_count"], log[-1]["bucket_count"]
    else:
        first = count = buckets or max(LEAST_BUCKETS, video_lake.count() // rows_a_bucket)

    def touched_buckets(count: int) -> list[tuple[date, list[int]]]:
        """The buckets that each load day touches: at most one short list per load partition."""
        bucket = F.when(F.col("video_id").isNotNull() & F.col("date").isNotNull(), _bucket(first, count))
        days = video_lake.groupBy(load_day().alias("load_day")).agg(F.sort_array(F.collect_set(bucket)).alias("buckets"))
        return sorted((r["load_day"], r["buckets"]) for r in days.collect())

    days = touched_buckets(count)
    if log and days:
        wanted = _read_buckets(spark, root, log).count() // rows_a_bucket
        if wanted > count:
            split_buckets(spark, root, log, wanted)
            count, days = wanted, touched_buckets(wanted)
    for day, day_buckets in days:
        folder = _new_folder(log)
        table = _read_buckets(spark, root, log, set(day_buckets))
        merge_day(table, for_load_day(video_lake, day), first, count).write.partitionBy("bucket").parquet(f"{root}/{folder}")
        _commit(spark, root, log, load_day=day, folder=folder, buckets=day_buckets, bucket_count=count)
    return _read_buckets(spark, root, log).select(*COLUMNS)
