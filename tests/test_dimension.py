"""Merging load days into the current-state video table."""

import datetime as dt

from pyspark.sql import functions as F

from tests.conftest import data_root
from tests.oracle import spark_rows
from vidlake.entities import VIDEO
from vidlake.operators.video_history import latest_video_snapshot, video_day_snapshots
from vidlake.plans import dimension
from vidlake.sources.lake import read_lake


def _lake(spark, rows):
    # Made-up snapshots: (video, views, snapshot day, load day).
    data = [("UCa", v, "t", None, None, views, 0, 0, dt.datetime(2025, 3, s), 2025, 3, load)
            for v, views, s, load in rows]
    return spark.createDataFrame(data, VIDEO.lake_schema)


def test_late_rows_never_overwrite_newer_data_and_remerging_changes_nothing(spark, scratch):
    lake = _lake(spark, [("v1", 10, 1, 1), ("v1", 20, 2, 2), ("v1", 5, 1, 3), ("v2", 7, 3, 3)])
    out = dimension.upsert_video_dimension(spark, lake, scratch)
    rows = {r["video_id"]: (r["view_count"], r["last_snapshot"], r["first_seen"]) for r in out.collect()}
    assert rows == {"v1": (20, dt.date(2025, 3, 2), dt.date(2025, 3, 1)), "v2": (7, dt.date(2025, 3, 3), dt.date(2025, 3, 3))}
    before = sorted(map(tuple, out.collect()))
    again = dimension.upsert_video_dimension(spark, lake, scratch)
    assert sorted(map(tuple, again.collect())) == before
    forced = dimension.merge_day(dimension.current(spark, scratch), lake.where(F.col("day") == 1))
    assert sorted(map(tuple, forced.select(*dimension.COLUMNS).collect())) == before


def test_a_stopped_run_resumes_from_the_next_day(spark, scratch):
    full = _lake(spark, [("v1", 10, 1, 1), ("v1", 20, 2, 2), ("v2", 7, 3, 3)])
    dimension.upsert_video_dimension(spark, full.where(F.col("day") <= 2), scratch)
    resumed = dimension.upsert_video_dimension(spark, full, scratch)
    fresh = dimension.upsert_video_dimension(spark, full, scratch + "/fresh")
    assert sorted(map(tuple, resumed.collect())) == sorted(map(tuple, fresh.collect()))
    log = spark.read.parquet(f"{scratch}/_merge_log").count()
    assert log == 3


def test_merged_table_equals_latest_snapshots_on_the_odd_tables(spark, scratch):
    lake = read_lake(spark, data_root() + "/odd/video_lake.parquet", VIDEO)
    merged = dimension.upsert_video_dimension(spark, lake, scratch)
    latest = latest_video_snapshot(video_day_snapshots(lake)).select(
        "video_id", "channel_id", "title", "view_count", "like_count", "comment_count",
        F.col("snapshot_date").alias("last_snapshot"), F.col("first_snapshot").alias("first_seen"))
    assert spark_rows(merged)[1] == spark_rows(latest)[1]


def test_a_load_day_that_arrives_late_is_merged(spark, scratch):
    full = _lake(spark, [("v1", 10, 1, 1), ("new", 4, 2, 2), ("v1", 20, 3, 3)])
    dimension.upsert_video_dimension(spark, full.where("day != 2"), scratch)
    late = dimension.upsert_video_dimension(spark, full, scratch)
    assert {r["video_id"]: r["view_count"] for r in late.collect()} == {"v1": 20, "new": 4}


def test_merging_a_small_day_leaves_other_buckets_unwritten(spark, scratch):
    full = _lake(spark, [(f"v{i}", i, 1, 1) for i in range(200)] + [("v7", 99, 2, 2)])
    dimension.upsert_video_dimension(spark, full.where("day = 1"), scratch, buckets=8)
    table = dimension.upsert_video_dimension(spark, full, scratch, buckets=8)
    merges = spark.read.parquet(f"{scratch}/_merge_log").orderBy("version").collect()
    assert [len(m["buckets"]) for m in merges] == [8, 1]
    assert spark.read.parquet(f"{scratch}/{merges[1]['folder']}").select("bucket").distinct().count() == 1
    assert {r["video_id"]: r["view_count"] for r in table.collect()} == {f"v{i}": i for i in range(200)} | {"v7": 99}


def test_buckets_split_as_the_table_grows(spark, scratch):
    days = [(f"v{i}", i + load, load, load) for load in range(1, 5) for i in range(40 * load)]
    full = _lake(spark, days)
    counts = []
    for last in range(1, 5):
        table = dimension.upsert_video_dimension(spark, full.where(F.col("day") <= last), scratch, buckets=3, rows_a_bucket=9)
        log = dimension._merge_log(spark, scratch)
        counts.append(log[-1]["bucket_count"])
        assert {r["video_id"]: r["view_count"] for r in table.collect()} == {
            f"v{i}": i + last for i in range(40 * last)}
    assert counts == [3, 4, 8, 13]
    assert [m["load_day"] is None for m in log] == [False, True, False, True, False, True, False]
    assert log[1]["buckets"] == [0, 3] and table.count() == table.select("video_id").distinct().count()


def test_split_buckets_without_rows_are_left_out(spark, scratch):
    lake = _lake(spark, [("v1", 1, 1, 1), ("v2", 2, 1, 1), ("v1", 5, 2, 2)])
    dimension.upsert_video_dimension(spark, lake.where("day = 1"), scratch, buckets=1)
    dimension.split_buckets(spark, scratch, dimension._merge_log(spark, scratch), 11)
    assert dimension.current(spark, scratch).count() == 2
    table = dimension.upsert_video_dimension(spark, lake, scratch)
    assert {r["video_id"]: r["view_count"] for r in table.collect()} == {"v1": 5, "v2": 2}


def test_merged_days_are_not_read_again(spark, scratch):
    path = f"{scratch}/lake"
    _lake(spark, [("v1", 10, 1, 1), ("v2", 7, 2, 2)]).write.partitionBy("year", "month", "day").parquet(path)
    dimension.upsert_video_dimension(spark, read_lake(spark, path, VIDEO), f"{scratch}/dimension")
    # A merged day's file that can no longer be read would stop the run if it were opened.
    for file in (f.removeprefix("file://") for f in read_lake(spark, path, VIDEO).inputFiles()):
        with open(file, "wb") as broken:
            broken.write(b"no parquet")
    _lake(spark, [("v3", 1, 3, 3)]).write.mode("append").partitionBy("year", "month", "day").parquet(path)
    table = dimension.upsert_video_dimension(spark, read_lake(spark, path, VIDEO), f"{scratch}/dimension")
    assert table.count() == 3
