"""Publishing load days to catalog tables."""

import datetime as dt

from pyspark.sql import functions as F

from vidlake.entities import CHANNEL
from vidlake.plans.publish import publish_day
from vidlake.session import fresh_database_name


def _lake(spark, rows):
    # Made-up channel lake rows: (channel_id, views, year, month, day).
    data = [(c, "t", None, None, None, v, None, None, None, y, m, d) for c, v, y, m, d in rows]
    return spark.createDataFrame(data, CHANNEL.lake_schema)


def _table(spark, db):
    return sorted((r["channel_id"], r["view_count"], r["day"])
                  for r in spark.table(f"`{db}`.`{CHANNEL.table}`").collect())


def test_replacing_a_day_is_idempotent_and_leaves_other_days(spark, scratch):
    db = fresh_database_name("test")
    path = f"{scratch}/channel_table"
    day1, day2 = dt.date(2025, 3, 1), dt.date(2025, 3, 2)
    lake = _lake(spark, [("a", 1, 2025, 3, 1), ("a", 2, 2025, 3, 2), ("b", 3, 2025, 3, 2), ("b", 3, 2025, 3, 2)])
    publish_day(spark, lake, CHANNEL, day1, db, path)
    out = publish_day(spark, lake, CHANNEL, day2, db, path)
    assert out.count() == 3
    once = _table(spark, db)
    publish_day(spark, lake, CHANNEL, day2, db, path)
    assert _table(spark, db) == once == [("a", 1, 1), ("a", 2, 2), ("b", 3, 2), ("b", 3, 2)]
    changed = _lake(spark, [("c", 9, 2025, 3, 2)])
    publish_day(spark, changed, CHANNEL, day2, db, path)
    assert _table(spark, db) == [("a", 1, 1), ("c", 9, 2)]


def test_append_mode_doubles_a_rerun_and_order_of_days_does_not_matter(spark, scratch):
    lake = _lake(spark, [("a", 1, 2025, 3, 1), ("b", 2, 2025, 3, 2)])
    a, b = dt.date(2025, 3, 1), dt.date(2025, 3, 2)
    db1, db2, db3 = (fresh_database_name("test") for _ in range(3))
    publish_day(spark, lake, CHANNEL, a, db1, f"{scratch}/t1")
    publish_day(spark, lake, CHANNEL, b, db1, f"{scratch}/t1")
    publish_day(spark, lake, CHANNEL, b, db2, f"{scratch}/t2")
    publish_day(spark, lake, CHANNEL, a, db2, f"{scratch}/t2")
    assert _table(spark, db1) == _table(spark, db2)
    publish_day(spark, lake, CHANNEL, a, db3, f"{scratch}/t3", mode="append")
    publish_day(spark, lake, CHANNEL, a, db3, f"{scratch}/t3", mode="append")
    assert _table(spark, db3) == [("a", 1, 1), ("a", 1, 1)]


def test_publishing_prunes_to_the_day_partition(spark, scratch):
    db = fresh_database_name("test")
    lake = _lake(spark, [("a", 1, 2025, 3, 1)])
    out = publish_day(spark, lake, CHANNEL, dt.date(2025, 3, 1), db, f"{scratch}/t")
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan or "partition" in plan.lower()
    assert out.where(F.col("day") != 1).count() == 0
