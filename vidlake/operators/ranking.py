"""Numbering and top-k within groups that stay balanced when one group is huge.

A plain ``row_number()`` window sends each group to a single task, so one hot
video or channel (a large share of all rows) becomes one straggler.  Here the
rows are range-partitioned on (group, order) instead, which splits a hot group
over many partitions; each partition numbers its rows locally and a small
per-(partition, group) count table supplies the offsets of earlier partitions.

Top-k uses ``row_number() <= k``; Spark plans it with a partial window group
limit before the shuffle, so at most k rows per group and map task move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vidlake.session import fresh_work_dir


def number_within_groups(
    df: DataFrame,
    group_cols: list[str],
    order: list[Column],
    name: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = 1, 2, ... within each group following ``order``.

    ``order`` should be a total order of the rows within a group; rows equal
    in it receive consecutive numbers in an unspecified order.
    """
    sort_cols = [F.col(c).asc() for c in group_cols] + list(order)
    parts = [num_partitions] if num_partitions else []
    ranged = df.repartitionByRange(*parts, *sort_cols).sortWithinPartitions(*sort_cols)
    # Both uses below must see the same partitions, and a range partitioning computed
    # twice may sample other boundaries; so the numbered rows are written once.
    # Within a partition, monotonically_increasing_id follows the sorted order, and
    # each group occupies one contiguous run of ids.
    tagged = ranged.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    path = fresh_work_dir(df.sparkSession, "numbering")
    tagged.write.parquet(path)
    tagged = df.sparkSession.read.parquet(path)
    runs = tagged.groupBy("_pid", *group_cols).agg(F.count("*").alias("_n"), F.min("_mid").alias("_first"))
    before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    numbered = tagged.join(runs.drop("_n"), on=["_pid", *group_cols], how="inner")
    rn = F.col("_offset") + (F.col("_mid") - F.col("_first")) + F.lit(1)
    return numbered.withColumn(name, rn).drop("_pid", "_mid", "_first", "_offset")


def top_k_per_group(df: DataFrame, group_cols: list[str], order: list[Column], k: int, name: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (a total order), rank as INT."""
    w = Window.partitionBy(*group_cols).orderBy(*order)
    ranked = df.withColumn(name, F.row_number().over(w))
    return ranked.where(F.col(name) <= k).withColumn(name, F.col(name).cast("int"))
