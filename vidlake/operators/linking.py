"""Groups of nodes that are linked with each other, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidlake.session import fresh_work_dir


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Map every node of ``links`` (a, b: long) to the smallest node it is connected with: (node, root).

    Large-star and small-star rounds: each node hands its neighbours to the smallest
    node it sees, until only stars are left.  A round's links are written to the
    shared work folder, so a lost executor costs no more than its part of one round.
    """
    path = fresh_work_dir(spark, "components")

    def star(edges: DataFrame, larger: bool) -> DataFrame:
        turned = edges.select(F.col("b").alias("a"), F.col("a").alias("b"))
        seen = edges.union(turned) if larger else edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = seen.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        handed = seen.join(least, "a")
        if larger:
            return handed.where("b > a").select("b", "m").toDF("a", "b").distinct()
        return handed.select("b", "m").union(least.select("a", "m")).toDF("a", "b").where("a != b").distinct()

    edges, before = links.where("a != b").select("a", "b"), None
    for number in range(1_000):
        star(star(edges, True), False).write.parquet(f"{path}/{number}")
        edges = spark.read.schema("a long, b long").parquet(f"{path}/{number}")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
    raise RuntimeError("the components did not settle")
