"""Skew-safe numbering and top-k against direct computation."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from vidlake.operators.ranking import number_within_groups, top_k_per_group


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b"]), st.integers(0, 50),
                               st.integers(0, 10**6)), max_size=80, unique_by=lambda r: (r[0], r[1], r[2])),
       parts=st.integers(1, 7))
def test_numbering_matches_sorting_per_group(spark, rows, parts):
    df = spark.createDataFrame(rows, "g string, x int, y int")
    out = number_within_groups(df, ["g"], [F.col("x").desc(), F.col("y").asc()], "n", num_partitions=parts)
    got = sorted((r["g"], r["x"], r["y"], r["n"]) for r in out.collect())
    want = []
    for g in {r[0] for r in rows}:
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[1], r[2]))
        want += [(g, x, y, i + 1) for i, (_, x, y) in enumerate(members)]
    assert got == sorted(want)


def test_numbering_spreads_a_hot_group(spark):
    # One made-up group holding most rows is split over many range partitions.
    df = spark.range(0, 5000).select(F.when(F.col("id") % 10 < 8, "hot").otherwise("cold").alias("g"),
                                     F.col("id").alias("x"))
    out = number_within_groups(df, ["g"], [F.col("x").asc()], "n", num_partitions=8)
    hot = out.where("g = 'hot'").agg(F.min("n"), F.max("n"), F.count("*"), F.countDistinct("n")).first()
    assert tuple(hot) == (1, 4000, 4000, 4000)


def test_top_k_keeps_k_per_group_in_order(spark):
    df = spark.createDataFrame([("a", 5), ("a", 9), ("a", 7), ("b", 1)], "g string, v int")
    out = top_k_per_group(df, ["g"], [F.col("v").desc()], 2)
    assert sorted((r["g"], r["rank"], r["v"]) for r in out.collect()) == [("a", 1, 9), ("a", 2, 7), ("b", 1, 1)]


def test_numbering_does_not_depend_on_sampled_boundaries(spark):
    # An extra column and a tiny sample make a second range partitioning choose other boundaries.
    setting = "spark.sql.execution.rangeExchange.sampleSizePerPartition"
    spark.conf.set(setting, "2")
    try:
        df = spark.range(0, 60_000, 1, 6).selectExpr("concat('g', id % 3) AS g", "hash(id) AS x", "id", "repeat('t', 20) AS extra")
        out = number_within_groups(df, ["g"], [F.col("x").asc(), F.col("id").asc()], "n", num_partitions=8)
        found = out.groupBy("g").agg(F.min("n"), F.max("n"), F.count("*"), F.countDistinct("n")).collect()
    finally:
        spark.conf.unset(setting)
    assert sorted(map(tuple, found)) == [(g, 1, 20_000, 20_000, 20_000) for g in ("g0", "g1", "g2")]
