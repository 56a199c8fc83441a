"""Error bounds of the sketches and quality of the sentiment model on the sample tables."""

import math

from pyspark.sql import functions as F

from tests.conftest import data_root
from vidlake.plans import runs


def _dir():
    return data_root() + "/sf0.01"


def test_distinct_commenters_within_bounds(spark):
    d = _dir()
    approx = runs.approx_distinct_commenters_per_video(spark, d)
    lake = spark.read.parquet(f"{d}/comment_lake.parquet").withColumn("k", F.lower(F.trim("author")))
    exact = lake.where("video_id IS NOT NULL AND k <> ''").groupBy("video_id").agg(F.countDistinct("k").alias("e"))
    rows = approx.join(exact, "video_id", "full").collect()
    errors = [abs(r["approx_authors"] - r["e"]) / r["e"] for r in rows]
    assert all(e <= 0.10 for e in errors)
    assert sum(e > 0.05 for e in errors) <= 0.01 * len(errors)


def test_heavy_commenters_within_bounds(spark):
    d = _dir()
    keyed = runs.dedup_comment_lake(spark, d).withColumn("k", F.lower(F.trim("author"))).where("k <> ''")
    n = keyed.count()
    exact = {r["k"]: r["count"] for r in keyed.groupBy("k").count().collect()}
    got = {r["author_key"]: r["approx_comments"] for r in runs.approx_top_commenters(spark, d).collect()}
    assert all(k in got for k, c in exact.items() if c >= 0.001 * n)
    assert all(exact[k] >= 0.0005 * n and abs(v - exact[k]) <= 0.0005 * n for k, v in got.items())


def test_view_quantiles_have_bounded_rank_error(spark):
    d = _dir()
    got = runs.approx_view_quantiles_per_channel(spark, d).collect()
    latest = runs.latest_video_snapshot(spark, d).where("channel_id IS NOT NULL AND view_count IS NOT NULL")
    views = {}
    for r in latest.collect():
        views.setdefault(r["channel_id"], []).append(r["view_count"])
    for r in got:
        values = sorted(views[r["channel_id"]])
        n = len(values)
        assert r["videos"] == n and r["p50"] <= r["p90"] <= r["p99"]
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert any(abs(k - math.ceil(q * n)) <= math.ceil(0.01 * n) for k in ranks)


def test_sentiment_model_beats_the_accuracy_bar_on_held_out_ids(spark):
    preds = runs.train_sentiment_classifier(spark, _dir())
    rows = preds.collect()
    assert rows and all(r["id"] % 5 == 0 for r in rows)
    assert all((r["prediction"] == 1) == (r["probability"] >= 0.5) for r in rows)
    accuracy = sum(r["prediction"] == r["label"] for r in rows) / len(rows)
    assert accuracy >= 0.80


def test_distinct_commenters_of_a_very_large_video(spark):
    from vidlake.operators.sketches import approx_distinct_commenters

    # Made-up comments: one video with 150,000 commenters and one with three.
    rows = spark.range(300_003).selectExpr("if(id < 300000, 'hot', 'small') AS video_id", "concat('u', id % 150000) AS author")
    got = {r["video_id"]: r["approx_authors"] for r in approx_distinct_commenters(rows).collect()}
    assert abs(got["hot"] - 150_000) <= 0.05 * 150_000 and got["small"] == 3
