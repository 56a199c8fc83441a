"""The daily channel, video and comment jobs end to end on hand-made pages."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    CHANNEL_PAGES, COMMENT_PAGES, PLAYLIST_PAGES, VIDEO_PAGES, channel_item, comment_item, page, playlist_item,
    video_item,
)
from vidlake.operators.validation import RejectedItemsError
from vidlake.plans import daily
from vidlake.plans.layout import Layout
from vidlake.session import fresh_database_name
from vidlake.sources.day_outputs import read_day_output

DAY = dt.date(2025, 3, 11)


def _layout(scratch):
    return Layout(root=scratch, database=fresh_database_name("test"))


def _channels(spark):
    # Made-up channels: one complete, one with two items (the last wins), one missing its title,
    # one with hidden statistics and odd counters, and an empty page.
    rows = [
        page("UCa", [channel_item("UCa", views=" 12 ", subs=None, videos="abc")]),
        page("UCb", [channel_item("UCb", title="old"), channel_item("UCb", title="new", country=None)]),
        page("UCc", [channel_item("UCc", title=None)]),
        page("UCd", [channel_item("UCd", statistics=False, published="2020-01-01T00:00:00.5Z")]),
        page("UCe", []),
    ]
    return spark.createDataFrame(rows + rows[:1], CHANNEL_PAGES)


def test_channel_snapshots_are_published_once_per_day(spark, scratch):
    layout = _layout(scratch)
    out = daily.run_channels(spark, _channels(spark), DAY, layout)
    rows = {r["channel_id"]: r for r in out.collect()}
    assert set(rows) == {"UCa", "UCb", "UCd"}
    assert (rows["UCa"]["view_count"], rows["UCa"]["subscriber_count"], rows["UCa"]["video_count"]) == (12, 0, None)
    assert rows["UCb"]["title"] == "new" and rows["UCb"]["country"] is None
    assert (rows["UCd"]["view_count"], rows["UCd"]["video_count"]) == (0, 0)
    assert rows["UCd"]["published_at"] == dt.datetime(2020, 1, 1, 0, 0, 0, 500000)
    assert rows["UCa"]["date"] == dt.datetime(2025, 3, 11) and (rows["UCa"]["year"], rows["UCa"]["day"]) == (2025, 11)
    rejects = read_day_output(spark, layout.rejects(daily.CHANNEL), DAY).collect()
    assert [(r["request_key"], r["missing"]) for r in rejects] == [("UCc", "title")]
    again = daily.run_channels(spark, _channels(spark), DAY, layout)
    assert again.count() == 3
    with pytest.raises(RejectedItemsError):
        daily.run_channels(spark, _channels(spark), DAY, _layout(scratch + "/strict"), strict=True)


def _video_inputs(spark):
    # Made-up uploads: v1 listed twice, v2 private (no details), v3 missing its description.
    channels = spark.createDataFrame([page("UCa", [channel_item("UCa", uploads="UUa")])], CHANNEL_PAGES)
    playlists = spark.createDataFrame([
        page("UUa", [playlist_item("v1"), playlist_item("v2")], next_token="n1"),
        page("UUa", [playlist_item("v1"), playlist_item("v3"), (None,)], page_no=1, token="n1"),
    ], PLAYLIST_PAGES)
    videos = spark.createDataFrame([
        page("v1,v2,v1,v3", [video_item("v1", views="2147483648", likes=None), video_item("v3", description=None)]),
    ], VIDEO_PAGES)
    return channels, playlists, videos


def test_video_snapshots_follow_uploads_to_details(spark, scratch):
    layout = _layout(scratch)
    channels, playlists, videos = _video_inputs(spark)
    out = daily.run_videos(spark, channels, playlists, videos, DAY, layout, batch_size=2)
    rows = [(r["channel_id"], r["video_id"], r["view_count"], r["like_count"]) for r in out.collect()]
    assert sorted(rows) == [("UCa", "v1", 2147483648, 0), ("UCa", "v1", 2147483648, 0)]
    manifest = read_day_output(spark, layout.manifest("video_batches"), DAY)
    assert sorted((r["batch_no"], r["ids"], r["n_ids"]) for r in manifest.collect()) == [(0, "v1,v2", 2), (1, "v1,v3", 2)]
    assert daily.run_videos(spark, channels, playlists, videos, DAY, layout).count() == 2


def test_comments_stop_at_the_first_other_day_comment(spark, scratch):
    layout = _layout(scratch)
    channels, playlists, _ = _video_inputs(spark)
    comments = spark.createDataFrame([
        page("v1", [comment_item("c1", "2025-03-11T10:00:00Z"), comment_item("c2", "2025-03-11T09:00:00Z", text=None)]),
        page("v1", [comment_item("c3", "2025-03-10T09:00:00Z"), comment_item("c4", "2025-03-11T08:00:00Z")], page_no=1),
        page("v3", [comment_item("c5", "2025-03-12T00:00:00Z"), comment_item("c6", "2025-03-11T00:00:00Z")]),
    ], COMMENT_PAGES)
    out = daily.run_comments(spark, channels, playlists, comments, DAY, layout)
    # v1 is listed twice, so its kept comment appears once per listing.
    assert sorted(r["comment_id"] for r in out.collect()) == ["c1", "c1"]
    back = daily.backfill_comments(spark, channels, playlists, comments, DAY, DAY, layout)
    assert sorted(r["comment_id"] for r in back.collect()) == ["c1", "c1", "c4", "c4", "c6"]
    again = daily.backfill_comments(spark, channels, playlists, comments, DAY, DAY, layout)
    assert again.where(F.col("day") == 11).count() == 5


def test_video_items_without_an_id_are_rejected_each(spark, scratch):
    layout = _layout(scratch)
    channels, playlists, _ = _video_inputs(spark)
    videos = spark.createDataFrame([page("v1,v2", [video_item("v1"), video_item(None), video_item(None, title=None)])], VIDEO_PAGES)
    assert daily.run_videos(spark, channels, playlists, videos, DAY, layout).count() == 2
    rejects = read_day_output(spark, layout.rejects(daily.VIDEO), DAY).collect()
    assert sorted((r["pos"], r["missing"]) for r in rejects) == [(1, "id"), (2, "id,title")]


def test_a_retry_after_a_strict_failure_leaves_one_set_of_rejects(spark, scratch):
    layout = _layout(scratch)
    with pytest.raises(RejectedItemsError):
        daily.run_channels(spark, _channels(spark), DAY, layout, strict=True)
    assert daily.run_channels(spark, _channels(spark), DAY, layout).count() == 3
    assert read_day_output(spark, layout.rejects(daily.CHANNEL), DAY).count() == 1


def test_kafka_settings_reach_the_topic(spark, scratch, monkeypatch):
    layout = Layout(scratch, "unused", kafka_servers="broker:9092", starting_offsets="latest")
    seen = {}
    monkeypatch.setattr(daily, "publish", lambda *args, **options: seen.update(sent=options))
    monkeypatch.setattr(daily, "load_messages", lambda *args, **options: seen.update(read=options))
    daily.extract_channels(spark, _channels(spark), DAY, layout)
    daily.load_day(spark, daily.CHANNEL, layout, DAY)
    assert seen["sent"] == {"kind": "kafka", "bootstrap_servers": "broker:9092"}
    assert seen["read"] == seen["sent"] | {"starting_offsets": "latest", "fail_on_data_loss": False}
