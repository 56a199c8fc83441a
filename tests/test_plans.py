"""Physical plan checks: no Python evaluation, no unpartitioned windows, pruned scans."""

import contextlib
import io
import json

import pytest

from tests.conftest import data_root
from vidlake.plans import runs

# Jobs that only build a plan when called (the others run streams, writes or training first).
PLANNED = [
    "dedup_comment_lake", "daily_comment_volume", "top_commenters_per_channel", "top_liked_comments_per_video",
    "cross_channel_commenters", "video_title_history", "comment_collection_coverage", "rejected_items",
    "newest_first_positions", "feed_cut_diagnostics", "counter_overflow_report", "counter_parse_failures",
    "repeated_feed_threads", "landed_page_duplicates", "channel_page_items", "uploads_playlists",
    "playlist_video_ids", "channel_uploads", "video_id_batches", "video_detail_items", "missing_video_details",
    "comment_thread_items", "same_day_comment_feed", "last_channel_item", "video_lake_null_profile",
    "lake_row_counts", "label_counts", "distinct_targets", "binarised_targets", "positive_texts",
    "lake_rows_on_day_of_month", "preview_rows", "distinct_channel_countries", "lake_partition_inventory",
    "approx_distinct_commenters_per_video", "approx_view_quantiles_per_channel", "approx_top_commenters",
    "message_quality_report", "offset_gap_report", "republished_messages", "topic_backlog_by_day",
    "video_day_snapshots", "latest_video_snapshot", "video_daily_view_gain", "channel_daily_growth",
    "top_videos_by_view_gain", "video_engagement_rates", "channel_day_summary", "new_videos_per_day",
    "videos_missing_from_snapshot", "counter_regressions", "comment_reply_leaders", "load_latency_profile", "channel_hidden_subscribers",
]
# The one job that runs Python by design: per-partition frequency summaries.
PYTHON_ALLOWED = set()
# A window over at most n rows, after the ordered limit.
GLOBAL_WINDOW_ALLOWED = {"preview_rows"}


def _nodes(df):
    return json.loads(df._jdf.queryExecution().sparkPlan().toJSON())


@pytest.mark.parametrize("name", PLANNED)
def test_plan_shape(spark, name):
    df = getattr(runs, name)(spark, data_root() + "/sf0.001")
    nodes = _nodes(df)
    classes = [n["class"].rsplit(".", 1)[-1] for n in nodes]
    if name not in PYTHON_ALLOWED:
        assert not [c for c in classes if "Python" in c or "Pandas" in c], classes
    if name not in GLOBAL_WINDOW_ALLOWED:
        unpartitioned = [n for n in nodes if n["class"].endswith("WindowExec") and not n.get("partitionSpec")]
        assert not unpartitioned


def _read_schemas(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return [line.split("ReadSchema: ", 1)[1] for line in buf.getvalue().splitlines() if "ReadSchema: " in line]


def test_feed_checks_never_read_comment_texts(spark):
    for name in ("same_day_comment_feed", "feed_cut_diagnostics", "repeated_feed_threads"):
        schemas = _read_schemas(getattr(runs, name)(spark, data_root() + "/sf0.001"))
        assert schemas and all("textDisplay" not in s and "authorDisplayName" not in s for s in schemas)


def test_counter_checks_never_read_descriptions(spark):
    schemas = _read_schemas(runs.counter_parse_failures(spark, data_root() + "/sf0.001"))
    assert schemas and all("description" not in s for s in schemas)
