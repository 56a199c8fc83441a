"""Ready-to-run jobs over a folder of tables.

Each function takes a SparkSession and ``data_dir``, the folder holding the
landed pages (``channel_pages``, ``playlist_pages``, ``video_pages``,
``comment_pages``), the topic (``topic_messages``), the lakes
(``channel_lake``, ``video_lake``, ``comment_lake``) and ``labelled_texts`` as
Parquet, reads the whole tables it needs and returns the job's result as a
DataFrame.  Jobs that write (topics, lakes, checkpoints, catalog tables,
models) do so in a fresh folder below the session's checkpoint folder and a
fresh catalog database, so runs never interfere with each other.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidlake.entities import CHANNEL, COMMENT, PARTITION_COLUMNS, VIDEO
from vidlake.operators import audience as au
from vidlake.operators import channels as ch
from vidlake.operators import comment_lake as cl
from vidlake.operators import commenter_cohorts as cc
from vidlake.operators import comment_words as cw
from vidlake.operators import comments as cm
from vidlake.operators import forecast as fc
from vidlake.operators import page_audit as pa
from vidlake.operators import profile as pr
from vidlake.operators import reconciliation as rc
from vidlake.operators import sentiment as se
from vidlake.operators import sharing as sh
from vidlake.operators import sketches as sk
from vidlake.operators import topic_audit as ta
from vidlake.operators import validation as va
from vidlake.operators import video_history as vh
from vidlake.operators import videos as vi
from vidlake.plans import adhoc, catch_up, comment_search, daily, dimension, erasure, mart, repair
from vidlake.plans.layout import Layout
from vidlake.plans.publish import publish_day
from vidlake.session import fresh_database_name, fresh_work_dir, read_table, stored
from vidlake.sources.lake import read_lake
from vidlake.sources.pages import ENDPOINT_TABLES
from vidlake.streaming import counts, dedup
from vidlake.streaming.load import load_messages

DAILY_RUN_DATE = date(2025, 3, 11)
PUBLISH_RUN_DATE = date(2025, 3, 12)
LOAD_RUN_DATE = date(2025, 3, 16)
ERASED_AUTHORS = ("Minh Quan", "Lan Vireo", "Ngọc Lũy", "Zuri Ôn", "Pax Yeats")
FORECAST_DATE = date(2025, 3, 9)
SEARCHES = ("new song", "please watch again", "Episode LOL")
BACKFILL_FIRST, BACKFILL_LAST = date(2025, 3, 3), date(2025, 3, 16)


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def _lake(spark: SparkSession, data_dir: str, entity) -> DataFrame:
    return read_lake(spark, f"{data_dir.rstrip('/')}/{entity.name}_lake.parquet", entity)


def _topic_path(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/topic_messages.parquet"


def _layout(spark: SparkSession, purpose: str) -> Layout:
    return Layout(root=fresh_work_dir(spark, purpose), database=fresh_database_name())


def _pages(spark: SparkSession, data_dir: str, *endpoints: str) -> dict[str, DataFrame]:
    return {e: _t(spark, data_dir, ENDPOINT_TABLES[e]) for e in endpoints}


def _dedup_comments(spark, data_dir):
    return cl.dedup_comment_lake(_lake(spark, data_dir, COMMENT))


def _video_snapshots(spark, data_dir):
    return vh.video_day_snapshots(_lake(spark, data_dir, VIDEO))


# Comment lake analytics

def dedup_comment_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    return _dedup_comments(spark, data_dir)


def daily_comment_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.daily_comment_volume(_dedup_comments(spark, data_dir))


def top_commenters_per_channel(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return cl.top_commenters_per_channel(_dedup_comments(spark, data_dir), k)


def top_liked_comments_per_video(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return cl.top_liked_comments_per_video(_dedup_comments(spark, data_dir), k)


def cross_channel_commenters(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.cross_channel_commenters(_dedup_comments(spark, data_dir))


def commenter_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return cc.commenter_retention(_dedup_comments(spark, data_dir))


def trending_comment_words(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return cw.trending_words(_dedup_comments(spark, data_dir), k)


def spam_campaigns(spark: SparkSession, data_dir: str, min_words: int = 6) -> DataFrame:
    return cw.spam_campaigns(_dedup_comments(spark, data_dir), min_words)


def channel_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    return au.channel_audience_overlap(_dedup_comments(spark, data_dir))


def search_comments(spark: SparkSession, data_dir: str, searches: Iterable[str] = SEARCHES, k: int = 20) -> DataFrame:
    """Index all comments and return the best ones for each search."""
    root = fresh_work_dir(spark, "comment_index")
    comment_search.update_index(spark, _lake(spark, data_dir, COMMENT), root)
    return comment_search.search(spark, root, searches, k)


def share_comments(spark: SparkSession, data_dir: str, secret_path: str | None = None) -> DataFrame:
    """Write a copy of all comments without commenters' names and return it.

    ``secret_path`` is a text file with the secret behind the commenters' codes; without one, a new secret is made,
    and the codes match those of no other copy.
    """
    secret_path = secret_path or sh.new_secret(spark, fresh_work_dir(spark, "sharing_secret"))
    return stored(sh.shared_comments(_dedup_comments(spark, data_dir), secret_path), "shared_comments")


def newest_first_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.newest_first_positions(_lake(spark, data_dir, COMMENT))


# Video and channel history

def video_day_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return _video_snapshots(spark, data_dir)


def latest_video_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return vh.latest_video_snapshot(_video_snapshots(spark, data_dir))


def video_daily_view_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    return vh.video_daily_view_gain(_video_snapshots(spark, data_dir))


def channel_daily_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return vh.channel_daily_growth(_lake(spark, data_dir, CHANNEL))


def top_videos_by_view_gain(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return vh.top_videos_by_view_gain(vh.video_daily_view_gain(_video_snapshots(spark, data_dir)), k)


def unusual_view_gains(spark: SparkSession, data_dir: str, factor: float = 3.0) -> DataFrame:
    return vh.unusual_view_gains(vh.video_daily_view_gain(_video_snapshots(spark, data_dir)), factor)


def forecast_video_views(spark: SparkSession, data_dir: str, as_of: date = FORECAST_DATE) -> DataFrame:
    """Forecast the week after ``as_of``; errors on days that already have snapshots are written beside the forecasts."""
    root = fresh_work_dir(spark, "view_forecast")
    snapshots = _video_snapshots(spark, data_dir)
    fc.forecast_video_views(snapshots, as_of).write.parquet(f"{root}/forecasts")
    forecasts = spark.read.parquet(f"{root}/forecasts")
    fc.forecast_errors(forecasts, snapshots).coalesce(1).write.json(f"{root}/errors")
    return forecasts


def video_engagement_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return vh.video_engagement_rates(vh.latest_video_snapshot(_video_snapshots(spark, data_dir)))


def channel_day_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return vh.channel_day_summary(_video_snapshots(spark, data_dir))


def new_videos_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return vh.new_videos_per_day(_video_snapshots(spark, data_dir))


def videos_missing_from_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return vh.videos_missing_from_snapshot(_video_snapshots(spark, data_dir))


def counter_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    return vh.counter_regressions(_video_snapshots(spark, data_dir))


def video_title_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return vh.video_title_history(vi.video_titles(_t(spark, data_dir, "video_pages")))


def comment_collection_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    gains = vh.video_daily_view_gain(_video_snapshots(spark, data_dir))
    volume = cl.daily_comment_volume(_dedup_comments(spark, data_dir))
    return vh.comment_collection_coverage(gains, volume)


def reconcile_video_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    return rc.reconcile_video_lake(_t(spark, data_dir, "video_pages"), _lake(spark, data_dir, VIDEO))


def repair_video_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy and publish the video lake, repair both from the landed pages and return the lake."""
    layout = _layout(spark, "repair")
    lake = _lake(spark, data_dir, VIDEO).hint("rebalance", *PARTITION_COLUMNS)
    lake.write.partitionBy(*PARTITION_COLUMNS).parquet(layout.lake(VIDEO))
    catch_up.publish_changed_days(spark, VIDEO, layout)
    return repair.repair_video_lake(spark, _t(spark, data_dir, "video_pages"), layout)


def upsert_video_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    root = fresh_work_dir(spark, "video_dimension")
    return dimension.upsert_video_dimension(spark, _lake(spark, data_dir, VIDEO), root)


# Landed pages

def channel_page_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return ch.channel_page_items(_t(spark, data_dir, "channel_pages"))


def uploads_playlists(spark: SparkSession, data_dir: str) -> DataFrame:
    return ch.uploads_playlists(_t(spark, data_dir, "channel_pages"))


def channel_hidden_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    return ch.channel_hidden_subscribers(_t(spark, data_dir, "channel_pages"))


def last_channel_item(spark: SparkSession, data_dir: str) -> DataFrame:
    return ch.last_channel_item(_t(spark, data_dir, "channel_pages"))


def playlist_video_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return vi.playlist_video_ids(_t(spark, data_dir, "playlist_pages"))


def channel_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return vi.channel_uploads(_t(spark, data_dir, "channel_pages"), _t(spark, data_dir, "playlist_pages"))


def video_id_batches(spark: SparkSession, data_dir: str, size: int = 50) -> DataFrame:
    return vi.video_id_batches(channel_uploads(spark, data_dir), size)


def video_detail_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return vi.video_detail_items(_t(spark, data_dir, "video_pages"))


def missing_video_details(spark: SparkSession, data_dir: str) -> DataFrame:
    return vi.missing_video_details(channel_uploads(spark, data_dir), _t(spark, data_dir, "video_pages"))


def comment_thread_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return cm.comment_thread_items(_t(spark, data_dir, "comment_pages"))


def same_day_comment_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return cm.same_day_comment_feed(_t(spark, data_dir, "comment_pages"))


def feed_cut_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    return cm.feed_cut_diagnostics(_t(spark, data_dir, "comment_pages"))


def repeated_feed_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    return cm.repeated_feed_threads(_t(spark, data_dir, "comment_pages"))


def comment_reply_leaders(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return cm.comment_reply_leaders(_t(spark, data_dir, "comment_pages"), k)


def rejected_items(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Write all incomplete items aside and return them; ``strict`` fails if there are any."""
    rejects = stored(va.rejected_items(_t(spark, data_dir, "channel_pages"), _t(spark, data_dir, "video_pages"),
                                       _t(spark, data_dir, "comment_pages")), "rejects")
    va.enforce(rejects, strict)
    return rejects


def landed_page_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return pa.landed_page_duplicates(_pages(spark, data_dir, *ENDPOINT_TABLES))


def page_chain_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return pa.page_chain_order(_pages(spark, data_dir, "playlist_items", "comment_threads"))


def broken_page_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    return pa.broken_page_chains(_pages(spark, data_dir, "playlist_items", "comment_threads"))


def counter_overflow_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return pa.counter_overflow_report(_t(spark, data_dir, "channel_pages"), _t(spark, data_dir, "video_pages"))


def counter_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    return pa.counter_parse_failures(_t(spark, data_dir, "channel_pages"), _t(spark, data_dir, "video_pages"))


# Daily jobs

def daily_channel_snapshots(spark: SparkSession, data_dir: str, run_date: date = DAILY_RUN_DATE) -> DataFrame:
    return daily.run_channels(spark, _t(spark, data_dir, "channel_pages"), run_date, _layout(spark, "channels"))


def daily_video_snapshots(spark: SparkSession, data_dir: str, run_date: date = DAILY_RUN_DATE) -> DataFrame:
    return daily.run_videos(spark, _t(spark, data_dir, "channel_pages"), _t(spark, data_dir, "playlist_pages"),
                            _t(spark, data_dir, "video_pages"), run_date, _layout(spark, "videos"))


def daily_new_comments(spark: SparkSession, data_dir: str, run_date: date = DAILY_RUN_DATE) -> DataFrame:
    return daily.run_comments(spark, _t(spark, data_dir, "channel_pages"), _t(spark, data_dir, "playlist_pages"),
                              _t(spark, data_dir, "comment_pages"), run_date, _layout(spark, "comments"))


def backfill_comments_by_date(spark: SparkSession, data_dir: str, first_date: date = BACKFILL_FIRST,
                              last_date: date = BACKFILL_LAST) -> DataFrame:
    return daily.backfill_comments(spark, _t(spark, data_dir, "channel_pages"), _t(spark, data_dir, "playlist_pages"),
                                   _t(spark, data_dir, "comment_pages"), first_date, last_date,
                                   _layout(spark, "backfill"))


# Lake loads and publishing

def _load(spark: SparkSession, data_dir: str, entity, run_date: date) -> DataFrame:
    layout = _layout(spark, f"load_{entity.name}")
    load_messages(spark, entity, run_date, _topic_path(data_dir), layout.lake(entity), layout.checkpoint(entity))
    return read_lake(spark, layout.lake(entity), entity)


def load_video_messages(spark: SparkSession, data_dir: str, run_date: date = LOAD_RUN_DATE) -> DataFrame:
    return _load(spark, data_dir, VIDEO, run_date)


def load_channel_messages(spark: SparkSession, data_dir: str, run_date: date = LOAD_RUN_DATE) -> DataFrame:
    return _load(spark, data_dir, CHANNEL, run_date)


def load_comment_messages(spark: SparkSession, data_dir: str, run_date: date = LOAD_RUN_DATE) -> DataFrame:
    return _load(spark, data_dir, COMMENT, run_date)


def catch_up_from_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and publish all days that wait on the three topics; return the published rows."""
    layout = _layout(spark, "catch_up")
    catch_up.catch_up(spark, layout, _topic_path(data_dir))
    return catch_up.published_messages(spark, layout)


def _publish(spark: SparkSession, data_dir: str, entity, run_date: date) -> DataFrame:
    layout = _layout(spark, f"publish_{entity.name}")
    return publish_day(spark, _lake(spark, data_dir, entity), entity, run_date, layout.database,
                       layout.warehouse(entity), database_location=layout.database_location)


def publish_video_day(spark: SparkSession, data_dir: str, run_date: date = PUBLISH_RUN_DATE) -> DataFrame:
    return _publish(spark, data_dir, VIDEO, run_date)


def publish_channel_day(spark: SparkSession, data_dir: str, run_date: date = PUBLISH_RUN_DATE) -> DataFrame:
    return _publish(spark, data_dir, CHANNEL, run_date)


def publish_comment_day(spark: SparkSession, data_dir: str, run_date: date = PUBLISH_RUN_DATE) -> DataFrame:
    return _publish(spark, data_dir, COMMENT, run_date)


def sql_over_lakes(spark: SparkSession, data_dir: str, statement: str, params: dict | None = None) -> DataFrame:
    """Publish all days of the three lakes to new catalog tables and run a user statement over those."""
    layout = _layout(spark, "sql")
    adhoc.publish_lakes(spark, {e.name: _lake(spark, data_dir, e) for e in (CHANNEL, VIDEO, COMMENT)}, layout)
    return adhoc.run_sql(spark, statement, layout, params)


def adhoc_sql(spark: SparkSession, data_dir: str, since: date = date(1970, 1, 1)) -> DataFrame:
    """The example channel activity report over all days, or from ``since`` on."""
    return sql_over_lakes(spark, data_dir, adhoc.CHANNEL_ACTIVITY_SQL, {"since": since})


def erase_commenters(spark: SparkSession, data_dir: str, authors: Iterable[str] = ERASED_AUTHORS) -> DataFrame:
    """Copy and publish the comment lake, erase the authors from both and return what is left of the lake."""
    layout = _layout(spark, "erase")
    path = layout.lake(COMMENT)
    _lake(spark, data_dir, COMMENT).hint("rebalance", *PARTITION_COLUMNS).write.partitionBy(*PARTITION_COLUMNS).parquet(path)
    adhoc.publish_lakes(spark, {COMMENT.name: read_lake(spark, path, COMMENT)}, layout)
    erasure.erase_commenters(spark, authors, layout)
    return read_lake(spark, path, COMMENT)


def channel_day_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the three lakes and build the channel reporting mart from the published tables."""
    layout = _layout(spark, "channel_mart")
    adhoc.publish_lakes(spark, {e.name: _lake(spark, data_dir, e) for e in (CHANNEL, VIDEO, COMMENT)}, layout)
    mart.refresh_channel_mart(spark, layout)
    return mart.channel_mart(spark, layout)


# Streams over the topic

def stream_comment_counts_per_video_day(spark: SparkSession, data_dir: str) -> DataFrame:
    root = fresh_work_dir(spark, "comment_counts")
    return counts.update_comment_counts(spark, _topic_path(data_dir), f"{root}/counts", f"{root}/checkpoint")


def stream_dedup_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    root = fresh_work_dir(spark, "video_dedup")
    return dedup.update_distinct_payloads(spark, VIDEO, _topic_path(data_dir), f"{root}/payloads",
                                          f"{root}/checkpoint")


# Topic checks

def message_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ta.message_quality_report(_t(spark, data_dir, "topic_messages"))


def offset_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ta.offset_gap_report(_t(spark, data_dir, "topic_messages"))


def republished_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return ta.republished_messages(_t(spark, data_dir, "topic_messages"))


def topic_backlog_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return ta.topic_backlog_by_day(_t(spark, data_dir, "topic_messages"))


# Profiling

def video_lake_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.null_counts(_lake(spark, data_dir, VIDEO))


def comment_lake_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.null_counts(_lake(spark, data_dir, COMMENT))


def channel_lake_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.null_counts(_lake(spark, data_dir, CHANNEL))


def lake_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.row_counts({e.name: _lake(spark, data_dir, e) for e in (CHANNEL, VIDEO, COMMENT)})


def lake_partition_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    out = None
    for e in (CHANNEL, VIDEO, COMMENT):
        inv = pr.partition_inventory(_lake(spark, data_dir, e), e, e.name)
        out = inv if out is None else out.unionByName(inv)
    return out


def load_latency_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    out = None
    for e in (CHANNEL, VIDEO, COMMENT):
        prof = pr.load_latency_profile(_lake(spark, data_dir, e), e, e.name)
        out = prof if out is None else out.unionByName(prof)
    return out


def distinct_channel_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.distinct_channel_countries(_lake(spark, data_dir, CHANNEL))


def lake_rows_on_day_of_month(spark: SparkSession, data_dir: str, day_of_month: int = 6) -> DataFrame:
    return pr.rows_on_day_of_month(_lake(spark, data_dir, VIDEO), day_of_month)


def preview_rows(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    lake = _lake(spark, data_dir, VIDEO)
    first = ["video_id", "date", "year", "month", "day"]
    order = first + [c for c in lake.columns if c not in first]
    return pr.preview(lake, order, n)


def label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.label_counts(_t(spark, data_dir, "labelled_texts"))


def distinct_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.distinct_values(_t(spark, data_dir, "labelled_texts"), "target")


def binarised_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.binarise(_t(spark, data_dir, "labelled_texts"))


def positive_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.positive_texts(_t(spark, data_dir, "labelled_texts"))


# Sketches

def approx_distinct_commenters_per_video(spark: SparkSession, data_dir: str) -> DataFrame:
    return sk.approx_distinct_commenters(_lake(spark, data_dir, COMMENT))


def approx_view_quantiles_per_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    return sk.approx_view_quantiles(vh.latest_video_snapshot(_video_snapshots(spark, data_dir)))


def approx_top_commenters(spark: SparkSession, data_dir: str) -> DataFrame:
    return sk.approx_top_commenters(_dedup_comments(spark, data_dir))


# Sentiment

def _trained(spark: SparkSession, data_dir: str):
    examples = se.labelled_examples(_t(spark, data_dir, "labelled_texts"))
    train_rows, test_rows = se.held_out(examples)
    model = se.train(train_rows)
    return model, test_rows


def train_sentiment_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save the model and its test accuracy, and return the held-out predictions."""
    root = fresh_work_dir(spark, "sentiment")
    model, test_rows = _trained(spark, data_dir)
    model.write().save(f"{root}/model")
    predictions = se.predict(model, test_rows, ["id", "label"])
    result = predictions.select("id", "label", "prediction", "probability")
    result.write.parquet(f"{root}/test_predictions")
    scored = spark.read.parquet(f"{root}/test_predictions")
    scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
               F.count(F.lit(1)).alias("test_rows")).write.json(f"{root}/metrics")
    return scored


def score_comment_sentiment(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Score the comment lake with the model saved at ``model_path``; without one, train it first."""
    model = PipelineModel.load(model_path) if model_path else _trained(spark, data_dir)[0]
    return se.comment_sentiment_by_video_day(model, _dedup_comments(spark, data_dir))
