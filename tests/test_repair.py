"""Repairing the video lake, and forecasting from its snapshots. All videos here are made up."""

import datetime as dt

import pytest

from tests.builders import VIDEO_PAGES, page, video_item
from tests.conftest import data_root
from vidlake.entities import VIDEO
from vidlake.operators import forecast
from vidlake.operators.reconciliation import reconcile_video_lake
from vidlake.operators.video_history import video_day_snapshots
from vidlake.plans import catch_up, repair
from vidlake.plans.layout import Layout
from vidlake.session import fresh_database_name
from vidlake.sources import files
from vidlake.sources.lake import read_lake


def _row(video, views, day, loaded, likes=1):
    return ("UCa", video, "t", "d", None, views, likes, 1, day and dt.datetime(2025, 3, day), 2025, 3, loaded)


def test_a_stopped_repair_is_completed_and_a_repaired_lake_is_left_alone(spark, scratch, monkeypatch):
    layout = Layout(root=scratch, database=fresh_database_name())
    rows = [_row("v1", None, 1, 1), _row("v1", None, 1, 1), _row("v2", 5, 1, 1), _row("v1", None, 2, 3, likes=None),
            _row("gone", None, 2, 3), _row(None, None, None, 3), _row("v2", 9, 2, 4)]
    lake = spark.createDataFrame(rows, VIDEO.lake_schema).coalesce(1)
    lake.write.partitionBy("year", "month", "day").parquet(layout.lake(VIDEO))
    catch_up.publish_changed_days(spark, VIDEO, layout)
    pages = spark.createDataFrame([
        page("a", [video_item("v1", views="10", likes="x"), video_item("v2", views="7")], day=dt.date(2025, 3, 1)),
        page("a", [video_item("v1", views="20"), video_item("new", views="3"), video_item("bad", title=None)], day=dt.date(2025, 3, 2)),
    ], VIDEO_PAGES)

    moved, put_in_place = [], files.put_in_place

    def stop_after_one(spark, source, target):
        if moved:
            raise KeyboardInterrupt
        moved.append(target)
        put_in_place(spark, source, target)

    monkeypatch.setattr(files, "put_in_place", stop_after_one)
    with pytest.raises(KeyboardInterrupt):
        repair.repair_video_lake(spark, pages, layout)
    monkeypatch.undo()
    assert read_lake(spark, layout.lake(VIDEO), VIDEO).count() == len(rows)

    def state(df):
        return sorted(((r.video_id, r.view_count, r.like_count, r.date and r.date.day, r.day) for r in df.collect()), key=str)

    repaired = state(repair.repair_video_lake(spark, pages, layout))
    assert repaired == sorted([("v1", 10, 1, 1, 1), ("v1", 10, 1, 1, 1), ("v2", 5, 1, 1, 1), ("v1", 20, 10, 2, 3), ("gone", None, 1, 2, 3),
                               (None, None, 1, None, 3), ("v2", 9, 1, 2, 4), ("new", 3, 10, 2, 2)], key=str)
    assert state(spark.table(f"`{layout.database}`.`{VIDEO.table}`")) == repaired
    held = set(read_lake(spark, layout.lake(VIDEO), VIDEO).inputFiles())
    assert state(repair.repair_video_lake(spark, pages, layout)) == repaired
    assert set(read_lake(spark, layout.lake(VIDEO), VIDEO).inputFiles()) == held
    assert reconcile_video_lake(pages, read_lake(spark, layout.lake(VIDEO), VIDEO)).where("status = 'missing'").isEmpty()


def test_forecasts_halve_the_error_of_repeating_the_last_count_and_read_nothing_later(spark):
    snapshots = video_day_snapshots(read_lake(spark, data_root() + "/sf0.01/video_lake.parquet", VIDEO)).cache()
    for as_of in (dt.date(2025, 3, 6), dt.date(2025, 3, 9)):
        forecasts = forecast.forecast_video_views(snapshots, as_of)
        errors = forecast.forecast_errors(forecasts, snapshots).collect()
        assert len(errors) == 7 and all(2 * e.forecast_error <= e.last_views_error for e in errors)
        cut = forecast.forecast_video_views(snapshots.where(snapshots.snapshot_date <= as_of), as_of)
        assert sorted(map(tuple, cut.collect())) == sorted(map(tuple, forecasts.collect()))


def test_forecasts_follow_the_typical_gain(spark):
    rows = [("steady", day, 100 * day) for day in range(1, 6)] + [("two", 1, 1), ("two", 2, 2)]
    rows += [("corrected", 1, 100), ("corrected", 2, 9_000), ("corrected", 3, 120), ("corrected", 5, 140), ("corrected", 4, None)]
    rows += [("falling", day, 100 - day) for day in range(1, 5)]
    snapshots = spark.createDataFrame([(v, dt.date(2025, 3, d), n) for v, d, n in rows], "video_id string, snapshot_date date, view_count bigint")
    last = {r.video_id: (r.last_views, r.forecast_views) for r in
            forecast.forecast_video_views(snapshots, dt.date(2025, 3, 5)).where("forecast_date = '2025-03-12'").collect()}
    assert last == {"steady": (500, 1200), "corrected": (140, 210), "falling": (96, 96)}
