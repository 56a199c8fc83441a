"""Catching up with waiting messages, the reporting mart, and erasures, stopped and repeated.  All rows are made up."""

import datetime as dt
import glob
import os

import pytest

from tests.builders import TOPIC, topic_row
from tests.conftest import data_root
from vidlake.entities import CHANNEL, COMMENT, VIDEO
from vidlake.operators.channel_mart import channel_day_mart
from vidlake.plans import catch_up, erasure, mart
from vidlake.plans.adhoc import publish_lakes
from vidlake.plans.layout import Layout
from vidlake.session import fresh_database_name
from vidlake.sources import files
from vidlake.sources.lake import read_lake
from vidlake.sources.warehouse import write_days


@pytest.fixture()
def layout(scratch):
    return Layout(scratch, fresh_database_name("test"))


def _files(path):
    return {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{path}/**/*.parquet", recursive=True)}


def _send(spark, layout, rows):
    messages = [topic_row(e.topic, i, f'{{"{e.key}": "{key}"}}' if key else "{cut", ts=f"2025-03-{day:02} 12:00:00") for i, (e, key, day) in enumerate(rows)]
    spark.createDataFrame(messages, TOPIC).write.mode("append").parquet(f"{layout.root}/messages")


def _published(spark, layout):
    rows = catch_up.published_messages(spark, layout).collect()
    return sorted((r.entity, r.load_date.day, r.comment_id or r.video_id or r.channel_id or "") for r in rows)


def test_waiting_days_are_filed_under_their_own_dates(spark, layout):
    _send(spark, layout, [(VIDEO, "v1", 3), (VIDEO, "v2", 5), (VIDEO, None, 5), (CHANNEL, "c1", 4), (VIDEO, "v2", 5)])
    catch_up.load_backlog(spark, VIDEO, layout, f"{layout.root}/messages")  # stopped before it published anything
    catch_up.catch_up(spark, layout, f"{layout.root}/messages")
    expected = [("channel", 4, "c1"), ("video", 3, "v1"), ("video", 5, ""), ("video", 5, "v2"), ("video", 5, "v2")]
    assert _published(spark, layout) == expected
    before = _files(layout.warehouse(VIDEO))
    catch_up.catch_up(spark, layout, f"{layout.root}/messages")
    assert _published(spark, layout) == expected and _files(layout.warehouse(VIDEO)) == before

    _send(spark, layout, [(VIDEO, "late", 3), (COMMENT, "k1", 6)])
    catch_up.catch_up(spark, layout, f"{layout.root}/messages")
    assert _published(spark, layout) == sorted([*expected, ("video", 3, "late"), ("comment", 6, "k1")])
    assert {f: t for f, t in before.items() if "day=5" in f}.items() <= _files(layout.warehouse(VIDEO)).items()


def _lakes(spark):
    return {e.name: read_lake(spark, f"{data_root()}/odd/{e.name}_lake.parquet", e) for e in (CHANNEL, VIDEO, COMMENT)}


def _rows(df):
    return sorted(map(str, df.collect()))


def test_the_mart_equals_a_full_build_after_late_and_replaced_days(spark, layout):
    lakes = _lakes(spark)
    publish_lakes(spark, {n: lake.where("day not in (7, 15, 16)") for n, lake in lakes.items()}, layout)
    assert mart.refresh_channel_mart(spark, layout) and not mart.refresh_channel_mart(spark, layout)
    tables = {e: f"`{layout.database}`.`{e.table}`" for e in (CHANNEL, VIDEO, COMMENT)}
    for day in (15, 16, 7):  # the last one arrives late
        for entity, name in tables.items():
            write_days(spark, lakes[entity.name], name, entity, [dt.date(2025, 3, day)])
        mart.refresh_channel_mart(spark, layout)
    assert _rows(mart.channel_mart(spark, layout)) == _rows(channel_day_mart(*lakes.values()))
    replaced = lakes["comment"].where("day = 9").limit(3)
    write_days(spark, replaced, tables[COMMENT], COMMENT, [dt.date(2025, 3, 9)])
    mart.refresh_channel_mart(spark, layout)
    assert _rows(mart.channel_mart(spark, layout)) == _rows(channel_day_mart(*[spark.table(n) for n in tables.values()]))


def test_erasing_rewrites_only_files_with_a_match_and_can_be_stopped(spark, layout, monkeypatch):
    names = [("Ann", 1), (" ANN ", 1), ("Änn", 1), (None, 1), ("Bob", 2), ("ann", 3), ("An n", 3), ("ANN", 4)]
    data = [("c", "v", f"k{i}", "hi", author, None, 1, 2025, 3, day) for i, (author, day) in enumerate(names)]
    lake = spark.createDataFrame(data, COMMENT.lake_schema).coalesce(1)
    lake.write.partitionBy("year", "month", "day").parquet(layout.lake(COMMENT))
    publish_lakes(spark, {COMMENT.name: lake}, layout)
    before = _files(layout.root)

    moved = []
    put_in_place = files.put_in_place

    def stop_after_two(spark, source, target):
        if len(moved) == 2:
            raise KeyboardInterrupt
        moved.append(target)
        put_in_place(spark, source, target)

    monkeypatch.setattr(files, "put_in_place", stop_after_two)
    with pytest.raises(KeyboardInterrupt):
        erasure.erase_commenters(spark, ["aNN ", " "], layout)
    monkeypatch.undo()
    report = erasure.erase_commenters(spark, ["aNN ", " "], layout).collect()
    assert sum(r.erased for r in report if r.target == "lake") == 4
    for left in (read_lake(spark, layout.lake(COMMENT), COMMENT), spark.table(f"`{layout.database}`.`{COMMENT.table}`")):
        assert sorted(r.comment_id for r in left.collect()) == ["k2", "k3", "k4", "k6"]
    after = _files(layout.root)
    assert all(after[f] == t for f, t in before.items() if "day=2" in f)
    assert erasure.erase_commenters(spark, ["ann"], layout).count() == erasure.erase_commenters(spark, ["", " "], layout).count() == 0
    assert all(_files(layout.root)[f] == t for f, t in after.items())
