"""Copies of landed pages are dropped without moving the pages that landed once."""

from tests.builders import VIDEO_PAGES, page, video_item
from vidlake.sources import pages as pg

FIELDS = pg.fields(pg.VIDEO_FIELDS, "id", "title")


def _landed(spark, copies):
    # Made-up pages: (request, page number, how often it landed).
    rows = [page(key, [video_item(f"{key}{no}")], page_no=no) for key, no, times in copies for _ in range(times)]
    return spark.createDataFrame(rows, VIDEO_PAGES)


def _ids(df):
    return sorted((r["request_key"], r["page_no"], [i["id"] for i in r["items"]]) for r in df.collect())


def test_each_page_stays_once(spark):
    landed = [("a", no, 1 + (no % 10 == 0) * 2) for no in range(100)] + [("b", 0, 1)]
    got = _ids(pg.distinct_pages(_landed(spark, landed), FIELDS))
    assert got == sorted((k, no, [f"{k}{no}"]) for k, no, _ in landed)
    assert pg.distinct_pages(_landed(spark, landed).limit(0), FIELDS).count() == 0


def test_only_repeated_pages_are_shuffled(spark):
    table = _landed(spark, [("a", no, 1) for no in range(200)] + [("b", 0, 2), ("b", 1, 3)])
    moved = table.where(pg._may_repeat(table))
    assert {r["request_key"] for r in moved.collect()} == {"b"} and moved.count() == 5


def test_full_bitmaps_change_nothing_but_the_way(spark, monkeypatch):
    monkeypatch.setattr(pg, "BITMAPS", 1)
    monkeypatch.setattr(pg, "BITMAP_BITS", 2)
    landed = [("a", no, 1 + no % 2) for no in range(60)]
    assert len(_ids(pg.distinct_pages(_landed(spark, landed), FIELDS))) == 60
