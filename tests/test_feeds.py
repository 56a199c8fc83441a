"""Feed cuts: take-while, plain date filter and diagnostics against a direct loop."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.builders import COMMENT_PAGES, comment_item, page
from vidlake.operators import comments as cm

DAY = dt.date(2025, 3, 11)
STAMPS = ["2025-03-11T09:00:00Z", "2025-03-10T09:00:00Z", "2025-03-12T09:00:00Z", None]


def _pages(feeds):
    """Build comment pages: feeds = {video: [[stamp index, ...] per page]} (made-up ids)."""
    rows = []
    for video, pages in feeds.items():
        for page_no, stamps in enumerate(pages):
            items = [comment_item(f"{video}-{page_no}-{i}", STAMPS[s], video=video) for i, s in enumerate(stamps)]
            rows.append(page(video, items, page_no=page_no + 1))
    return rows


def _expected(feeds):
    kept, diag = set(), {}
    for video, pages in feeds.items():
        flat = [(p + 1, i, s) for p, stamps in enumerate(pages) for i, s in enumerate(stamps)]
        if not flat:
            continue
        first_break = next((k for k, (_, _, s) in enumerate(flat) if s != 0), None)
        for k, (p, i, s) in enumerate(flat):
            if first_break is None or k < first_break:
                kept.add((video, p, i))
        same = sum(1 for _, _, s in flat if s == 0)
        diag[video] = (len(flat), first_break if first_break is not None else len(flat), same, first_break)
    return kept, diag


feeds_strategy = st.dictionaries(
    st.sampled_from(["va", "vb", "vc"]),
    st.lists(st.lists(st.sampled_from([0, 0, 0, 1, 2, 3]), max_size=6), max_size=4),
    max_size=3,
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(feeds=feeds_strategy)
def test_take_while_and_diagnostics_match_a_loop(spark, feeds):
    df = spark.createDataFrame(_pages(feeds), COMMENT_PAGES)
    kept, diag = _expected(feeds)
    got = {(r["video_id"], r["page_no"], r["pos"]) for r in cm.same_day_comment_feed(df).collect()}
    assert got == kept
    rows = {r["video_id"]: (r["items"], r["take_while"], r["same_day"], r["first_break_pos"])
            for r in cm.feed_cut_diagnostics(df).collect()}
    assert rows == diag


def test_feed_led_by_old_pinned_comment_keeps_nothing(spark):
    # Made-up feed: pinned old comment first, then today's comments over two pages.
    rows = [
        page("v1", [comment_item("old", "2025-01-01T00:00:00Z"), comment_item("a", "2025-03-11T10:00:00Z")]),
        page("v1", [comment_item("b", "2025-03-11T09:00:00Z")], page_no=1),
        page("v2", [comment_item("c", "2025-03-11T10:00:00Z"), comment_item("d", "2025-03-10T10:00:00Z"),
                    comment_item("e", "2025-03-11T08:00:00Z")]),
    ]
    df = spark.createDataFrame(rows, COMMENT_PAGES)
    got = sorted(r["comment_id"] for r in cm.same_day_comment_feed(df).collect())
    assert got == ["c"]
    matching = sorted(r["item"]["id"] for r in cm.matching_items(df).collect())
    assert matching == ["a", "b", "c", "e"]


def test_landed_copies_count_once_and_repeats_are_found(spark):
    # Made-up feed whose second page repeats the last thread of the first, landed twice.
    first = page("v1", [comment_item("a", "2025-03-11T10:00:00Z"), comment_item("b", "2025-03-11T09:00:00Z")])
    second = page("v1", [comment_item("b", "2025-03-11T09:00:00Z"), comment_item("c", "2025-03-11T08:00:00Z")],
                  page_no=1)
    df = spark.createDataFrame([first, first, second], COMMENT_PAGES)
    assert cm.comment_thread_items(df).count() == 4
    rep = cm.repeated_feed_threads(df).collect()
    assert [(r["comment_id"], r["occurrences"], r["first_page_no"], r["first_pos"]) for r in rep] == [("b", 2, 0, 1)]
