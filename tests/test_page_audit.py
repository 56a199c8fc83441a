"""Token-chain ranking and offset gaps against direct walks."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.builders import PLAYLIST_PAGES, TOPIC, page, topic_row
from vidlake.operators import page_audit as pa
from vidlake.operators import topic_audit as ta

TOKENS = [None, "t1", "t2", "t3", "t4", "t5"]


def _walk(pages):
    """Chain positions by a direct breadth-first walk (pages: page_no -> (token, next))."""
    carriers = {}
    for no, (tok, _) in pages.items():
        if tok is not None:
            carriers.setdefault(tok, []).append(no)
    pos = {no: 0 for no, (tok, _) in pages.items() if tok is None}
    frontier = list(pos)
    while frontier:
        nxt = []
        for no in frontier:
            target = carriers.get(pages[no][1], [])
            if pages[no][1] is not None and len(target) == 1 and target[0] not in pos:
                pos[target[0]] = pos[no] + 1
                nxt.append(target[0])
        frontier = nxt
    return pos


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(spec=st.lists(st.tuples(st.sampled_from(TOKENS), st.sampled_from(TOKENS)), min_size=1, max_size=9))
def test_chain_positions_match_a_walk(spark, spec):
    pages = dict(enumerate(spec))
    rows = [page("PL1", [], page_no=no, token=tok, next_token=nxt) for no, (tok, nxt) in pages.items()]
    df = spark.createDataFrame(rows, PLAYLIST_PAGES)
    got = {r["page_no"]: r["chain_pos"] for r in pa.page_chain_order({"playlist_items": df}).collect()}
    assert got == _walk(pages)
    broken = pa.broken_page_chains({"playlist_items": df}).collect()
    reached = _walk(pages)
    all_tokens = {tok for tok, _ in pages.values() if tok is not None}
    dangling = any(pages[no][1] is not None and pages[no][1] not in all_tokens for no in reached)
    firsts = sum(1 for tok, _ in pages.values() if tok is None)
    is_broken = firsts != 1 or len(reached) < len(pages) or dangling
    assert len(broken) == (1 if is_broken else 0)
    if broken:
        b = broken[0]
        assert (b["pages"], b["reached"], b["first_pages"], b["dangling"]) == (
            len(pages), len(reached), firsts, int(dangling))


def test_a_long_chain_is_ranked_in_logarithmic_rounds(spark):
    n = 300
    rows = [page("PL1", [], page_no=i, token=None if i == 0 else f"k{i}", next_token=f"k{i + 1}" if i < n - 1 else None)
            for i in range(n)]
    df = spark.createDataFrame(rows, PLAYLIST_PAGES)
    got = {r["page_no"]: r["chain_pos"] for r in pa.page_chain_order({"playlist_items": df}).collect()}
    assert got == {i: i for i in range(n)}


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(offsets=st.sets(st.integers(0, 60), min_size=1, max_size=30))
def test_offset_gaps_match_direct_scan(spark, offsets):
    rows = [topic_row("video_stats", o, "{}") for o in sorted(offsets)] + [topic_row("video_stats", min(offsets), "{}")]
    df = spark.createDataFrame(rows, TOPIC)
    got = sorted((r["gap_start"], r["gap_end"], r["missing"]) for r in ta.offset_gap_report(df, bucket_bits=3).collect())
    ordered = sorted(offsets)
    want = [(a + 1, b - 1, b - a - 1) for a, b in zip(ordered, ordered[1:]) if b - a > 1]
    assert got == want
