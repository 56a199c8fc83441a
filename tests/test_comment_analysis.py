"""Shared audiences, word search and the nameless copy of comments. All comments here are made up."""

import datetime as dt
import itertools
import re

import pytest

from vidlake.entities import COMMENT
from vidlake.operators import sharing
from vidlake.operators.audience import channel_audience_overlap
from vidlake.operators.comment_lake import dedup_comment_lake
from vidlake.plans import comment_search
from vidlake.sources.lake import read_lake


def _comments(spark, rows):
    """Rows of (channel, comment id, text, author, load day)."""
    data = [(c, "v1", i, text, author, dt.datetime(2025, 3, 1), 1, 2025, 3, day) for c, i, text, author, day in rows]
    return spark.createDataFrame(data, COMMENT.lake_schema)


@pytest.mark.parametrize("block", [1, 3, 1000])
def test_audiences_are_compared_in_blocks_of_any_size(spark, block):
    on = {"Ann": "abcdefg", "Bob": "abcdefg", "Cy": "bd", "Di": "a", "": "ab", None: "ab"}
    people = {"ann": "abcdefg", "bob": "abcdefg", "cy": "bd", "di": "a"}
    rows = [(c, f"{n}{c}{again}", "hi", n, 1) for n, channels in on.items() for c in channels for again in range(2)]
    got = {(r.channel_a, r.channel_b): (r.audience_a, r.audience_b, r.shared, round(r.overlap, 6))
           for r in channel_audience_overlap(_comments(spark, rows), block).collect()}
    want = {}
    for a, b in itertools.combinations("abcdefg", 2):
        sides = [{p for p, channels in people.items() if c in channels} for c in (a, b)]
        want[a, b] = (len(sides[0]), len(sides[1]), len(sides[0] & sides[1]), round(len(sides[0] & sides[1]) / len(sides[0] | sides[1]), 6))
    assert got == want


def test_pairs_of_channels_are_counted_where_they_arise(spark):
    rows = [(c, f"{n}{c}", "hi", n, 1) for n in ("Ann", "Bob") for c in "abc"]
    plan = channel_audience_overlap(_comments(spark, rows))._jdf.queryExecution().executedPlan().toString()
    assert 0 < plan.index("Generate") < plan.index("Exchange")


def test_codes_stand_for_commenters_and_need_the_secret(spark, scratch):
    texts = ["thanks @ann and me@mail.example!", "no mail\n here  ", "(@x),@y a@", "@", "", None, "word" * 50_000 + " @a"]
    rows = [("c", f"k{i}", t, a, 1) for i, (t, a) in enumerate(zip(texts, ["Ann", " ANN ", "Bob", " ", None, "bob", "Ann"]))]
    comments = _comments(spark, rows)
    secret = sharing.new_secret(spark, f"{scratch}/secret")
    shared = sharing.shared_comments(comments, secret)
    out = {r.text: r.commenter for r in shared.collect()}
    assert set(out) == {"thanks @ and @", texts[1], "@ @", "@", "", None, "word" * 50_000 + " @"}
    ann, bob = out["thanks @ and @"], out["@ @"]
    assert ann == out[texts[1]] and bob == out[None] and ann != bob and out["@"] is None and out[""] is None
    assert shared.columns == ["channel_id", "video_id", "commenter", "text", "published_at", "like_count"]
    value = spark.read.text(secret).first()[0]
    assert re.fullmatch("[0-9a-f]{64}", value) and value not in shared._jdf.queryExecution().toString()
    again = {r.text: r.commenter for r in sharing.shared_comments(comments, secret).collect()}
    other = {r.commenter for r in sharing.shared_comments(comments, sharing.new_secret(spark, f"{scratch}/other")).collect()}
    assert again == out and not other & {ann, bob}
    spark.createDataFrame([("short",)], "value string").write.text(f"{scratch}/weak")
    with pytest.raises(Exception, match="the secret needs"):
        sharing.shared_comments(comments, f"{scratch}/weak").collect()


def _found(spark, root, *searches, k=20):
    rows = comment_search.search(spark, root, searches, k).collect()
    return sorted((r.search, r.rank, r.comment_id, r.score) for r in rows)


def test_an_index_that_grew_answers_as_a_new_one(spark, scratch):
    days = {
        1: [("k1", "New song, new SONG!"), ("k2", "the song"), ("k3", "???"), ("k4", None)],
        2: [("k1", "a later copy of a song"), ("k5", "song new"), ("k6", "new song")],
        3: [("k7", "Ngọc's new song ٣")],
    }
    lake_path, root = f"{scratch}/lake", f"{scratch}/index"

    def load(day):
        rows = _comments(spark, [("c", i, text, "Ann", day) for i, text in days[day]])
        rows.coalesce(1).write.mode("append").partitionBy("year", "month", "day").parquet(lake_path)

    def check(additions, fresh):
        lake = read_lake(spark, lake_path, COMMENT)
        comment_search.update_index(spark, lake, root)
        comment_search.update_index(spark, lake, root)
        comment_search.update_index(spark, lake, fresh)
        assert len(comment_search._additions(spark, root)) == additions
        asked = ("new song", "SONG, new?", "ngọc", "absent", "?")
        assert _found(spark, root, *asked) == _found(spark, fresh, *asked)

    load(1)
    check(1, f"{scratch}/f1")
    load(3)
    check(2, f"{scratch}/f2")
    load(2)  # a day that arrives late decides which copies count
    check(1, f"{scratch}/f3")
    found = _found(spark, root, "new song", "SONG, new?", "ngọc", "?")
    plain = [row[1:] for row in found if row[0] == "new song"]
    assert plain == [row[1:] for row in found if row[0] == "SONG, new?"]
    assert [row[1] for row in plain] == ["k1", "k5", "k6", "k7", "k2"]  # k5 and k6 tie
    assert [row[2] for row in found if row[0] == "ngọc"] == ["k7"]
    assert len(_found(spark, root, "new song", "new song", k=2)) == 2
    assert dedup_comment_lake(read_lake(spark, lake_path, COMMENT)).count() == 7
