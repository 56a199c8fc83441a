"""Topic loads and stateful streams over file topics."""

import datetime as dt

from tests.builders import TOPIC, topic_row
from vidlake.entities import COMMENT, VIDEO
from vidlake.sources.lake import read_lake
from vidlake.streaming import counts, dedup
from vidlake.streaming.load import load_messages


def _arrive(spark, folder, rows):
    """Append made-up topic rows to a file topic, as one new file."""
    spark.createDataFrame(rows, TOPIC).coalesce(1).write.mode("append").parquet(folder)


def _video(vid, views, date="2025-03-10"):
    return f'{{"channel_id":"UCa","video_id":"{vid}","view_count":"{views}","date":"{date}"}}'


def test_each_message_lands_once_across_arrivals_and_reruns(spark, scratch):
    topic, lake, cp = f"{scratch}/topic", f"{scratch}/lake", f"{scratch}/cp"
    day1, day2 = dt.date(2025, 3, 10), dt.date(2025, 3, 11)
    _arrive(spark, topic, [topic_row("video_stats", 0, _video("v1", 1)), topic_row("video_stats", 1, "{broken"),
                           topic_row("channel_stats", 0, "{}")])
    load_messages(spark, VIDEO, day1, topic, lake, cp)
    load_messages(spark, VIDEO, day1, topic, lake, cp)
    assert read_lake(spark, lake, VIDEO).count() == 2
    # A backlogged message dated day 1 arrives and is loaded on day 2.
    _arrive(spark, topic, [topic_row("video_stats", 2, _video("v2", 5, "2025-03-10"))])
    load_messages(spark, VIDEO, day2, topic, lake, cp)
    rows = {(r["video_id"], r["day"], r["date"]) for r in read_lake(spark, lake, VIDEO).collect()}
    assert rows == {("v1", 10, dt.datetime(2025, 3, 10)), (None, 10, None), ("v2", 11, dt.datetime(2025, 3, 10))}


def test_running_comment_counts_survive_a_restart(spark, scratch):
    topic, out, cp = f"{scratch}/topic", f"{scratch}/counts", f"{scratch}/cp"

    def comment(cid, author, ts="2025-03-10T08:00:00Z"):
        return f'{{"video_id":"v1","comment_id":"{cid}","author":"{author}","published_at":"{ts}"}}'

    _arrive(spark, topic, [topic_row("comment_feed", 0, comment("c1", "Ann")),
                           topic_row("comment_feed", 1, comment("c2", " ann "))])
    first = counts.update_comment_counts(spark, topic, out, cp).collect()
    assert [(r["comments"], r["authors"]) for r in first] == [(2, 1)]
    # A republished copy, a new commenter and a late comment from an earlier day.
    _arrive(spark, topic, [topic_row("comment_feed", 2, comment("c1", "Ann")),
                           topic_row("comment_feed", 3, comment("c3", "Bob")),
                           topic_row("comment_feed", 4, comment("c4", "Cy", "2025-02-01T08:00:00Z"))])
    counts.update_comment_counts(spark, topic, out, cp)
    again = counts.update_comment_counts(spark, topic, out, cp)
    got = sorted((r["posted_date"], r["comments"], r["authors"]) for r in again.collect())
    assert got == [(dt.date(2025, 2, 1), 1, 1), (dt.date(2025, 3, 10), 3, 2)]


def test_dedup_keeps_the_earliest_copy_even_when_it_arrives_later(spark, scratch):
    topic, out, cp = f"{scratch}/topic", f"{scratch}/payloads", f"{scratch}/cp"
    payload = _video("v1", 7)
    _arrive(spark, topic, [topic_row("video_stats", 5, payload, ts="2025-03-11 10:00:00"),
                           topic_row("video_stats", 6, "", ts="2025-03-11 10:00:00")])
    dedup.update_distinct_payloads(spark, VIDEO, topic, out, cp)
    _arrive(spark, topic, [topic_row("video_stats", 1, payload, ts="2025-03-11 09:00:00", partition=1),
                           topic_row("video_stats", 2, _video("v2", 1), ts="2025-03-11 09:00:00", partition=1)])
    rows = dedup.update_distinct_payloads(spark, VIDEO, topic, out, cp).collect()
    assert sorted((r["partition"], r["offset"], r["video_id"], r["view_count"]) for r in rows) == [
        (1, 1, "v1", 7), (1, 2, "v2", 1)]
    assert dedup.update_distinct_payloads(spark, VIDEO, topic, out, cp).count() == 2


def test_comment_load_keeps_text_exactly(spark, scratch):
    topic, lake, cp = f"{scratch}/topic", f"{scratch}/lake", f"{scratch}/cp"
    # Made-up comment with padded text, an escaped and an unescaped non-ASCII character.
    msg = '{"comment_id":"c1","text":"  caf\\u00e9 ☕ ","author":"Ann ","like_count":3}'
    _arrive(spark, topic, [topic_row("comment_feed", 0, msg)])
    load_messages(spark, COMMENT, dt.date(2025, 3, 16), topic, lake, cp)
    row = read_lake(spark, lake, COMMENT).first()
    assert (row["text"], row["author"], row["like_count"], row["day"]) == ("  café ☕ ", "Ann ", 3, 16)


def test_publishing_a_day_twice_puts_it_on_the_topic_once(spark, scratch):
    from vidlake.sources.topic import publish, read_topic

    # Made-up records; the second publish of the same day is skipped, also without its log entry.
    recs = spark.createDataFrame([("UCa", "v1")], "channel_id string, video_id string")
    day = dt.date(2025, 3, 11)
    assert publish(recs, "video_stats", ["channel_id", "video_id"], path=f"{scratch}/t", run_date=day)
    assert not publish(recs, "video_stats", ["channel_id", "video_id"], path=f"{scratch}/t", run_date=day)
    spark.createDataFrame([], "run_date date").write.mode("overwrite").parquet(f"{scratch}/t/_publish_log")
    assert not publish(recs, "video_stats", ["channel_id", "video_id"], path=f"{scratch}/t", run_date=day)
    assert read_topic(spark, f"{scratch}/t", "video_stats").count() == 1


def test_streams_over_a_topic_without_their_messages_give_empty_results(spark, scratch):
    topic = f"{scratch}/topic"
    _arrive(spark, topic, [topic_row("channel_stats", 0, "{}")])
    assert dedup.update_distinct_payloads(spark, VIDEO, topic, f"{scratch}/p", f"{scratch}/cp1").count() == 0
    assert counts.update_comment_counts(spark, topic, f"{scratch}/c", f"{scratch}/cp2").count() == 0


def test_a_half_written_day_is_completed_with_new_offsets(spark, scratch):
    from vidlake.sources.topic import publish, read_topic

    # Made-up records, one of them twice; the first attempt stops after two messages, before its log entry.
    rows = [("UCa", "v1"), ("UCa", "v1"), ("UCb", "v2"), ("UCc", "v3")]
    recs = spark.createDataFrame(rows, "channel_id string, video_id string")
    columns, path, day = ["channel_id", "video_id"], f"{scratch}/t", dt.date(2025, 3, 11)
    assert publish(recs.where("channel_id in ('UCb')").union(spark.createDataFrame(rows[:1], recs.schema)),
                   "video_stats", columns, path, day)
    spark.createDataFrame([], "run_date date").write.mode("overwrite").parquet(f"{path}/_publish_log")
    assert publish(recs, "video_stats", columns, path, day)
    assert publish(recs, "video_stats", columns, path, day + dt.timedelta(days=1))
    topic = read_topic(spark, path, "video_stats")
    assert topic.count() == 8 == topic.select("partition", "offset").distinct().count()
    values = [r["value"] for r in topic.collect()]
    assert sorted(values.count(v) for v in set(values)) == [2, 2, 4]


def test_snapshots_replace_old_batches_and_a_stopped_compaction_loses_nothing(spark, scratch):
    from vidlake.streaming import state

    topic, out, cp = f"{scratch}/topic", f"{scratch}/counts", f"{scratch}/cp"

    def comment(cid, author):
        return f'{{"video_id":"v1","comment_id":"{cid}","author":"{author}","published_at":"2025-03-10T08:00:00Z"}}'

    def arrive_and_count(number):  # one made-up comment a run
        _arrive(spark, topic, [topic_row("comment_feed", number, comment(f"c{number}", f"Ann {number}"))])
        return [(r["comments"], r["authors"]) for r in counts.update_comment_counts(spark, topic, out, cp, batches_a_snapshot=2).collect()]

    assert arrive_and_count(0) == [(1, 1)]
    assert not spark.read.parquet(out).isEmpty()
    assert arrive_and_count(1) == [(2, 2)]
    through, folder = state._snapshot(spark, out)
    assert folder and spark.read.parquet(f"{out}/{folder}").count() == 1
    assert state._later_batches(spark, out, through) == []
    assert arrive_and_count(2) == [(3, 3)]
    # A compaction that stopped before its line in the log: its folder, wrong on purpose, isn't read.
    spark.createDataFrame([("v1", dt.date(2025, 3, 10), 99, 99, 9)], f"{counts.SCHEMA}, batch_id bigint").write.parquet(f"{out}/_snapshots/stopped")
    files = {f.split("/counts/")[1].split("/part-")[0] for f in state.versions(spark, out, counts.SCHEMA).inputFiles()}
    assert files == {folder, f"batch_id={through + 1}"}
    assert arrive_and_count(3) == [(4, 4)]


def test_distinct_payloads_keep_their_earliest_copy_in_snapshots(spark, scratch):
    topic, out, cp = f"{scratch}/topic", f"{scratch}/payloads", f"{scratch}/cp"
    payload = _video("v1", 7)
    for offset, ts in ((5, "2025-03-11 10:00:00"), (6, "2025-03-11 11:00:00"), (1, "2025-03-11 09:00:00"), (7, "2025-03-11 12:00:00")):
        _arrive(spark, topic, [topic_row("video_stats", offset, payload, ts=ts)])
        rows = dedup.update_distinct_payloads(spark, VIDEO, topic, out, cp, batches_a_snapshot=1).collect()
    assert [(r["offset"], r["video_id"]) for r in rows] == [(1, "v1")]
