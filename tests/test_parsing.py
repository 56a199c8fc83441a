"""Counter, instant and day parsing, author keys and JSON decoding."""

import datetime as dt

from pyspark.sql import functions as F

from tests.builders import TOPIC, topic_row
from vidlake.entities import COMMENT, VIDEO
from vidlake.functions.codec import decode_records, encode_json
from vidlake.functions.parsing import (
    author_key, counter_or_zero, is_integer_text, parse_counter, parse_day_text, parse_iso_utc, utc_day, utc_midnight,
)


def _values(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_counters_parse_only_whole_64_bit_numbers(spark):
    texts = ["0", " 12 ", "00042", "-1", "", "abc", "1.9", "1e3", "2147483648", "9223372036854775807",
             "9223372036854775808", "+5", None]
    assert _values(spark, texts, parse_counter) == [
        0, 12, 42, -1, None, None, None, None, 2147483648, 9223372036854775807, None, None, None]
    assert _values(spark, [None, "abc", "7"], counter_or_zero) == [0, None, 7]
    assert _values(spark, ["12", " 1 ", "x", None], is_integer_text) == [True, True, False, False]


def test_iso_instants_with_and_without_fractions(spark):
    got = _values(spark, ["2025-03-04T12:34:56Z", "2025-03-04T12:34:56.123456Z", "2025-03-04 12:34:56",
                          "2025-03-04T12:34:56+01:00", "garbage", None],
                  lambda c: F.unix_micros(parse_iso_utc(c)))
    base = int(dt.datetime(2025, 3, 4, 12, 34, 56, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    assert got == [base, base + 123456, None, None, None, None]


def test_days_are_utc_whatever_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([("2025-03-04T01:00:00Z",)], "v string")
        row = df.select(utc_day(parse_iso_utc("v")).alias("d"),
                        F.unix_micros(utc_midnight(F.lit(dt.date(2025, 3, 4)))).alias("m")).first()
        assert row["d"] == dt.date(2025, 3, 4)
        assert row["m"] == int(dt.datetime(2025, 3, 4, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_day_text_and_author_key(spark):
    assert _values(spark, ["2025-03-04", "2025-3-4", "2025-02-30", "x", None], parse_day_text) == [
        dt.date(2025, 3, 4), None, None, None, None]
    assert _values(spark, ["  Ann ", "ANN", "", "  ", None], author_key) == ["ann", "ann", "", "", None]


def test_decoding_is_permissive_and_case_sensitive(spark):
    # Made-up messages: good, truncated, empty, extra field, number counters, other-case key.
    rows = [
        topic_row("video_stats", 0, '{"video_id":"v1","view_count":"12","like_count":5,"comment_count":" 3 ",'
                                    '"published_at":"2025-03-01T00:00:00Z","date":"2025-03-02","extra":1}'),
        topic_row("video_stats", 1, '{"video_id":"v2","view_count"'),
        topic_row("video_stats", 2, ""),
        topic_row("video_stats", 3, '{"Video_id":"v3","view_count":"1.9","like_count":1e3,"published_at":"bad"}'),
        topic_row("video_stats", 4, '{"video_id":"v4","view_count":"2147483648","like_count":null}'),
    ]
    df = spark.createDataFrame(rows, TOPIC)
    out = decode_records(df, VIDEO, keep=("offset",)).orderBy("offset").collect()
    assert out[0]["video_id"] == "v1" and out[0]["view_count"] == 12 and out[0]["like_count"] == 5
    assert out[0]["comment_count"] == 3 and out[0]["date"] == dt.datetime(2025, 3, 2)
    assert all(out[i][c] is None for i in (1, 2) for c in VIDEO.fields)
    assert out[3]["video_id"] is None and out[3]["view_count"] is None and out[3]["like_count"] is None
    assert out[3]["published_at"] is None
    assert out[4]["view_count"] == 2147483648 and out[4]["like_count"] is None


def test_encode_then_decode_round_trips(spark):
    # Made-up comment record with a null field, non-ASCII text and a newline.
    rec = spark.createDataFrame(
        [("UCx", "v1", "c1", "héllo\nwörld 😀", None, "2025-03-01T01:02:03Z", 7)],
        "channel_id string, video_id string, comment_id string, text string, author string, published_at string, "
        "like_count bigint",
    )
    msg = rec.select(encode_json(list(COMMENT.fields)).alias("value"))
    back = decode_records(msg, COMMENT).first()
    assert back["text"] == "héllo\nwörld 😀" and back["author"] is None and back["like_count"] == 7
    assert back["published_at"] == dt.datetime(2025, 3, 1, 1, 2, 3)


def test_legacy_int_counters_store_null_above_32_bits(spark):
    got = _values(spark, ["2147483647", "2147483648", " 5 "], lambda c: parse_counter(c, "int"))
    assert got == [2147483647, None, 5]


def test_white_space_newlines_and_long_fractions(spark):
    from vidlake.functions.parsing import author_key, parse_counter, parse_iso_utc

    row = spark.sql("SELECT '\\t Ann\\u00a0\\n' AS author, '12\\n' AS n, '2025-03-01T00:00:00.123456789Z' AS a, '2025-03-01T00:00:00+00:00' AS b")
    got = row.select(author_key("author"), parse_counter("n"), parse_iso_utc("a").cast("string"), parse_iso_utc("b").cast("string")).first()
    assert tuple(got) == ("ann", None, "2025-03-01 00:00:00.123456", "2025-03-01 00:00:00")
