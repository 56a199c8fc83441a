"""Message checks tell texts from numbers.  The messages are made up."""

from tests.builders import TOPIC, topic_row
from vidlake.operators.topic_audit import message_quality_report


def test_only_texts_count_as_bad_dates(spark):
    values = ['"2025-03-01T10:00:00Z"', '"yesterday"', "1741000000", "null", '{"a": 1}', '""']
    rows = [topic_row("video_stats", i, f'{{"video_id": "v", "published_at": {v}}}') for i, v in enumerate(values)]
    report = message_quality_report(spark.createDataFrame([*rows, topic_row("video_stats", 9, '{"published_at": "x')], TOPIC)).first()
    assert (report.messages, report.undecodable, report.bad_published_at) == (7, 1, 2)
