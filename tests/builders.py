"""Small hand-made API pages and topic rows for unit tests.

All ids, names, texts and counters built here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

CHANNEL_PAGES = (
    "request_key string, page_no int, page_token string, next_page_token string, "
    "items array<struct<id:string, snippet:struct<title:string, description:string, publishedAt:string, country:string>, "
    "statistics:struct<viewCount:string, subscriberCount:string, hiddenSubscriberCount:boolean, videoCount:string>, "
    "contentDetails:struct<relatedPlaylists:struct<uploads:string>>>>, snapshot_date date"
)
PLAYLIST_PAGES = (
    "request_key string, page_no int, page_token string, next_page_token string, "
    "items array<struct<snippet:struct<publishedAt:string, title:string, position:int, "
    "resourceId:struct<kind:string, videoId:string>>>>, snapshot_date date"
)
VIDEO_PAGES = (
    "request_key string, page_no int, page_token string, next_page_token string, "
    "items array<struct<id:string, snippet:struct<publishedAt:string, channelId:string, title:string, description:string>, "
    "statistics:struct<viewCount:string, likeCount:string, commentCount:string>>>, snapshot_date date"
)
COMMENT_PAGES = (
    "request_key string, page_no int, page_token string, next_page_token string, "
    "items array<struct<id:string, snippet:struct<videoId:string, topLevelComment:struct<id:string, "
    "snippet:struct<authorDisplayName:string, textDisplay:string, publishedAt:string, updatedAt:string, likeCount:bigint>>, "
    "totalReplyCount:bigint>>>, snapshot_date date"
)
TOPIC = (
    "topic string, partition int, offset bigint, timestamp timestamp, timestamp_type int, key binary, value binary"
)

DAY = dt.date(2025, 3, 11)


def channel_item(cid, title="t", description="d", published="2020-01-01T00:00:00Z", country="NL",
                 views="10", subs="5", videos="2", uploads=None, statistics=True):
    stats = (views, subs, False, videos) if statistics else None
    return (cid, (title, description, published, country), stats, ((uploads or "UU" + cid[2:],),))


def playlist_item(video_id):
    return (("2025-03-01T00:00:00Z", "x", 0, ("youtube#video", video_id)),)


def video_item(vid, channel="UCa", title="t", description="d", published="2025-03-01T10:00:00Z",
               views="100", likes="10", comments="1"):
    return (vid, (published, channel, title, description), (views, likes, comments))


def comment_item(cid, published, author="Ann", text="hi", likes=1, video="v1"):
    return (cid, (video, (cid, (author, text, published, published, likes)), 0))


def page(key, items, page_no=0, token=None, next_token=None, day=DAY):
    return (key, page_no, token, next_token, items, day)


def topic_row(topic, offset, value, ts="2025-03-11 12:00:00", partition=0):
    data = value.encode("utf-8") if isinstance(value, str) else value
    return (topic, partition, offset, dt.datetime.fromisoformat(ts), 1, None, data)
