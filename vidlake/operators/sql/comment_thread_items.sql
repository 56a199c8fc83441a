-- One typed row per thread of every distinct comment page.
WITH i AS (SELECT snapshot_date, request_key, page_no, unnest(items) AS item, unnest(range(len(items))) AS pos
  FROM (SELECT DISTINCT ON (snapshot_date, request_key, page_no) * FROM comment_pages ))
SELECT snapshot_date, request_key AS video_id, page_no, CAST(pos AS INTEGER) AS pos, item.id AS comment_id,
       item.snippet.topLevelComment.snippet.textDisplay AS text, item.snippet.topLevelComment.snippet.authorDisplayName AS author, item.snippet.topLevelComment.snippet.publishedAt AS published_at_text,
       CASE WHEN item.snippet.topLevelComment.snippet.publishedAt LIKE '%Z' THEN coalesce(try_strptime(item.snippet.topLevelComment.snippet.publishedAt, '%Y-%m-%dT%H:%M:%S.%fZ'), try_strptime(item.snippet.topLevelComment.snippet.publishedAt, '%Y-%m-%dT%H:%M:%SZ')) END AS published_at, item.snippet.topLevelComment.snippet.likeCount AS like_count,
       item.snippet.totalReplyCount AS reply_count
FROM i
