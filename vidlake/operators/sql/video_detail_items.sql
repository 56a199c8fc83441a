-- Typed rows of every returned video detail item.
WITH i AS (SELECT snapshot_date, request_key, page_no, unnest(items) AS item, unnest(range(len(items))) AS pos
  FROM (SELECT DISTINCT ON (snapshot_date, request_key, page_no) * FROM video_pages ))
SELECT snapshot_date, request_key, page_no, CAST(pos AS INTEGER) AS pos, item.id AS video_id,
       item.snippet.channelId AS channel_id, item.snippet.title AS title, item.snippet.description AS description,
       CASE WHEN item.snippet.publishedAt LIKE '%Z' THEN coalesce(try_strptime(item.snippet.publishedAt, '%Y-%m-%dT%H:%M:%S.%fZ'), try_strptime(item.snippet.publishedAt, '%Y-%m-%dT%H:%M:%SZ')) END AS published_at,
       CASE WHEN item."statistics".viewCount IS NULL THEN 0 WHEN regexp_full_match(trim(item."statistics".viewCount), '-?[0-9]+') THEN TRY_CAST(trim(item."statistics".viewCount) AS BIGINT) END AS view_count,
       CASE WHEN item."statistics".likeCount IS NULL THEN 0 WHEN regexp_full_match(trim(item."statistics".likeCount), '-?[0-9]+') THEN TRY_CAST(trim(item."statistics".likeCount) AS BIGINT) END AS like_count,
       CASE WHEN item."statistics".commentCount IS NULL THEN 0 WHEN regexp_full_match(trim(item."statistics".commentCount), '-?[0-9]+') THEN TRY_CAST(trim(item."statistics".commentCount) AS BIGINT) END AS comment_count
FROM i
