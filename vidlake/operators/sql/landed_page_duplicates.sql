-- Landed rows, distinct pages, extra copies and items per endpoint and day.
WITH t AS (
  SELECT 'channels' AS endpoint, snapshot_date, request_key, page_no, len(items) AS n FROM channel_pages
  UNION ALL SELECT 'playlist_items', snapshot_date, request_key, page_no, len(items) FROM playlist_pages
  UNION ALL SELECT 'videos', snapshot_date, request_key, page_no, len(items) FROM video_pages
  UNION ALL SELECT 'comment_threads', snapshot_date, request_key, page_no, len(items) FROM comment_pages
), p AS (SELECT endpoint, snapshot_date, request_key, page_no, count(*) AS copies, max(n) AS n FROM t GROUP BY 1, 2, 3, 4)
SELECT endpoint, snapshot_date, CAST(sum(copies) AS BIGINT) AS rows, count(*) AS pages,
       CAST(sum(copies) - count(*) AS BIGINT) AS extra_copies, CAST(sum(n) AS BIGINT) AS items
FROM p GROUP BY 1, 2
