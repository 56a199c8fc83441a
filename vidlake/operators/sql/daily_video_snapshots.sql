-- Typed video snapshots of 2025-03-11: each listing joined to the day's chosen detail item.
WITH ups AS (
  SELECT snapshot_date, request_key AS channel_id, item.contentDetails.relatedPlaylists.uploads AS playlist_id
  FROM (SELECT *, row_number() OVER (PARTITION BY snapshot_date, request_key ORDER BY page_no, pos) AS rn
        FROM (SELECT snapshot_date, request_key, page_no, unnest(items) AS item, unnest(range(len(items))) AS pos
  FROM (SELECT DISTINCT ON (snapshot_date, request_key, page_no) * FROM channel_pages WHERE snapshot_date BETWEEN DATE '2025-03-11' AND DATE '2025-03-11')))
  WHERE rn = 1 AND item.contentDetails.relatedPlaylists.uploads IS NOT NULL
), listings AS (
  SELECT p.snapshot_date, u.channel_id, p.item.snippet.resourceId.videoId AS video_id
  FROM (SELECT snapshot_date, request_key, page_no, unnest(items) AS item, unnest(range(len(items))) AS pos
  FROM (SELECT DISTINCT ON (snapshot_date, request_key, page_no) * FROM playlist_pages WHERE snapshot_date BETWEEN DATE '2025-03-11' AND DATE '2025-03-11')) p
  JOIN ups u ON u.snapshot_date = p.snapshot_date AND u.playlist_id = p.request_key
  WHERE p.item.snippet.resourceId.videoId IS NOT NULL
),
chosen AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY item.id ORDER BY request_key, page_no, pos) AS rn
    FROM (SELECT snapshot_date, request_key, page_no, unnest(items) AS item, unnest(range(len(items))) AS pos
  FROM (SELECT DISTINCT ON (snapshot_date, request_key, page_no) * FROM video_pages WHERE snapshot_date = DATE '2025-03-11')) WHERE item.id IS NOT NULL
  ) WHERE rn = 1
)
SELECT l.channel_id, c.item.id AS video_id, c.item.snippet.title AS title, c.item.snippet.description AS description,
       CASE WHEN c.item.snippet.publishedAt LIKE '%Z' THEN coalesce(try_strptime(c.item.snippet.publishedAt, '%Y-%m-%dT%H:%M:%S.%fZ'), try_strptime(c.item.snippet.publishedAt, '%Y-%m-%dT%H:%M:%SZ')) END AS published_at,
       CASE WHEN c.item."statistics".viewCount IS NULL THEN 0 WHEN regexp_full_match(trim(c.item."statistics".viewCount), '-?[0-9]+') THEN TRY_CAST(trim(c.item."statistics".viewCount) AS BIGINT) END AS view_count,
       CASE WHEN c.item."statistics".likeCount IS NULL THEN 0 WHEN regexp_full_match(trim(c.item."statistics".likeCount), '-?[0-9]+') THEN TRY_CAST(trim(c.item."statistics".likeCount) AS BIGINT) END AS like_count,
       CASE WHEN c.item."statistics".commentCount IS NULL THEN 0 WHEN regexp_full_match(trim(c.item."statistics".commentCount), '-?[0-9]+') THEN TRY_CAST(trim(c.item."statistics".commentCount) AS BIGINT) END AS comment_count,
       TIMESTAMP '2025-03-11 00:00:00' AS date, 2025 AS year, 3 AS month, 11 AS day
FROM listings l JOIN chosen c ON c.item.id = l.video_id
WHERE c.item.snippet.title IS NOT NULL AND c.item.snippet.description IS NOT NULL
  AND c.item.snippet.publishedAt IS NOT NULL
