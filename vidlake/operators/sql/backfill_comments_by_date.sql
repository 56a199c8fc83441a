-- Every comment of each day's feeds posted that day, for 2025-03-03 .. 2025-03-16.
WITH ups AS (
  SELECT snapshot_date, request_key AS channel_id, item.contentDetails.relatedPlaylists.uploads AS playlist_id
  FROM (SELECT *, row_number() OVER (PARTITION BY snapshot_date, request_key ORDER BY page_no, pos) AS rn
        FROM (SELECT snapshot_date, request_key, page_no, unnest(items) AS item, unnest(range(len(items))) AS pos
  FROM (SELECT DISTINCT ON (snapshot_date, request_key, page_no) * FROM channel_pages WHERE snapshot_date BETWEEN DATE '2025-03-03' AND DATE '2025-03-16')))
  WHERE rn = 1 AND item.contentDetails.relatedPlaylists.uploads IS NOT NULL
), listings AS (
  SELECT p.snapshot_date, u.channel_id, p.item.snippet.resourceId.videoId AS video_id
  FROM (SELECT snapshot_date, request_key, page_no, unnest(items) AS item, unnest(range(len(items))) AS pos
  FROM (SELECT DISTINCT ON (snapshot_date, request_key, page_no) * FROM playlist_pages WHERE snapshot_date BETWEEN DATE '2025-03-03' AND DATE '2025-03-16')) p
  JOIN ups u ON u.snapshot_date = p.snapshot_date AND u.playlist_id = p.request_key
  WHERE p.item.snippet.resourceId.videoId IS NOT NULL
),
matching AS (
  SELECT snapshot_date, request_key AS video_id, item
  FROM (SELECT snapshot_date, request_key, page_no, unnest(items) AS item, unnest(range(len(items))) AS pos
  FROM (SELECT DISTINCT ON (snapshot_date, request_key, page_no) * FROM comment_pages WHERE snapshot_date BETWEEN DATE '2025-03-03' AND DATE '2025-03-16'))
  WHERE split_part(item.snippet.topLevelComment.snippet.publishedAt, 'T', 1) = CAST(snapshot_date AS VARCHAR)
)
SELECT l.channel_id, l.video_id, m.item.id AS comment_id, m.item.snippet.topLevelComment.snippet.textDisplay AS text,
       m.item.snippet.topLevelComment.snippet.authorDisplayName AS author, CASE WHEN m.item.snippet.topLevelComment.snippet.publishedAt LIKE '%Z' THEN coalesce(try_strptime(m.item.snippet.topLevelComment.snippet.publishedAt, '%Y-%m-%dT%H:%M:%S.%fZ'), try_strptime(m.item.snippet.topLevelComment.snippet.publishedAt, '%Y-%m-%dT%H:%M:%SZ')) END AS published_at,
       m.item.snippet.topLevelComment.snippet.likeCount AS like_count, CAST(year(m.snapshot_date) AS INTEGER) AS year,
       CAST(month(m.snapshot_date) AS INTEGER) AS month, CAST(day(m.snapshot_date) AS INTEGER) AS day
FROM matching m JOIN listings l ON l.snapshot_date = m.snapshot_date AND l.video_id = m.video_id
WHERE m.item.id IS NOT NULL AND m.item.snippet.topLevelComment.snippet.textDisplay IS NOT NULL AND m.item.snippet.topLevelComment.snippet.authorDisplayName IS NOT NULL
