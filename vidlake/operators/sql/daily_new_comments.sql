-- Comments of 2025-03-11 read newest first up to the first other-day comment.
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
flagged AS (
  SELECT request_key AS video_id, page_no, pos, item,
         coalesce(split_part(item.snippet.topLevelComment.snippet.publishedAt, 'T', 1) = '2025-03-11', false) AS ok
  FROM (SELECT snapshot_date, request_key, page_no, unnest(items) AS item, unnest(range(len(items))) AS pos
  FROM (SELECT DISTINCT ON (snapshot_date, request_key, page_no) * FROM comment_pages WHERE snapshot_date = DATE '2025-03-11'))
), kept AS (
  SELECT * FROM (
    SELECT *, bool_and(ok) OVER (PARTITION BY video_id ORDER BY page_no, pos
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS in_run
    FROM flagged
  ) WHERE in_run
)
SELECT l.channel_id, l.video_id, k.item.id AS comment_id, k.item.snippet.topLevelComment.snippet.textDisplay AS text,
       k.item.snippet.topLevelComment.snippet.authorDisplayName AS author, CASE WHEN k.item.snippet.topLevelComment.snippet.publishedAt LIKE '%Z' THEN coalesce(try_strptime(k.item.snippet.topLevelComment.snippet.publishedAt, '%Y-%m-%dT%H:%M:%S.%fZ'), try_strptime(k.item.snippet.topLevelComment.snippet.publishedAt, '%Y-%m-%dT%H:%M:%SZ')) END AS published_at,
       k.item.snippet.topLevelComment.snippet.likeCount AS like_count, 2025 AS year, 3 AS month, 11 AS day
FROM kept k JOIN listings l ON l.video_id = k.video_id
WHERE k.item.id IS NOT NULL AND k.item.snippet.topLevelComment.snippet.textDisplay IS NOT NULL AND k.item.snippet.topLevelComment.snippet.authorDisplayName IS NOT NULL
  AND k.item.snippet.topLevelComment.snippet.publishedAt IS NOT NULL
