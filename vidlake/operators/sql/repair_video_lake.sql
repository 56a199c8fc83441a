-- The video lake with lost snapshots and NULL counters taken from the landed pages.
WITH items AS (
  SELECT snapshot_date, request_key, page_no, unnest(items) AS item, unnest(range(len(items))) AS pos
  FROM (SELECT DISTINCT ON (snapshot_date, request_key, page_no) * FROM video_pages)
), landed AS (
  SELECT item.id AS video_id, snapshot_date, item.snippet AS s, item."statistics" AS n FROM items
  WHERE item.id IS NOT NULL AND item.snippet.title IS NOT NULL AND item.snippet.description IS NOT NULL AND item.snippet.publishedAt IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY item.id, snapshot_date ORDER BY request_key, page_no, pos) = 1
), typed AS (
  SELECT video_id, snapshot_date, s.channelId AS channel_id, s.title AS title, s.description AS description,
    CASE WHEN s.publishedAt LIKE '%Z' OR s.publishedAt LIKE '%+00:00' THEN TRY_CAST(s.publishedAt AS TIMESTAMPTZ) END AS published_at,
    CASE WHEN n.viewCount IS NULL THEN 0 WHEN regexp_full_match(trim(n.viewCount), '-?[0-9]+') THEN TRY_CAST(trim(n.viewCount) AS BIGINT) END AS views,
    CASE WHEN n.likeCount IS NULL THEN 0 WHEN regexp_full_match(trim(n.likeCount), '-?[0-9]+') THEN TRY_CAST(trim(n.likeCount) AS BIGINT) END AS likes,
    CASE WHEN n.commentCount IS NULL THEN 0 WHEN regexp_full_match(trim(n.commentCount), '-?[0-9]+') THEN TRY_CAST(trim(n.commentCount) AS BIGINT) END AS comments
  FROM landed
), lake AS (
  SELECT *, CAST(timezone('UTC', date) AS DATE) AS on_day FROM video_lake
)
SELECT l.channel_id, l.video_id, l.title, l.description, l.published_at, coalesce(view_count, views) AS view_count,
       coalesce(like_count, likes) AS like_count, coalesce(comment_count, comments) AS comment_count, date, year, month, day
FROM lake l LEFT JOIN typed t ON t.video_id = l.video_id AND t.snapshot_date = l.on_day
UNION ALL
SELECT channel_id, video_id, title, description, published_at, views, likes, comments,
       timezone('UTC', CAST(snapshot_date AS TIMESTAMP)), year(snapshot_date), month(snapshot_date), day(snapshot_date)
FROM typed t WHERE NOT EXISTS (SELECT 1 FROM lake l WHERE l.video_id = t.video_id AND l.on_day = t.snapshot_date)
