-- Video snapshots on which landed pages and the lake disagree.
WITH items AS (
  SELECT snapshot_date, request_key, page_no, unnest(items) AS item, unnest(range(len(items))) AS pos
  FROM (SELECT DISTINCT ON (snapshot_date, request_key, page_no) * FROM video_pages)
), landed AS (
  SELECT item.id AS video_id, snapshot_date, item."statistics" AS s FROM items
  WHERE item.id IS NOT NULL AND item.snippet.title IS NOT NULL AND item.snippet.description IS NOT NULL AND item.snippet.publishedAt IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY item.id, snapshot_date ORDER BY request_key, page_no, pos) = 1
), counted AS (
  SELECT video_id, snapshot_date,
    CASE WHEN s.viewCount IS NULL THEN 0 WHEN regexp_full_match(trim(s.viewCount), '-?[0-9]+') THEN TRY_CAST(trim(s.viewCount) AS BIGINT) END AS landed_views,
    CASE WHEN s.likeCount IS NULL THEN 0 WHEN regexp_full_match(trim(s.likeCount), '-?[0-9]+') THEN TRY_CAST(trim(s.likeCount) AS BIGINT) END AS landed_likes,
    CASE WHEN s.commentCount IS NULL THEN 0 WHEN regexp_full_match(trim(s.commentCount), '-?[0-9]+') THEN TRY_CAST(trim(s.commentCount) AS BIGINT) END AS landed_comments
  FROM landed
), held AS (
  SELECT video_id, CAST(timezone('UTC', date) AS DATE) AS snapshot_date, view_count AS lake_views, like_count AS lake_likes, comment_count AS lake_comments
  FROM video_lake WHERE video_id IS NOT NULL AND date IS NOT NULL AND CAST(timezone('UTC', date) AS DATE) IN (SELECT snapshot_date FROM video_pages)
  QUALIFY row_number() OVER (PARTITION BY video_id, CAST(timezone('UTC', date) AS DATE)
    ORDER BY year DESC, month DESC, day DESC, view_count DESC NULLS LAST, like_count DESC NULLS LAST, comment_count DESC NULLS LAST) = 1
)
SELECT coalesce(l.video_id, h.video_id) AS video_id, coalesce(l.snapshot_date, h.snapshot_date) AS snapshot_date,
       CASE WHEN h.video_id IS NULL THEN 'missing' WHEN l.video_id IS NULL THEN 'unexpected' ELSE 'different' END AS status,
       landed_views, lake_views, landed_likes, lake_likes, landed_comments, lake_comments
FROM counted l FULL JOIN held h ON h.video_id = l.video_id AND h.snapshot_date = l.snapshot_date
WHERE h.video_id IS NULL OR l.video_id IS NULL
   OR (landed_views, landed_likes, landed_comments) IS DISTINCT FROM (lake_views, lake_likes, lake_comments)
