-- The leading run of same-day comments of every feed.
WITH flagged AS (
  SELECT snapshot_date, request_key AS video_id, page_no, CAST(pos AS INTEGER) AS pos, item,
         coalesce(split_part(item.snippet.topLevelComment.snippet.publishedAt, 'T', 1) = CAST(snapshot_date AS VARCHAR), false) AS ok,
         row_number() OVER (PARTITION BY snapshot_date, request_key ORDER BY page_no, pos) - 1 AS idx
  FROM (SELECT snapshot_date, request_key, page_no, unnest(items) AS item, unnest(range(len(items))) AS pos
  FROM (SELECT DISTINCT ON (snapshot_date, request_key, page_no) * FROM comment_pages ))
),
cut AS (SELECT snapshot_date, video_id, min(idx) FILTER (WHERE NOT ok) AS first_break FROM flagged GROUP BY 1, 2)
SELECT f.snapshot_date, f.video_id, f.page_no, f.pos, f.item.id AS comment_id,
       CASE WHEN f.item.snippet.topLevelComment.snippet.publishedAt LIKE '%Z' THEN coalesce(try_strptime(f.item.snippet.topLevelComment.snippet.publishedAt, '%Y-%m-%dT%H:%M:%S.%fZ'), try_strptime(f.item.snippet.topLevelComment.snippet.publishedAt, '%Y-%m-%dT%H:%M:%SZ')) END AS published_at
FROM flagged f JOIN cut c ON c.snapshot_date = f.snapshot_date AND c.video_id = f.video_id
WHERE c.first_break IS NULL OR f.idx < c.first_break
