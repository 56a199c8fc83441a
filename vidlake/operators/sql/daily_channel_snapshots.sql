-- Typed channel snapshots of 2025-03-11 from the last item of each request.
WITH i AS (SELECT snapshot_date, request_key, page_no, unnest(items) AS item, unnest(range(len(items))) AS pos
  FROM (SELECT DISTINCT ON (snapshot_date, request_key, page_no) * FROM channel_pages WHERE snapshot_date = DATE '2025-03-11')),
last AS (SELECT *, row_number() OVER (PARTITION BY request_key ORDER BY page_no DESC, pos DESC) AS rn FROM i)
SELECT item.id AS channel_id, item.snippet.title AS title, item.snippet.description AS description,
       CASE WHEN item.snippet.publishedAt LIKE '%Z' THEN coalesce(try_strptime(item.snippet.publishedAt, '%Y-%m-%dT%H:%M:%S.%fZ'), try_strptime(item.snippet.publishedAt, '%Y-%m-%dT%H:%M:%SZ')) END AS published_at, item.snippet.country AS country,
       CASE WHEN item."statistics".viewCount IS NULL THEN 0 WHEN regexp_full_match(trim(item."statistics".viewCount), '-?[0-9]+') THEN TRY_CAST(trim(item."statistics".viewCount) AS BIGINT) END AS view_count,
       CASE WHEN item."statistics".subscriberCount IS NULL THEN 0 WHEN regexp_full_match(trim(item."statistics".subscriberCount), '-?[0-9]+') THEN TRY_CAST(trim(item."statistics".subscriberCount) AS BIGINT) END AS subscriber_count,
       CASE WHEN item."statistics".videoCount IS NULL THEN 0 WHEN regexp_full_match(trim(item."statistics".videoCount), '-?[0-9]+') THEN TRY_CAST(trim(item."statistics".videoCount) AS BIGINT) END AS video_count,
       TIMESTAMP '2025-03-11 00:00:00' AS date, 2025 AS year, 3 AS month, 11 AS day
FROM last
WHERE rn = 1 AND item.id IS NOT NULL AND item.snippet.title IS NOT NULL AND item.snippet.description IS NOT NULL
  AND item.snippet.publishedAt IS NOT NULL
