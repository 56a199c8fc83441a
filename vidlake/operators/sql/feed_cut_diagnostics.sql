-- Take-while against plain date filter, per feed.
WITH flagged AS (
  SELECT snapshot_date, request_key AS video_id, page_no, CAST(pos AS INTEGER) AS pos, item,
         coalesce(split_part(item.snippet.topLevelComment.snippet.publishedAt, 'T', 1) = CAST(snapshot_date AS VARCHAR), false) AS ok,
         row_number() OVER (PARTITION BY snapshot_date, request_key ORDER BY page_no, pos) - 1 AS idx
  FROM (SELECT snapshot_date, request_key, page_no, unnest(items) AS item, unnest(range(len(items))) AS pos
  FROM (SELECT DISTINCT ON (snapshot_date, request_key, page_no) * FROM comment_pages ))
)
SELECT snapshot_date, video_id, count(*) AS items,
       coalesce(min(idx) FILTER (WHERE NOT ok), count(*)) AS take_while,
       count(*) FILTER (WHERE ok) AS same_day,
       min(idx) FILTER (WHERE NOT ok) AS first_break_pos
FROM flagged GROUP BY 1, 2
