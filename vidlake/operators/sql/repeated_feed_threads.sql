-- Threads found at two or more places of one day's feed.
WITH i AS (SELECT snapshot_date, request_key, page_no, unnest(items) AS item, unnest(range(len(items))) AS pos
  FROM (SELECT DISTINCT ON (snapshot_date, request_key, page_no) * FROM comment_pages ))
SELECT snapshot_date, request_key AS video_id, item.id AS comment_id, count(*) AS occurrences,
       arg_min(page_no, (page_no, pos)) AS first_page_no, CAST(arg_min(pos, (page_no, pos)) AS INTEGER) AS first_pos
FROM i WHERE item.id IS NOT NULL GROUP BY 1, 2, 3 HAVING count(*) >= 2
