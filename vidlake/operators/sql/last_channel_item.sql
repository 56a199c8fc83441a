-- The last item of each channel request and day.
WITH i AS (SELECT snapshot_date, request_key, page_no, unnest(items) AS item, unnest(range(len(items))) AS pos
  FROM (SELECT DISTINCT ON (snapshot_date, request_key, page_no) * FROM channel_pages )),
r AS (SELECT *, row_number() OVER (PARTITION BY snapshot_date, request_key ORDER BY page_no DESC, pos DESC) AS rn,
             count(*) OVER (PARTITION BY snapshot_date, request_key) AS n FROM i)
SELECT snapshot_date, request_key, item.id AS channel_id, item.snippet.title AS title, CAST(n AS INTEGER) AS items_returned
FROM r WHERE rn = 1
