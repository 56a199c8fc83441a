-- Validity ranges of each video's title over its snapshot days.
WITH i AS (SELECT snapshot_date, request_key, page_no, unnest(items) AS item, unnest(range(len(items))) AS pos
  FROM (SELECT DISTINCT ON (snapshot_date, request_key, page_no) * FROM video_pages )),
per_day AS (SELECT item.id AS video_id, snapshot_date, max(item.snippet.title) AS title FROM i
            WHERE item.id IS NOT NULL GROUP BY 1, 2),
marked AS (SELECT *, row_number() OVER w AS rn, lag(title) OVER w AS prev FROM per_day
           WINDOW w AS (PARTITION BY video_id ORDER BY snapshot_date)),
starts AS (SELECT * FROM marked WHERE rn = 1 OR title IS DISTINCT FROM prev)
SELECT video_id, snapshot_date AS valid_from, title,
       lead(snapshot_date) OVER (PARTITION BY video_id ORDER BY snapshot_date) AS valid_to
FROM starts
