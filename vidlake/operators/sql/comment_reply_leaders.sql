-- Per feed and day, the five threads with the most replies.
WITH i AS (
  SELECT snapshot_date, request_key, page_no, unnest(items) AS item
  FROM (SELECT DISTINCT ON (snapshot_date, request_key, page_no) * FROM comment_pages)
), threads AS (
  SELECT snapshot_date, request_key AS video_id, item.id AS comment_id, max(item.snippet.totalReplyCount) AS replies
  FROM i WHERE item.id IS NOT NULL AND item.snippet.totalReplyCount IS NOT NULL GROUP BY 1, 2, 3
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY snapshot_date, video_id ORDER BY replies DESC, comment_id ASC) AS rank
  FROM threads
)
SELECT snapshot_date, video_id, CAST(rank AS INTEGER) AS rank, comment_id, replies FROM ranked WHERE rank <= 5
