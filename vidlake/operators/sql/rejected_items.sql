-- Items lacking a required field, with the missing fields named.
WITH c AS (SELECT snapshot_date, request_key, page_no, unnest(items) AS item, unnest(range(len(items))) AS pos
  FROM (SELECT DISTINCT ON (snapshot_date, request_key, page_no) * FROM channel_pages )), v AS (SELECT snapshot_date, request_key, page_no, unnest(items) AS item, unnest(range(len(items))) AS pos
  FROM (SELECT DISTINCT ON (snapshot_date, request_key, page_no) * FROM video_pages )), m AS (SELECT snapshot_date, request_key, page_no, unnest(items) AS item, unnest(range(len(items))) AS pos
  FROM (SELECT DISTINCT ON (snapshot_date, request_key, page_no) * FROM comment_pages )),
tagged AS (
  SELECT 'channels' AS endpoint, snapshot_date, request_key, page_no, pos,
         concat_ws(',', CASE WHEN item.id IS NULL THEN 'id' END, CASE WHEN item.snippet.title IS NULL THEN 'title' END,
                   CASE WHEN item.snippet.description IS NULL THEN 'description' END,
                   CASE WHEN item.snippet.publishedAt IS NULL THEN 'publishedAt' END) AS missing FROM c
  UNION ALL
  SELECT 'videos', snapshot_date, request_key, page_no, pos,
         concat_ws(',', CASE WHEN item.id IS NULL THEN 'id' END, CASE WHEN item.snippet.title IS NULL THEN 'title' END,
                   CASE WHEN item.snippet.description IS NULL THEN 'description' END,
                   CASE WHEN item.snippet.publishedAt IS NULL THEN 'publishedAt' END) FROM v
  UNION ALL
  SELECT 'comment_threads', snapshot_date, request_key, page_no, pos,
         concat_ws(',', CASE WHEN item.id IS NULL THEN 'id' END,
                   CASE WHEN item.snippet.topLevelComment.snippet.textDisplay IS NULL THEN 'textDisplay' END,
                   CASE WHEN item.snippet.topLevelComment.snippet.authorDisplayName IS NULL THEN 'authorDisplayName' END,
                   CASE WHEN item.snippet.topLevelComment.snippet.publishedAt IS NULL THEN 'publishedAt' END) FROM m
)
SELECT endpoint, snapshot_date, request_key, page_no, CAST(pos AS INTEGER) AS pos, missing FROM tagged WHERE missing <> ''
