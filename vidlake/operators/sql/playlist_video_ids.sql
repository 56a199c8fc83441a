-- Video ids of every landed playlist page in feed order.
WITH pv AS (
  SELECT snapshot_date, request_key AS playlist_id, page_no, CAST(pos AS INTEGER) AS pos,
         item.snippet.resourceId.videoId AS video_id
  FROM (SELECT snapshot_date, request_key, page_no, unnest(items) AS item, unnest(range(len(items))) AS pos
  FROM (SELECT DISTINCT ON (snapshot_date, request_key, page_no) * FROM playlist_pages )) WHERE item.snippet.resourceId.videoId IS NOT NULL
)
SELECT * FROM pv
