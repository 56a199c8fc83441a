-- Uploads playlist named by the first item of each channel request and day.
WITH ups AS (
  SELECT snapshot_date, request_key AS channel_id, item.contentDetails.relatedPlaylists.uploads AS playlist_id
  FROM (SELECT *, row_number() OVER (PARTITION BY snapshot_date, request_key ORDER BY page_no, pos) AS rn
        FROM (SELECT snapshot_date, request_key, page_no, unnest(items) AS item, unnest(range(len(items))) AS pos
  FROM (SELECT DISTINCT ON (snapshot_date, request_key, page_no) * FROM channel_pages )))
  WHERE rn = 1 AND item.contentDetails.relatedPlaylists.uploads IS NOT NULL
)
SELECT * FROM ups
