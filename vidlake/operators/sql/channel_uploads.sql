-- Each channel's listed uploads per day.
WITH ups AS (
  SELECT snapshot_date, request_key AS channel_id, item.contentDetails.relatedPlaylists.uploads AS playlist_id
  FROM (SELECT *, row_number() OVER (PARTITION BY snapshot_date, request_key ORDER BY page_no, pos) AS rn
        FROM (SELECT snapshot_date, request_key, page_no, unnest(items) AS item, unnest(range(len(items))) AS pos
  FROM (SELECT DISTINCT ON (snapshot_date, request_key, page_no) * FROM channel_pages )))
  WHERE rn = 1 AND item.contentDetails.relatedPlaylists.uploads IS NOT NULL
), pv AS (
  SELECT snapshot_date, request_key AS playlist_id, page_no, CAST(pos AS INTEGER) AS pos,
         item.snippet.resourceId.videoId AS video_id
  FROM (SELECT snapshot_date, request_key, page_no, unnest(items) AS item, unnest(range(len(items))) AS pos
  FROM (SELECT DISTINCT ON (snapshot_date, request_key, page_no) * FROM playlist_pages )) WHERE item.snippet.resourceId.videoId IS NOT NULL
), cu AS (SELECT pv.snapshot_date, ups.channel_id, pv.video_id, pv.page_no, pv.pos
           FROM pv JOIN ups ON ups.snapshot_date = pv.snapshot_date AND ups.playlist_id = pv.playlist_id)
SELECT * FROM cu
