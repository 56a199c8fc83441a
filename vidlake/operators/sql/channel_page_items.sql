-- Every item of every distinct channel page, unparsed.
WITH i AS (SELECT snapshot_date, request_key, page_no, unnest(items) AS item, unnest(range(len(items))) AS pos
  FROM (SELECT DISTINCT ON (snapshot_date, request_key, page_no) * FROM channel_pages ))
SELECT snapshot_date, request_key, page_no, CAST(pos AS INTEGER) AS pos, item.id AS channel_id,
       item.snippet.title AS title, item.snippet.description AS description,
       item.snippet.publishedAt AS published_at_text, item.snippet.country AS country,
       item."statistics".viewCount AS view_count_text, item."statistics".subscriberCount AS subscriber_count_text,
       item."statistics".videoCount AS video_count_text,
       item.contentDetails.relatedPlaylists.uploads AS uploads_playlist
FROM i
