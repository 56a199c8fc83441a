-- Counters outside the 32-bit range.
WITH cells AS (
  SELECT 'channels' AS endpoint, snapshot_date, request_key, page_no, CAST(pos AS INTEGER) AS pos, item.id AS item_id,
         unnest(['viewCount', 'subscriberCount', 'videoCount']) AS counter,
         unnest([item."statistics".viewCount, item."statistics".subscriberCount, item."statistics".videoCount]) AS raw_text
  FROM (SELECT snapshot_date, request_key, page_no, unnest(items) AS item, unnest(range(len(items))) AS pos
  FROM (SELECT DISTINCT ON (snapshot_date, request_key, page_no) * FROM channel_pages ))
  UNION ALL
  SELECT 'videos', snapshot_date, request_key, page_no, CAST(pos AS INTEGER), item.id,
         unnest(['viewCount', 'likeCount', 'commentCount']),
         unnest([item."statistics".viewCount, item."statistics".likeCount, item."statistics".commentCount])
  FROM (SELECT snapshot_date, request_key, page_no, unnest(items) AS item, unnest(range(len(items))) AS pos
  FROM (SELECT DISTINCT ON (snapshot_date, request_key, page_no) * FROM video_pages ))
),
valued AS (SELECT *, CASE WHEN raw_text IS NULL THEN 0 WHEN regexp_full_match(trim(raw_text), '-?[0-9]+') THEN TRY_CAST(trim(raw_text) AS BIGINT) END AS value FROM cells)
SELECT endpoint, snapshot_date, request_key, page_no, pos, counter, item_id, value FROM valued
WHERE value > 2147483647 OR value < -2147483648
