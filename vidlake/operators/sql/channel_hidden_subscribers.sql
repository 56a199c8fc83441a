-- Channels whose subscriber count was hidden, with hidden days and consecutive-day periods.
WITH i AS (
  SELECT snapshot_date, request_key, page_no, unnest(items) AS item, unnest(range(len(items))) AS pos
  FROM (SELECT DISTINCT ON (snapshot_date, request_key, page_no) * FROM channel_pages)
), last AS (
  SELECT snapshot_date, request_key AS channel_id, coalesce(item."statistics".hiddenSubscriberCount, false) AS hidden
  FROM (SELECT *, row_number() OVER (PARTITION BY snapshot_date, request_key ORDER BY page_no DESC, pos DESC) AS rn FROM i)
  WHERE rn = 1
), hidden AS (
  SELECT *, lag(snapshot_date) OVER (PARTITION BY channel_id ORDER BY snapshot_date) AS prev FROM last WHERE hidden
)
SELECT channel_id, count(*) AS hidden_days, min(snapshot_date) AS first_hidden, max(snapshot_date) AS last_hidden,
       count(*) FILTER (WHERE prev IS NULL OR snapshot_date - prev > 1) AS periods
FROM hidden GROUP BY 1
