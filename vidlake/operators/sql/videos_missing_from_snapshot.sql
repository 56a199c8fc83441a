-- Days between a video's first and last snapshot on which it was not captured.
WITH snapshots AS (
  SELECT video_id, snapshot_date, channel_id, title, published_at, view_count, like_count, comment_count, loaded_on
  FROM (
    SELECT *, CAST(timezone('UTC', date) AS DATE) AS snapshot_date, make_date(year, month, day) AS loaded_on,
           row_number() OVER (
             PARTITION BY video_id, CAST(timezone('UTC', date) AS DATE)
             ORDER BY year DESC, month DESC, day DESC, view_count DESC NULLS LAST, like_count DESC NULLS LAST,
                      comment_count DESC NULLS LAST, channel_id ASC NULLS LAST, title ASC NULLS LAST,
                      published_at ASC NULLS LAST
           ) AS rn
    FROM video_lake WHERE video_id IS NOT NULL AND date IS NOT NULL
  ) WHERE rn = 1
),
span AS (SELECT video_id, min(snapshot_date) AS lo, max(snapshot_date) AS hi FROM snapshots GROUP BY 1),
days AS (SELECT video_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS missing_date FROM span)
SELECT d.video_id, d.missing_date FROM days d
WHERE NOT EXISTS (SELECT 1 FROM snapshots s WHERE s.video_id = d.video_id AND s.snapshot_date = d.missing_date)
