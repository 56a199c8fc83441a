-- Each video's most recent snapshot.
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
), latest AS (
  SELECT s.video_id, s.snapshot_date, s.channel_id, s.title, s.published_at, s.view_count, s.like_count,
         s.comment_count, f.first_snapshot, f.snapshots
  FROM snapshots s
  JOIN (SELECT video_id, max(snapshot_date) AS last, min(snapshot_date) AS first_snapshot, count(*) AS snapshots
        FROM snapshots GROUP BY 1) f
    ON f.video_id = s.video_id AND f.last = s.snapshot_date
)
SELECT * FROM latest
