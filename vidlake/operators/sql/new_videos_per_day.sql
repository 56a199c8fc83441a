-- Videos seen for the first time per channel and day.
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
firsts AS (
  SELECT s.video_id, s.snapshot_date AS first_seen, s.channel_id, s.published_at
  FROM snapshots s JOIN (SELECT video_id, min(snapshot_date) AS d FROM snapshots GROUP BY 1) m
    ON m.video_id = s.video_id AND m.d = s.snapshot_date
)
SELECT channel_id, first_seen, count(*) AS new_videos,
       count(*) FILTER (WHERE published_at >= CAST((SELECT min(snapshot_date) FROM snapshots) AS TIMESTAMPTZ)) AS published_in_span
FROM firsts WHERE channel_id IS NOT NULL GROUP BY 1, 2
