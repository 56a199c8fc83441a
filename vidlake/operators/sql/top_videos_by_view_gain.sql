-- Each channel's ten videos with the largest view gain per day.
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
), gains AS (
  SELECT c.video_id, c.snapshot_date, c.channel_id, c.view_count,
         c.view_count - p.view_count AS view_gain, c.like_count - p.like_count AS like_gain,
         c.comment_count - p.comment_count AS comment_gain
  FROM snapshots c JOIN snapshots p ON p.video_id = c.video_id AND p.snapshot_date = c.snapshot_date - 1
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY channel_id, snapshot_date ORDER BY view_gain DESC, video_id ASC) AS rank
  FROM gains WHERE view_gain IS NOT NULL AND channel_id IS NOT NULL
)
SELECT channel_id, snapshot_date, CAST(rank AS INTEGER) AS rank, video_id, view_gain FROM ranked WHERE rank <= 10
