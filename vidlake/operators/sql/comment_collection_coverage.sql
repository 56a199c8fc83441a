-- Reported comment gains against comments collected per video and day.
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
), deduped AS (
  SELECT comment_id, channel_id, video_id, text, author, published_at, like_count,
         make_date(year, month, day) AS loaded_on
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY comment_id
      ORDER BY year, month, day, like_count DESC NULLS LAST, channel_id ASC NULLS LAST,
               video_id ASC NULLS LAST, text ASC NULLS LAST, author ASC NULLS LAST, published_at ASC NULLS LAST
    ) AS rn
    FROM comment_lake WHERE comment_id IS NOT NULL
  ) WHERE rn = 1
),
volume AS (
  SELECT video_id, CAST(timezone('UTC', published_at) AS DATE) AS posted_date, count(*) AS comments
  FROM deduped WHERE video_id IS NOT NULL AND published_at IS NOT NULL GROUP BY 1, 2
)
SELECT g.video_id, g.snapshot_date, g.comment_gain AS reported, coalesce(v.comments, 0) AS collected,
       g.comment_gain - coalesce(v.comments, 0) AS gap
FROM gains g LEFT JOIN volume v ON v.video_id = g.video_id AND v.posted_date = g.snapshot_date
WHERE g.comment_gain IS NOT NULL
