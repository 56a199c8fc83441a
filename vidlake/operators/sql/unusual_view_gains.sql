-- View gains against the median gain of the same video's seven days before.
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
)
SELECT g.video_id, g.snapshot_date, g.channel_id, g.view_gain, median(e.view_gain) AS baseline,
       CAST(count(*) AS INTEGER) AS days, g.view_gain > 0 AND g.view_gain > 3 * median(e.view_gain) AS "unusual"
FROM gains g JOIN gains e ON e.video_id = g.video_id AND e.view_gain IS NOT NULL
  AND e.snapshot_date BETWEEN g.snapshot_date - 7 AND g.snapshot_date - 1
WHERE g.view_gain IS NOT NULL
GROUP BY g.video_id, g.snapshot_date, g.channel_id, g.view_gain HAVING count(*) >= 3
