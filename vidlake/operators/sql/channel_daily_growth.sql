-- Day-over-day gains of each channel's counters.
WITH snapshots AS (
  SELECT channel_id, snapshot_date, subscriber_count, view_count, video_count FROM (
    SELECT *, CAST(timezone('UTC', date) AS DATE) AS snapshot_date,
           row_number() OVER (
             PARTITION BY channel_id, CAST(timezone('UTC', date) AS DATE)
             ORDER BY year DESC, month DESC, day DESC, subscriber_count DESC NULLS LAST,
                      view_count DESC NULLS LAST, video_count DESC NULLS LAST
           ) AS rn
    FROM channel_lake WHERE channel_id IS NOT NULL AND date IS NOT NULL
  ) WHERE rn = 1
)
SELECT c.channel_id, c.snapshot_date, c.subscriber_count,
       c.subscriber_count - p.subscriber_count AS subscriber_gain,
       c.view_count - p.view_count AS view_gain, c.video_count - p.video_count AS video_gain
FROM snapshots c JOIN snapshots p ON p.channel_id = c.channel_id AND p.snapshot_date = c.snapshot_date - 1
