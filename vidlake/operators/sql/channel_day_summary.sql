-- Videos seen and their totals per channel and day.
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
)
SELECT channel_id, snapshot_date, count(DISTINCT video_id) AS videos,
       CAST(coalesce(sum(view_count), 0) AS BIGINT) AS total_views,
       CAST(coalesce(sum(like_count), 0) AS BIGINT) AS total_likes,
       CAST(coalesce(sum(comment_count), 0) AS BIGINT) AS total_comments
FROM snapshots WHERE channel_id IS NOT NULL GROUP BY 1, 2
