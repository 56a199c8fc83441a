-- Counters lower than at the video's previous snapshot.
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
prev AS (
  SELECT *, lag(snapshot_date) OVER w AS previous_date, lag(view_count) OVER w AS pv,
         lag(like_count) OVER w AS pl, lag(comment_count) OVER w AS pc
  FROM snapshots WINDOW w AS (PARTITION BY video_id ORDER BY snapshot_date)
)
SELECT video_id, snapshot_date, 'view_count' AS counter, previous_date, pv AS previous, view_count AS current
FROM prev WHERE view_count < pv
UNION ALL
SELECT video_id, snapshot_date, 'like_count', previous_date, pl, like_count FROM prev WHERE like_count < pl
UNION ALL
SELECT video_id, snapshot_date, 'comment_count', previous_date, pc, comment_count FROM prev WHERE comment_count < pc
