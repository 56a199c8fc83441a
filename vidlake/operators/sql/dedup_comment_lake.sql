-- One row per comment: earliest load, then most likes, then smallest values.
WITH deduped AS (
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
)
SELECT * FROM deduped
