-- Commenters active on at least two channels.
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
),
keyed AS (
  SELECT lower(trim(author)) AS author_key, channel_id, video_id
  FROM deduped WHERE channel_id IS NOT NULL AND lower(trim(author)) <> ''
)
SELECT author_key, count(DISTINCT channel_id) AS channels, count(*) AS comments, count(DISTINCT video_id) AS videos
FROM keyed GROUP BY 1 HAVING count(DISTINCT channel_id) >= 2
