-- The ten words per channel and day whose share of comments rose most against the day before.
WITH comments AS (
  SELECT channel_id, CAST(timezone('UTC', published_at) AS DATE) AS posted_date, text FROM (
    SELECT *, row_number() OVER (PARTITION BY comment_id
      ORDER BY year, month, day, like_count DESC NULLS LAST, channel_id ASC NULLS LAST, video_id ASC NULLS LAST, text ASC NULLS LAST,
               author ASC NULLS LAST, published_at ASC NULLS LAST) AS rn
    FROM comment_lake WHERE comment_id IS NOT NULL) WHERE rn = 1 AND channel_id IS NOT NULL AND text IS NOT NULL AND published_at IS NOT NULL
), totals AS (SELECT channel_id, posted_date, count(*) AS n FROM comments GROUP BY 1, 2
), used AS (
  SELECT channel_id, posted_date, word, count(*) AS comments FROM (
    SELECT channel_id, posted_date, unnest(list_distinct(regexp_extract_all(lower(text), '[\p{L}\p{M}\p{Nd}]+'))) AS word FROM comments)
  GROUP BY 1, 2, 3
), rises AS (
  SELECT u.channel_id, u.posted_date, u.word, u.comments, t.n, p.n AS n_before,
         u.comments * p.n - coalesce(b.comments, 0) * t.n AS rise
  FROM used u JOIN totals t USING (channel_id, posted_date)
  JOIN totals p ON p.channel_id = u.channel_id AND p.posted_date = u.posted_date - 1
  LEFT JOIN used b ON b.channel_id = u.channel_id AND b.posted_date = u.posted_date - 1 AND b.word = u.word
)
SELECT channel_id, posted_date, CAST(row_number() OVER (PARTITION BY channel_id, posted_date ORDER BY rise DESC, word) AS INT) AS rank,
       word, comments, comments / n AS share, rise / (n * n_before) AS rise
FROM rises WHERE rise > 0 QUALIFY rank <= 10
