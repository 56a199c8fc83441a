-- Pairs of channels with common commenters, and the share of both audiences that these make up.
WITH audience AS (
  SELECT DISTINCT channel_id, lower(trim(author)) AS author_key
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY comment_id
      ORDER BY year, month, day, like_count DESC NULLS LAST, channel_id ASC NULLS LAST,
               video_id ASC NULLS LAST, text ASC NULLS LAST, author ASC NULLS LAST, published_at ASC NULLS LAST
    ) AS rn
    FROM comment_lake WHERE comment_id IS NOT NULL
  ) WHERE rn = 1 AND channel_id IS NOT NULL AND lower(trim(author)) <> ''
), sizes AS (
  SELECT channel_id, count(*) AS size FROM audience GROUP BY 1
), pairs AS (
  SELECT a.channel_id AS channel_a, b.channel_id AS channel_b, count(*) AS shared
  FROM audience a JOIN audience b USING (author_key) WHERE a.channel_id < b.channel_id GROUP BY 1, 2
)
SELECT channel_a, channel_b, a.size AS audience_a, b.size AS audience_b, shared,
       shared / (a.size + b.size - shared) AS overlap
FROM pairs JOIN sizes a ON a.channel_id = channel_a JOIN sizes b ON b.channel_id = channel_b
