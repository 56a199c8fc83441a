-- Best comments for three searches by BM25 over all comments.
WITH deduped AS (
  SELECT comment_id, video_id, text, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{Nd}]+') AS words
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY comment_id
      ORDER BY year, month, day, like_count DESC NULLS LAST, channel_id ASC NULLS LAST,
               video_id ASC NULLS LAST, text ASC NULLS LAST, author ASC NULLS LAST, published_at ASC NULLS LAST
    ) AS rn
    FROM comment_lake WHERE comment_id IS NOT NULL
  ) WHERE rn = 1
), comments AS (
  SELECT *, len(words) AS l FROM deduped WHERE len(words) > 0
), totals AS (
  SELECT count(*) AS n_all, avg(l) AS mean FROM comments
), uses AS (
  SELECT comment_id, l, word, count(*) AS f FROM (SELECT comment_id, l, unnest(words) AS word FROM comments) GROUP BY ALL
), spread AS (
  SELECT word, count(*) AS n FROM uses GROUP BY word
), asked AS (
  SELECT DISTINCT search, unnest(regexp_extract_all(lower(search), '[\p{L}\p{M}\p{Nd}]+')) AS word
  FROM (VALUES ('new song'), ('please watch again'), ('Episode LOL')) AS t(search)
), scored AS (
  SELECT search, comment_id,
    round(sum(ln(1 + (n_all - n + 0.5) / (n + 0.5)) * f * 2.2 / (f + 1.2 * (0.25 + 0.75 * l / mean)) ORDER BY word), 6) AS score
  FROM asked JOIN spread USING (word) JOIN uses USING (word), totals GROUP BY search, comment_id
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY search ORDER BY score DESC, comment_id) AS rank FROM scored
)
SELECT search, rank, comment_id, video_id, text, score FROM ranked JOIN comments USING (comment_id) WHERE rank <= 20
