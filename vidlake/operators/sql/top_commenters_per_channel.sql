-- Each channel's ten most active commenters.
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
counted AS (
  SELECT channel_id, lower(trim(author)) AS author_key, count(*) AS comments
  FROM deduped WHERE channel_id IS NOT NULL AND lower(trim(author)) <> ''
  GROUP BY 1, 2
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY channel_id ORDER BY comments DESC, author_key ASC) AS rank FROM counted
)
SELECT channel_id, CAST(rank AS INTEGER) AS rank, author_key, comments FROM ranked WHERE rank <= 10
