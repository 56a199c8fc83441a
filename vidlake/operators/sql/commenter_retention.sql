-- New commenters of a channel by first day, and how many of them commented again on each later day.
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
active AS (
  SELECT DISTINCT channel_id, lower(trim(author)) AS author_key, CAST(timezone('UTC', published_at) AS DATE) AS day
  FROM deduped WHERE channel_id IS NOT NULL AND published_at IS NOT NULL AND lower(trim(author)) <> ''
), cohorts AS (
  SELECT channel_id, author_key, min(day) AS cohort_date FROM active GROUP BY 1, 2
), sizes AS (
  SELECT channel_id, cohort_date, count(*) AS cohort_size FROM cohorts GROUP BY 1, 2
)
SELECT channel_id, cohort_date, CAST(a.day - cohort_date AS INTEGER) AS days_later, cohort_size,
       count(*) AS returned, count(*) / cohort_size AS return_share
FROM active a JOIN cohorts USING (channel_id, author_key) JOIN sizes USING (channel_id, cohort_date)
GROUP BY channel_id, cohort_date, a.day, cohort_size
