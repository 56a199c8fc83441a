-- Rows, all-NULL rows, distinct rows and late rows per lake partition.
  SELECT 'channel' AS lake, year, month, day, CAST(sum(n) AS BIGINT) AS rows,
         CAST(sum(CASE WHEN  "channel_id" IS NULL AND "title" IS NULL AND "description" IS NULL AND "published_at" IS NULL AND "country" IS NULL AND "view_count" IS NULL AND "subscriber_count" IS NULL AND "video_count" IS NULL AND "date" IS NULL THEN n ELSE 0 END) AS BIGINT) AS null_rows,
         count(*) AS distinct_rows,
         CAST(sum(CASE WHEN CAST(timezone('UTC', date) AS DATE) < make_date(year, month, day) THEN n ELSE 0 END) AS BIGINT) AS late_rows
  FROM (SELECT *, count(*) AS n FROM channel_lake GROUP BY ALL) GROUP BY 1, 2, 3, 4
  UNION ALL
  SELECT 'video' AS lake, year, month, day, CAST(sum(n) AS BIGINT) AS rows,
         CAST(sum(CASE WHEN  "channel_id" IS NULL AND "video_id" IS NULL AND "title" IS NULL AND "description" IS NULL AND "published_at" IS NULL AND "view_count" IS NULL AND "like_count" IS NULL AND "comment_count" IS NULL AND "date" IS NULL THEN n ELSE 0 END) AS BIGINT) AS null_rows,
         count(*) AS distinct_rows,
         CAST(sum(CASE WHEN CAST(timezone('UTC', date) AS DATE) < make_date(year, month, day) THEN n ELSE 0 END) AS BIGINT) AS late_rows
  FROM (SELECT *, count(*) AS n FROM video_lake GROUP BY ALL) GROUP BY 1, 2, 3, 4
  UNION ALL
  SELECT 'comment' AS lake, year, month, day, CAST(sum(n) AS BIGINT) AS rows,
         CAST(sum(CASE WHEN  "channel_id" IS NULL AND "video_id" IS NULL AND "comment_id" IS NULL AND "text" IS NULL AND "author" IS NULL AND "published_at" IS NULL AND "like_count" IS NULL THEN n ELSE 0 END) AS BIGINT) AS null_rows,
         count(*) AS distinct_rows,
         CAST(sum(CASE WHEN CAST(timezone('UTC', published_at) AS DATE) < make_date(year, month, day) THEN n ELSE 0 END) AS BIGINT) AS late_rows
  FROM (SELECT *, count(*) AS n FROM comment_lake GROUP BY ALL) GROUP BY 1, 2, 3, 4
