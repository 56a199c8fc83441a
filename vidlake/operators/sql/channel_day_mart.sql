-- Audience, videos and comments per channel and day, over all published days.
WITH channel_snapshots AS (
  SELECT channel_id, report_date, subscriber_count AS subscribers FROM (
    SELECT *, CAST(timezone('UTC', date) AS DATE) AS report_date, row_number() OVER (
      PARTITION BY channel_id, CAST(timezone('UTC', date) AS DATE)
      ORDER BY year DESC, month DESC, day DESC, subscriber_count DESC NULLS LAST, view_count DESC NULLS LAST, video_count DESC NULLS LAST) AS rn
    FROM channel_lake WHERE channel_id IS NOT NULL AND date IS NOT NULL) WHERE rn = 1
), video_snapshots AS (
  SELECT channel_id, video_id, report_date, view_count FROM (
    SELECT *, CAST(timezone('UTC', date) AS DATE) AS report_date, row_number() OVER (
      PARTITION BY video_id, CAST(timezone('UTC', date) AS DATE)
      ORDER BY year DESC, month DESC, day DESC, view_count DESC NULLS LAST, like_count DESC NULLS LAST, comment_count DESC NULLS LAST,
               channel_id ASC NULLS LAST, title ASC NULLS LAST, published_at ASC NULLS LAST) AS rn
    FROM video_lake WHERE video_id IS NOT NULL AND date IS NOT NULL) WHERE rn = 1
), comments AS (
  SELECT channel_id, CAST(timezone('UTC', published_at) AS DATE) AS report_date,
         lower(regexp_replace(author, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS author_key FROM (
    SELECT *, row_number() OVER (PARTITION BY comment_id
      ORDER BY year, month, day, like_count DESC NULLS LAST, channel_id ASC NULLS LAST, video_id ASC NULLS LAST, text ASC NULLS LAST,
               author ASC NULLS LAST, published_at ASC NULLS LAST) AS rn
    FROM comment_lake WHERE comment_id IS NOT NULL) WHERE rn = 1
), parts AS (
  SELECT c.channel_id, c.report_date, c.subscribers, c.subscribers - p.subscribers AS subscriber_gain,
         NULL AS videos, NULL AS total_views, NULL AS view_gain, NULL AS new_videos, NULL AS comments, NULL AS commenters
  FROM channel_snapshots c LEFT JOIN channel_snapshots p ON p.channel_id = c.channel_id AND p.report_date = c.report_date - 1
  UNION ALL
  SELECT v.channel_id, v.report_date, NULL, NULL, count(*), coalesce(sum(v.view_count), 0), sum(v.view_count - p.view_count),
         count(*) FILTER (NOT EXISTS (SELECT 1 FROM video_snapshots e WHERE e.video_id = v.video_id AND e.report_date < v.report_date)), NULL, NULL
  FROM video_snapshots v LEFT JOIN video_snapshots p ON p.video_id = v.video_id AND p.report_date = v.report_date - 1 GROUP BY 1, 2
  UNION ALL
  SELECT channel_id, report_date, NULL, NULL, NULL, NULL, NULL, NULL, count(*), count(DISTINCT nullif(author_key, '')) FROM comments GROUP BY 1, 2
), titles AS (
  SELECT channel_id, arg_min(title, (date IS NULL, date, year, month, day, title)) AS title
  FROM channel_lake WHERE channel_id IS NOT NULL AND title IS NOT NULL GROUP BY 1
)
SELECT p.channel_id, report_date, any_value(title) AS title, CAST(sum(subscribers) AS BIGINT) AS subscribers,
       CAST(sum(subscriber_gain) AS BIGINT) AS subscriber_gain, CAST(coalesce(sum(videos), 0) AS BIGINT) AS videos,
       CAST(coalesce(sum(new_videos), 0) AS BIGINT) AS new_videos, CAST(coalesce(sum(total_views), 0) AS BIGINT) AS total_views,
       CAST(sum(view_gain) AS BIGINT) AS view_gain, CAST(coalesce(sum(comments), 0) AS BIGINT) AS comments,
       CAST(coalesce(sum(commenters), 0) AS BIGINT) AS commenters
FROM parts p LEFT JOIN titles t ON t.channel_id = p.channel_id
WHERE p.channel_id IS NOT NULL AND report_date IS NOT NULL GROUP BY 1, 2
