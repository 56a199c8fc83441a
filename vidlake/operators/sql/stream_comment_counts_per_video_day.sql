-- Distinct comments and commenters per video and posting day over the whole comment topic.
WITH msgs AS (
  SELECT *, CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT' THEN CAST(decode(value) AS JSON) END AS j
  FROM topic_messages WHERE topic = 'comment_feed'
),
rows AS (
  SELECT json_extract_string(j, '$.video_id') AS video_id, json_extract_string(j, '$.comment_id') AS comment_id, lower(trim(json_extract_string(j, '$.author'))) AS author_key,
         CASE WHEN json_extract_string(j, '$.published_at') LIKE '%Z' THEN coalesce(try_strptime(json_extract_string(j, '$.published_at'), '%Y-%m-%dT%H:%M:%S.%fZ'), try_strptime(json_extract_string(j, '$.published_at'), '%Y-%m-%dT%H:%M:%SZ')) END AS published_at
  FROM msgs
)
SELECT video_id, CAST(published_at AS DATE) AS posted_date, count(DISTINCT comment_id) AS comments,
       count(DISTINCT CASE WHEN author_key <> '' THEN author_key END) AS authors
FROM rows WHERE video_id IS NOT NULL AND comment_id IS NOT NULL AND published_at IS NOT NULL
GROUP BY 1, 2
