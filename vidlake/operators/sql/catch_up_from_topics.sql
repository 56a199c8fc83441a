-- Every message of the three topics, decoded and filed under the day it was sent.
WITH messages AS (
  SELECT CASE topic WHEN 'channel_stats' THEN 'channel' WHEN 'video_stats' THEN 'video' ELSE 'comment' END AS entity,
         CAST(timezone('UTC', timestamp) AS DATE) AS load_date,
         CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT' THEN CAST(decode(value) AS JSON) END AS j
  FROM topic_messages WHERE topic IN ('channel_stats', 'video_stats', 'comment_feed')
)
SELECT entity, load_date, json_extract_string(j, '$.channel_id') AS channel_id,
       CASE WHEN entity <> 'channel' THEN json_extract_string(j, '$.video_id') END AS video_id,
       CASE WHEN entity = 'comment' THEN json_extract_string(j, '$.comment_id') END AS comment_id,
       CASE WHEN entity = 'comment' THEN json_extract_string(j, '$.text') ELSE json_extract_string(j, '$.title') END AS text,
       CASE WHEN json_extract_string(j, '$.published_at') LIKE '%Z' THEN
         coalesce(try_strptime(json_extract_string(j, '$.published_at'), '%Y-%m-%dT%H:%M:%S.%fZ'),
                  try_strptime(json_extract_string(j, '$.published_at'), '%Y-%m-%dT%H:%M:%SZ')) END AS published_at,
       CASE WHEN entity <> 'comment' THEN
            CASE WHEN json_type(j, '$.view_count') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.view_count') AS BIGINT)
            WHEN json_type(j, '$.view_count') = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(j, '$.view_count')), '-?[0-9]+')
            THEN TRY_CAST(trim(json_extract_string(j, '$.view_count')) AS BIGINT) END END AS view_count,
       CASE WHEN entity <> 'channel' THEN
            CASE WHEN json_type(j, '$.like_count') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.like_count') AS BIGINT)
            WHEN json_type(j, '$.like_count') = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(j, '$.like_count')), '-?[0-9]+')
            THEN TRY_CAST(trim(json_extract_string(j, '$.like_count')) AS BIGINT) END END AS like_count
FROM messages
