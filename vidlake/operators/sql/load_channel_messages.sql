-- Every channel message decoded into a typed lake row stamped with 2025-03-16.
WITH msgs AS (
  SELECT *, CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT' THEN CAST(decode(value) AS JSON) END AS j
  FROM topic_messages WHERE topic = 'channel_stats'
)
SELECT json_extract_string(j, '$.channel_id') AS channel_id, json_extract_string(j, '$.title') AS title, json_extract_string(j, '$.description') AS description,
       CASE WHEN json_extract_string(j, '$.published_at') LIKE '%Z' THEN coalesce(try_strptime(json_extract_string(j, '$.published_at'), '%Y-%m-%dT%H:%M:%S.%fZ'), try_strptime(json_extract_string(j, '$.published_at'), '%Y-%m-%dT%H:%M:%SZ')) END AS published_at, json_extract_string(j, '$.country') AS country,
       CASE WHEN json_type(j, '$.view_count') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.view_count') AS BIGINT)
            WHEN json_type(j, '$.view_count') = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(j, '$.view_count')), '-?[0-9]+')
            THEN TRY_CAST(trim(json_extract_string(j, '$.view_count')) AS BIGINT) END AS view_count, CASE WHEN json_type(j, '$.subscriber_count') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.subscriber_count') AS BIGINT)
            WHEN json_type(j, '$.subscriber_count') = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(j, '$.subscriber_count')), '-?[0-9]+')
            THEN TRY_CAST(trim(json_extract_string(j, '$.subscriber_count')) AS BIGINT) END AS subscriber_count, CASE WHEN json_type(j, '$.video_count') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.video_count') AS BIGINT)
            WHEN json_type(j, '$.video_count') = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(j, '$.video_count')), '-?[0-9]+')
            THEN TRY_CAST(trim(json_extract_string(j, '$.video_count')) AS BIGINT) END AS video_count, CASE WHEN regexp_full_match(json_extract_string(j, '$.date'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(json_extract_string(j, '$.date'), '%Y-%m-%d') AS TIMESTAMP) END AS date,
       2025 AS year, 3 AS month, 16 AS day
FROM msgs
