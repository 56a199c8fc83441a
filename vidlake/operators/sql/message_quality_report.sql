-- Undecodable messages, missing ids, bad instants and bad counters per topic and broker day.
WITH msgs AS (
  SELECT topic, CAST(timezone('UTC', timestamp) AS DATE) AS broker_date,
         CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT' THEN CAST(decode(value) AS JSON) END AS j
  FROM topic_messages
), fields AS (
  SELECT topic, broker_date, j, unnest(CASE WHEN j IS NOT NULL THEN json_keys(j) END) AS k FROM msgs
), counter_fields AS (
  SELECT topic, broker_date, j, k, json_type(j, '$."' || k || '"') AS ty, json_extract_string(j, '$."' || k || '"') AS v
  FROM fields WHERE k LIKE '%\_count' ESCAPE '\'
), bad AS (
  SELECT DISTINCT j FROM counter_fields
  WHERE ty <> 'NULL' AND ty NOT IN ('BIGINT', 'UBIGINT')
    AND NOT (ty = 'VARCHAR' AND regexp_full_match(trim(v), '-?[0-9]+') AND TRY_CAST(trim(v) AS BIGINT) IS NOT NULL)
)
SELECT topic, broker_date, count(*) AS messages, count(*) FILTER (WHERE j IS NULL) AS undecodable,
       count(*) FILTER (WHERE j IS NOT NULL AND (CASE topic WHEN 'channel_stats' THEN json_extract_string(j, '$.channel_id')
                                                     WHEN 'video_stats' THEN json_extract_string(j, '$.video_id')
                                                     WHEN 'comment_feed' THEN json_extract_string(j, '$.comment_id') END) IS NULL) AS missing_id,
       count(*) FILTER (WHERE j IS NOT NULL AND json_type(j, '$.published_at') = 'VARCHAR'
                        AND (CASE WHEN json_extract_string(j, '$.published_at') LIKE '%Z' THEN coalesce(try_strptime(json_extract_string(j, '$.published_at'), '%Y-%m-%dT%H:%M:%S.%fZ'), try_strptime(json_extract_string(j, '$.published_at'), '%Y-%m-%dT%H:%M:%SZ')) END) IS NULL) AS bad_published_at,
       count(*) FILTER (WHERE j IS NOT NULL AND j IN (SELECT j FROM bad)) AS bad_counter
FROM msgs GROUP BY 1, 2
