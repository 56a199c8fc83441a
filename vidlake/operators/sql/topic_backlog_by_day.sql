-- Messages describing an earlier day than their broker day, and the largest lag.
WITH msgs AS (
  SELECT topic, CAST(timezone('UTC', timestamp) AS DATE) AS broker_date,
         CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT' THEN CAST(decode(value) AS JSON) END AS j
  FROM topic_messages
), days AS (
  SELECT *, CASE WHEN topic = 'comment_feed' THEN CAST(CASE WHEN json_extract_string(j, '$.published_at') LIKE '%Z' THEN coalesce(try_strptime(json_extract_string(j, '$.published_at'), '%Y-%m-%dT%H:%M:%S.%fZ'), try_strptime(json_extract_string(j, '$.published_at'), '%Y-%m-%dT%H:%M:%SZ')) END AS DATE)
                 WHEN regexp_full_match(json_extract_string(j, '$.date'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(json_extract_string(j, '$.date'), '%Y-%m-%d') AS DATE)
            END AS record_day
  FROM msgs
)
SELECT topic, broker_date, count(*) AS messages, count(*) FILTER (WHERE record_day < broker_date) AS late,
       CAST(max(CASE WHEN record_day < broker_date THEN broker_date - record_day END) AS INTEGER) AS max_lag_days
FROM days GROUP BY 1, 2
