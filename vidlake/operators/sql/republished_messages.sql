-- Byte-identical payloads published at least twice on one topic.
SELECT topic, arg_min(partition, (timestamp, partition, "offset")) AS first_partition,
       arg_min("offset", (timestamp, partition, "offset")) AS first_offset, count(*) AS copies,
       max(timestamp) AS last_timestamp
FROM topic_messages WHERE value IS NOT NULL AND octet_length(value) > 0
GROUP BY topic, value HAVING count(*) >= 2
