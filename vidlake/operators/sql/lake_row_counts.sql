-- Rows of each lake table.
SELECT 'channel' AS lake, count(*) AS rows FROM channel_lake
UNION ALL SELECT 'video', count(*) FROM video_lake
UNION ALL SELECT 'comment', count(*) FROM comment_lake
