-- Each country value with its number of distinct channels.
SELECT country, count(DISTINCT channel_id) AS channels FROM channel_lake GROUP BY 1
