-- The channel lake rows loaded on 2025-03-12.
SELECT * FROM channel_lake WHERE year = 2025 AND month = 3 AND day = 12
