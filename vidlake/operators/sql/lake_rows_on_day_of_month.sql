-- Video lake rows loaded on the 6th of any month.
SELECT * FROM video_lake WHERE day = 6
