-- Days by which lake rows lag behind their own record day, per load partition.
  SELECT 'channel' AS lake, year, month, day, count(*) AS rows,
         count(*) FILTER (WHERE date IS NULL) AS undated,
         count(*) FILTER (WHERE make_date(year, month, day) - CAST(timezone('UTC', date) AS DATE) = 0) AS same_day,
         count(*) FILTER (WHERE make_date(year, month, day) - CAST(timezone('UTC', date) AS DATE) > 0) AS late,
         CAST(max(make_date(year, month, day) - CAST(timezone('UTC', date) AS DATE)) AS INTEGER) AS max_lag_days,
         avg(CASE WHEN make_date(year, month, day) - CAST(timezone('UTC', date) AS DATE) > 0
                  THEN make_date(year, month, day) - CAST(timezone('UTC', date) AS DATE) END) AS mean_late_days
  FROM channel_lake GROUP BY 1, 2, 3, 4
  UNION ALL
  SELECT 'video' AS lake, year, month, day, count(*) AS rows,
         count(*) FILTER (WHERE date IS NULL) AS undated,
         count(*) FILTER (WHERE make_date(year, month, day) - CAST(timezone('UTC', date) AS DATE) = 0) AS same_day,
         count(*) FILTER (WHERE make_date(year, month, day) - CAST(timezone('UTC', date) AS DATE) > 0) AS late,
         CAST(max(make_date(year, month, day) - CAST(timezone('UTC', date) AS DATE)) AS INTEGER) AS max_lag_days,
         avg(CASE WHEN make_date(year, month, day) - CAST(timezone('UTC', date) AS DATE) > 0
                  THEN make_date(year, month, day) - CAST(timezone('UTC', date) AS DATE) END) AS mean_late_days
  FROM video_lake GROUP BY 1, 2, 3, 4
  UNION ALL
  SELECT 'comment' AS lake, year, month, day, count(*) AS rows,
         count(*) FILTER (WHERE published_at IS NULL) AS undated,
         count(*) FILTER (WHERE make_date(year, month, day) - CAST(timezone('UTC', published_at) AS DATE) = 0) AS same_day,
         count(*) FILTER (WHERE make_date(year, month, day) - CAST(timezone('UTC', published_at) AS DATE) > 0) AS late,
         CAST(max(make_date(year, month, day) - CAST(timezone('UTC', published_at) AS DATE)) AS INTEGER) AS max_lag_days,
         avg(CASE WHEN make_date(year, month, day) - CAST(timezone('UTC', published_at) AS DATE) > 0
                  THEN make_date(year, month, day) - CAST(timezone('UTC', published_at) AS DATE) END) AS mean_late_days
  FROM comment_lake GROUP BY 1, 2, 3, 4
