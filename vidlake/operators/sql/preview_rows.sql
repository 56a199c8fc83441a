-- The first 20 video lake rows in a defined order.
SELECT CAST(row_number() OVER (ORDER BY video_id, date, year, month, day, channel_id, title, description,
                                        published_at, view_count, like_count, comment_count) AS INTEGER) AS preview_pos, *
FROM video_lake
ORDER BY video_id NULLS LAST, date NULLS LAST, year, month, day, channel_id NULLS LAST, title NULLS LAST,
         description NULLS LAST, published_at NULLS LAST, view_count NULLS LAST, like_count NULLS LAST,
         comment_count NULLS LAST
LIMIT 20
