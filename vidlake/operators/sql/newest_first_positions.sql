-- Newest-first feed position of each stored comment within its video.
SELECT video_id,
       row_number() OVER (PARTITION BY video_id ORDER BY published_at DESC NULLS LAST, comment_id ASC) AS feed_pos,
       comment_id, published_at
FROM (SELECT DISTINCT video_id, comment_id, published_at FROM comment_lake
      WHERE video_id IS NOT NULL AND comment_id IS NOT NULL)
