-- NULL count of every comment lake column.
SELECT  count(*) FILTER (WHERE "channel_id" IS NULL) AS "channel_id", count(*) FILTER (WHERE "video_id" IS NULL) AS "video_id", count(*) FILTER (WHERE "comment_id" IS NULL) AS "comment_id", count(*) FILTER (WHERE "text" IS NULL) AS "text", count(*) FILTER (WHERE "author" IS NULL) AS "author", count(*) FILTER (WHERE "published_at" IS NULL) AS "published_at", count(*) FILTER (WHERE "like_count" IS NULL) AS "like_count", count(*) FILTER (WHERE "year" IS NULL) AS "year", count(*) FILTER (WHERE "month" IS NULL) AS "month", count(*) FILTER (WHERE "day" IS NULL) AS "day" FROM comment_lake
