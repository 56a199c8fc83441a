-- NULL count of every channel lake column.
SELECT  count(*) FILTER (WHERE "channel_id" IS NULL) AS "channel_id", count(*) FILTER (WHERE "title" IS NULL) AS "title", count(*) FILTER (WHERE "description" IS NULL) AS "description", count(*) FILTER (WHERE "published_at" IS NULL) AS "published_at", count(*) FILTER (WHERE "country" IS NULL) AS "country", count(*) FILTER (WHERE "view_count" IS NULL) AS "view_count", count(*) FILTER (WHERE "subscriber_count" IS NULL) AS "subscriber_count", count(*) FILTER (WHERE "video_count" IS NULL) AS "video_count", count(*) FILTER (WHERE "date" IS NULL) AS "date", count(*) FILTER (WHERE "year" IS NULL) AS "year", count(*) FILTER (WHERE "month" IS NULL) AS "month", count(*) FILTER (WHERE "day" IS NULL) AS "day" FROM channel_lake
