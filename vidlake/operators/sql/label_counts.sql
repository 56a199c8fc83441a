-- Rows per sentiment label in one row.
SELECT count(*) AS total, count(*) FILTER (WHERE target = 0) AS label_0, count(*) FILTER (WHERE target = 2) AS label_2,
       count(*) FILTER (WHERE target = 4) AS label_4, count(*) FILTER (WHERE target IS NULL) AS unlabelled,
       count(*) FILTER (WHERE target NOT IN (0, 2, 4)) AS other
FROM labelled_texts
