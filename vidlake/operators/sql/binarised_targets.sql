-- Labelled texts with a 0/1 positive label.
SELECT *, CAST(CASE WHEN target = 4 THEN 1 ELSE 0 END AS INTEGER) AS target_new FROM labelled_texts
