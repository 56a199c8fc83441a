-- Distinct sentiment labels, NULL included.
SELECT DISTINCT target FROM labelled_texts
