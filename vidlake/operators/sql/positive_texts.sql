-- Id and text of every positive labelled text.
SELECT id, text FROM labelled_texts WHERE target = 4
