-- The comment lake without the comments of five authors, however their names are written.
SELECT * FROM comment_lake
WHERE author IS NULL OR lower(regexp_replace(author, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'))
      NOT IN ('minh quan', 'lan vireo', 'ngọc lũy', 'zuri ôn', 'pax yeats')
