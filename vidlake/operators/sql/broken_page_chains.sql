-- Feeds whose pages do not form one complete token chain.
WITH RECURSIVE pages AS (
  SELECT DISTINCT 'playlist_items' AS endpoint, snapshot_date, request_key, page_no, page_token, next_page_token FROM playlist_pages
  UNION
  SELECT DISTINCT 'comment_threads', snapshot_date, request_key, page_no, page_token, next_page_token FROM comment_pages
), carriers AS (
  SELECT endpoint, snapshot_date, request_key, page_token, count(*) AS n, min(page_no) AS page_no
  FROM pages WHERE page_token IS NOT NULL GROUP BY 1, 2, 3, 4
), walk(endpoint, snapshot_date, request_key, page_no, next_page_token, chain_pos) AS (
  SELECT endpoint, snapshot_date, request_key, page_no, next_page_token, 0 FROM pages WHERE page_token IS NULL
  UNION
  SELECT w.endpoint, w.snapshot_date, w.request_key, c.page_no, p.next_page_token, w.chain_pos + 1
  FROM walk w
  JOIN carriers c ON c.endpoint = w.endpoint AND c.snapshot_date = w.snapshot_date
                 AND c.request_key = w.request_key AND c.page_token = w.next_page_token AND c.n = 1
  JOIN pages p ON p.endpoint = c.endpoint AND p.snapshot_date = c.snapshot_date
              AND p.request_key = c.request_key AND p.page_no = c.page_no
  WHERE w.chain_pos < 100000
), chain AS (
  SELECT endpoint, snapshot_date, request_key, page_no, CAST(min(chain_pos) AS INTEGER) AS chain_pos FROM walk GROUP BY 1, 2, 3, 4
),
flags AS (
  SELECT p.endpoint, p.snapshot_date, p.request_key, p.page_no, p.page_token, c.chain_pos,
         CASE WHEN c.chain_pos IS NOT NULL AND p.next_page_token IS NOT NULL AND NOT EXISTS (
           SELECT 1 FROM pages q WHERE q.endpoint = p.endpoint AND q.snapshot_date = p.snapshot_date
             AND q.request_key = p.request_key AND q.page_token = p.next_page_token) THEN 1 ELSE 0 END AS dangling
  FROM pages p LEFT JOIN chain c USING (endpoint, snapshot_date, request_key, page_no)
), per_feed AS (
  SELECT endpoint, snapshot_date, request_key, count(*) AS pages, count(chain_pos) AS reached,
         count(*) FILTER (WHERE page_token IS NULL) AS first_pages, CAST(max(dangling) AS INTEGER) AS dangling
  FROM flags GROUP BY 1, 2, 3
)
SELECT * FROM per_feed WHERE first_pages <> 1 OR reached < pages OR dangling = 1
