-- Session paths in numbered rows of 100 visits.
WITH visits AS (
  SELECT session_id, page_id, row_number() OVER (
           PARTITION BY session_id ORDER BY action_time, seq, page_id) AS n
  FROM user_actions
  WHERE session_id <> '' AND page_id <> '' AND action_time IS NOT NULL)
SELECT session_id, (n - 1) // 100 + 1 AS part, list(page_id ORDER BY n) AS pages
FROM visits GROUP BY ALL
