-- Sessions starting on each page.
WITH visits AS (
  SELECT session_id, page_id, action_time, seq FROM user_actions
  WHERE session_id IS NOT NULL AND session_id <> '' AND page_id IS NOT NULL AND page_id <> ''
    AND action_time IS NOT NULL),
firsts AS (SELECT session_id, arg_min(page_id, (action_time, seq)) AS page_id
           FROM visits GROUP BY session_id)
SELECT page_id, count(*) AS sessions FROM firsts GROUP BY page_id
