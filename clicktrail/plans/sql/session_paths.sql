-- Each session's pages in visit order, with its size and time span.
WITH visits AS (
  SELECT session_id, page_id, action_time, seq FROM user_actions
  WHERE session_id IS NOT NULL AND session_id <> '' AND page_id IS NOT NULL AND page_id <> ''
    AND action_time IS NOT NULL)
SELECT session_id, list(page_id ORDER BY action_time, seq) AS pages,
       count(*) AS visits, min(action_time) AS first_time, max(action_time) AS last_time
FROM visits GROUP BY session_id
