-- Adjacent page pairs of every session.
WITH visits AS (
  SELECT session_id, page_id, action_time, seq FROM user_actions
  WHERE session_id IS NOT NULL AND session_id <> '' AND page_id IS NOT NULL AND page_id <> ''
    AND action_time IS NOT NULL),
moves AS (
  SELECT session_id, seq, action_time, page_id AS src,
         lead(page_id) OVER (PARTITION BY session_id ORDER BY action_time, seq) AS dst
  FROM visits)
SELECT * FROM moves WHERE dst IS NOT NULL
