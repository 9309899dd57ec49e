-- Fewest transitions from page 1 to every reachable page.
WITH RECURSIVE visits AS (
  SELECT session_id, page_id, action_time, seq FROM user_actions
  WHERE session_id IS NOT NULL AND session_id <> '' AND page_id IS NOT NULL AND page_id <> ''
    AND action_time IS NOT NULL),
moves AS (
  SELECT page_id AS src, lead(page_id) OVER (PARTITION BY session_id ORDER BY action_time, seq) AS dst
  FROM visits),
edges AS (SELECT DISTINCT src, dst FROM moves WHERE dst IS NOT NULL),
walk(page_id, hops) AS (
  SELECT DISTINCT page_id, 0 FROM (SELECT src AS page_id FROM edges UNION SELECT dst FROM edges) nodes
  WHERE page_id = '1'
  UNION
  SELECT e.dst, w.hops + 1 FROM walk w JOIN edges e ON e.src = w.page_id WHERE w.hops < 64)
SELECT page_id, CAST(min(hops) AS INT) AS hops FROM walk GROUP BY page_id
