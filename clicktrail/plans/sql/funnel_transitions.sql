-- Transitions equal to some funnel step.
WITH visits AS (
  SELECT session_id, page_id, action_time, seq FROM user_actions
  WHERE session_id IS NOT NULL AND session_id <> '' AND page_id IS NOT NULL AND page_id <> ''
    AND action_time IS NOT NULL),
moves AS (
  SELECT session_id, seq, action_time, page_id AS src,
         lead(page_id) OVER (PARTITION BY session_id ORDER BY action_time, seq) AS dst
  FROM visits),
lists AS (SELECT funnel_id, string_split(pages, ',') AS p FROM funnels WHERE pages IS NOT NULL),
steps AS (
  SELECT funnel_id, CAST(step AS BIGINT) AS step, p[step] AS src, p[step + 1] AS dst
  FROM (SELECT *, unnest(range(1, len(p))) AS step FROM lists))
SELECT session_id, seq, src, dst FROM moves m
WHERE dst IS NOT NULL AND EXISTS (SELECT 1 FROM steps s WHERE s.src = m.src AND s.dst = m.dst)
