-- Transitions leaving each funnel's first page.
WITH visits AS (
  SELECT session_id, page_id, action_time, seq FROM user_actions
  WHERE session_id IS NOT NULL AND session_id <> '' AND page_id IS NOT NULL AND page_id <> ''
    AND action_time IS NOT NULL),
moves AS (
  SELECT session_id, seq, action_time, page_id AS src,
         lead(page_id) OVER (PARTITION BY session_id ORDER BY action_time, seq) AS dst
  FROM visits),
edges AS (SELECT src, dst, count(*) AS n FROM moves WHERE dst IS NOT NULL GROUP BY ALL),
departures AS (SELECT src, CAST(sum(n) AS BIGINT) AS total FROM edges GROUP BY src),
lists AS (SELECT funnel_id, string_split(pages, ',') AS p FROM funnels WHERE pages IS NOT NULL),
steps AS (
  SELECT funnel_id, CAST(step AS BIGINT) AS step, p[step] AS src, p[step + 1] AS dst
  FROM (SELECT *, unnest(range(1, len(p))) AS step FROM lists)),
counted AS (
  SELECT funnel_id, step, src, dst, coalesce(edges.n, 0) AS n,
         coalesce(CASE WHEN step = 1 THEN total
                       ELSE lag(coalesce(edges.n, 0)) OVER (PARTITION BY funnel_id ORDER BY step) END,
                  0) AS base
  FROM steps LEFT JOIN edges USING (src, dst) LEFT JOIN departures USING (src))
SELECT funnel_id, src AS first_page, CAST(coalesce(total, 0) AS BIGINT) AS departures
FROM steps LEFT JOIN departures USING (src) WHERE step = 1
