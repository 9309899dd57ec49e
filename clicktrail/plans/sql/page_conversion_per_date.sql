-- Conversion percent of every funnel step for each log date separately.
WITH visits AS (
  SELECT date, session_id, page_id, action_time, seq FROM user_actions
  WHERE session_id IS NOT NULL AND session_id <> '' AND page_id IS NOT NULL AND page_id <> ''
    AND action_time IS NOT NULL),
moves AS (
  SELECT date, page_id AS src,
         lead(page_id) OVER (PARTITION BY date, session_id ORDER BY action_time, seq) AS dst
  FROM visits),
edges AS (SELECT date, src, dst, count(*) AS n FROM moves WHERE dst IS NOT NULL GROUP BY ALL),
departures AS (SELECT date, src, CAST(sum(n) AS BIGINT) AS total FROM edges GROUP BY ALL),
lists AS (SELECT funnel_id, string_split(pages, ',') AS p FROM funnels WHERE pages IS NOT NULL),
steps AS (
  SELECT funnel_id, CAST(step AS BIGINT) AS step, p[step] AS src, p[step + 1] AS dst
  FROM (SELECT *, unnest(range(1, len(p))) AS step FROM lists)),
grid AS (SELECT d.date, s.* FROM (SELECT DISTINCT date FROM user_actions) d, steps s),
counted AS (
  SELECT date, funnel_id, step, src, dst, coalesce(edges.n, 0) AS n,
         coalesce(CASE WHEN step = 1 THEN total
                       ELSE lag(coalesce(edges.n, 0)) OVER (PARTITION BY date, funnel_id ORDER BY step) END,
                  0) AS base
  FROM grid LEFT JOIN edges USING (date, src, dst) LEFT JOIN departures USING (date, src))
SELECT date, funnel_id, step, src || '_' || dst AS edge, CAST(n AS BIGINT) AS n,
       CAST(base AS BIGINT) AS base,
       CAST((20000 * n + base) // nullif(2 * base, 0) AS DOUBLE) / 100 AS pct
FROM counted
