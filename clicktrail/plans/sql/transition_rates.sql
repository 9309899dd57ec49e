-- Each page pair's share of the departures from its source page.
WITH visits AS (
  SELECT session_id, page_id, action_time, seq FROM user_actions
  WHERE session_id IS NOT NULL AND session_id <> '' AND page_id IS NOT NULL AND page_id <> ''
    AND action_time IS NOT NULL),
moves AS (
  SELECT session_id, seq, action_time, page_id AS src,
         lead(page_id) OVER (PARTITION BY session_id ORDER BY action_time, seq) AS dst
  FROM visits),
counts AS (SELECT src, dst, count(*) AS n FROM moves WHERE dst IS NOT NULL GROUP BY src, dst),
rated AS (SELECT *, CAST(sum(n) OVER (PARTITION BY src) AS BIGINT) AS departures FROM counts)
SELECT src, dst, n, departures,
       CAST((20000 * n + departures) // (2 * departures) AS DOUBLE) / 100 AS pct
FROM rated
