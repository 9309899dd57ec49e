-- Sequences of different pages that at least a tenth of all sessions go through in order.
WITH RECURSIVE visits AS (
  SELECT session_id, page_id, row(action_time, seq) AS moment FROM user_actions
  WHERE session_id <> '' AND page_id <> '' AND action_time IS NOT NULL),
total AS (SELECT count(DISTINCT session_id) AS n FROM visits),
followed AS (
  SELECT * FROM (SELECT [page_id] AS pages, session_id, min(moment) AS moment FROM visits GROUP BY ALL)
  QUALIFY count(*) OVER (PARTITION BY pages) / (SELECT n FROM total) >= 0.1::DOUBLE
  UNION ALL
  SELECT * FROM (
    SELECT list_append(f.pages, v.page_id) AS pages, f.session_id, min(v.moment) AS moment
    FROM followed f JOIN visits v ON v.session_id = f.session_id AND v.moment > f.moment
    WHERE NOT list_contains(f.pages, v.page_id) GROUP BY ALL)
  QUALIFY count(*) OVER (PARTITION BY pages) / (SELECT n FROM total) >= 0.1::DOUBLE)
SELECT pages, count(*) AS sessions, count(*) / (SELECT n FROM total) AS share
FROM followed WHERE len(pages) > 1 GROUP BY pages
