-- Sessions that go through each funnel's pages in order.
WITH RECURSIVE visits AS (
  SELECT session_id, page_id, row(action_time, seq) AS moment FROM user_actions
  WHERE session_id <> '' AND page_id <> '' AND action_time IS NOT NULL),
lists AS (SELECT DISTINCT funnel_id, string_split(pages, ',') AS p FROM funnels WHERE pages IS NOT NULL),
reached AS (
  SELECT funnel_id, 1 AS place, session_id, min(moment) AS moment
  FROM lists JOIN visits ON page_id = p[1] GROUP BY funnel_id, session_id
  UNION ALL
  SELECT r.funnel_id, r.place + 1, r.session_id, min(v.moment)
  FROM reached r JOIN lists l ON l.funnel_id = r.funnel_id
  JOIN visits v ON v.session_id = r.session_id AND v.page_id = l.p[r.place + 1] AND v.moment > r.moment
  GROUP BY r.funnel_id, r.place, r.session_id),
counts AS (SELECT funnel_id, place, count(*) AS n FROM reached GROUP BY ALL),
steps AS (SELECT funnel_id, p, unnest(range(1, len(p))) AS step FROM lists),
filled AS (
  SELECT s.funnel_id, s.step, p[s.step] || '_' || p[s.step + 1] AS edge, coalesce(b.n, 0) AS n,
         coalesce(a.n, 0) AS base
  FROM steps s LEFT JOIN counts a ON a.funnel_id = s.funnel_id AND a.place = s.step
  LEFT JOIN counts b ON b.funnel_id = s.funnel_id AND b.place = s.step + 1)
SELECT *, CAST((20000 * n + base) // nullif(2 * base, 0) AS DOUBLE) / 100 AS pct FROM filled
