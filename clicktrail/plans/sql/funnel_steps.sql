-- Each funnel's ordered steps of adjacent page pairs.
WITH lists AS (SELECT funnel_id, string_split(pages, ',') AS p FROM funnels WHERE pages IS NOT NULL),
steps AS (
  SELECT funnel_id, CAST(step AS BIGINT) AS step, p[step] AS src, p[step + 1] AS dst
  FROM (SELECT *, unnest(range(1, len(p))) AS step FROM lists))
SELECT * FROM steps
