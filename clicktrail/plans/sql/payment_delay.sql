-- Share of orders that stay unpaid, by age in full days.
WITH acts AS (
  SELECT DISTINCT user_id, action_time, seq, order_product_ids AS o, pay_product_ids AS p
  FROM user_actions WHERE user_id IS NOT NULL AND action_time IS NOT NULL),
listed AS (
  SELECT user_id, action_time, seq, false AS paid, trim(unnest(string_split(o, ',')), ' ') AS id FROM acts
  UNION ALL
  SELECT user_id, action_time, seq, true, trim(unnest(string_split(p, ',')), ' ') FROM acts),
events AS (
  SELECT DISTINCT user_id, action_time, seq, paid, CAST(id AS BIGINT) AS product_id
  FROM listed WHERE regexp_full_match(id, '[+-]?[0-9]+')),
cases AS (
  SELECT o.seq, o.product_id, o.action_time AS ordered_at, min(p.action_time) AS paid_at
  FROM events o LEFT JOIN events p
    ON p.paid AND p.user_id = o.user_id AND p.product_id = o.product_id
    AND (p.action_time > o.action_time OR (p.action_time = o.action_time AND p.seq >= o.seq))
  WHERE NOT o.paid GROUP BY ALL),
ended AS (
  SELECT CAST(floor(epoch(coalesce(paid_at, (SELECT max(action_time) FROM acts)) - ordered_at) / 86400) AS INT)
           AS age_days, count(*) AS ended, count(paid_at) AS paid
  FROM cases GROUP BY 1),
aged AS (
  SELECT age_days, CAST(sum(ended) OVER (ORDER BY age_days DESC) AS BIGINT) AS cases, paid FROM ended)
SELECT age_days, cases, paid,
       list_product(list(1 - paid / cases) OVER (ORDER BY age_days)) AS unpaid_share
FROM aged
