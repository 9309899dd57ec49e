-- Products that users ordered and have not paid since.
WITH acts AS (
  SELECT user_id, action_time, seq, order_product_ids AS o, pay_product_ids AS p
  FROM user_actions WHERE user_id IS NOT NULL AND action_time IS NOT NULL),
listed AS (
  SELECT user_id, action_time, seq, false AS paid, trim(unnest(string_split(o, ','))) AS id FROM acts
  UNION ALL
  SELECT user_id, action_time, seq, true, trim(unnest(string_split(p, ','))) FROM acts),
latest AS (
  SELECT user_id, CAST(id AS BIGINT) AS product_id,
         max(row(action_time, seq)) FILTER (NOT paid) AS ordered,
         max(row(action_time, seq)) FILTER (paid) AS settled,
         max(action_time) FILTER (NOT paid) AS ordered_at
  FROM listed WHERE regexp_full_match(id, '[+-]?[0-9]+') GROUP BY ALL)
SELECT user_id, product_id, ordered_at FROM latest
WHERE ordered IS NOT NULL AND (settled IS NULL OR ordered > settled)
