-- Clicks, orders and payments per product id.
WITH listed AS (
  SELECT click_product_id AS product_id, 1 AS c, 0 AS o, 0 AS p FROM user_actions
  WHERE click_product_id IS NOT NULL
  UNION ALL
  SELECT TRY_CAST(CASE WHEN regexp_matches(trim(x, ' '), '^[+-]?[0-9]+$') THEN trim(x, ' ') END AS BIGINT),
         0, 1, 0
  FROM (SELECT unnest(string_split(order_product_ids, ',')) AS x FROM user_actions
        WHERE order_product_ids IS NOT NULL)
  UNION ALL
  SELECT TRY_CAST(CASE WHEN regexp_matches(trim(x, ' '), '^[+-]?[0-9]+$') THEN trim(x, ' ') END AS BIGINT),
         0, 0, 1
  FROM (SELECT unnest(string_split(pay_product_ids, ',')) AS x FROM user_actions
        WHERE pay_product_ids IS NOT NULL))
SELECT product_id, CAST(sum(c) AS BIGINT) AS clicks, CAST(sum(o) AS BIGINT) AS orders,
       CAST(sum(p) AS BIGINT) AS pays
FROM listed WHERE product_id IS NOT NULL GROUP BY product_id
