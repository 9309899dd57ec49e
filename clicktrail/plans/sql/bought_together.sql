-- Products paid for in the same session, and how much more often than by chance.
WITH listed AS (
  SELECT session_id, trim(unnest(string_split(pay_product_ids, ','))) AS id
  FROM user_actions WHERE session_id <> ''),
paid AS (
  SELECT DISTINCT session_id, CAST(id AS BIGINT) AS product
  FROM listed WHERE regexp_full_match(id, '[+-]?[0-9]+')),
sizes AS (SELECT product, count(*) AS n FROM paid GROUP BY product),
pairs AS (
  SELECT a.product AS product_a, b.product AS product_b, count(*) AS baskets
  FROM paid a JOIN paid b ON a.session_id = b.session_id AND a.product < b.product GROUP BY ALL)
SELECT product_a, product_b, baskets,
       CAST(baskets * (SELECT count(DISTINCT session_id) FROM paid) AS DOUBLE) / (a.n * b.n) AS lift
FROM pairs JOIN sizes a ON a.product = product_a JOIN sizes b ON b.product = product_b
