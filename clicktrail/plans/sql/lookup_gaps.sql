-- Clicked cities and products that are not listed exactly once.
WITH clicks AS (SELECT city_id, click_product_id FROM user_actions WHERE click_product_id IS NOT NULL)
SELECT 'city' AS lookup, c.city_id AS id,
       (SELECT count(*) FROM city_areas a WHERE a.city_id = c.city_id) AS listings, count(*) AS clicks
FROM clicks c GROUP BY c.city_id HAVING listings <> 1
UNION ALL
SELECT 'product', c.click_product_id,
       (SELECT count(*) FROM products p WHERE p.product_id = c.click_product_id) AS listings, count(*)
FROM clicks c GROUP BY c.click_product_id HAVING listings <> 1
