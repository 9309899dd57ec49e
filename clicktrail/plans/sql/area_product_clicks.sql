-- Pair counts per area, product name and raw flag.
SELECT c.area_name, p.product_name, p.extend_info, count(*) AS click_num
FROM user_actions a JOIN city_areas c ON a.city_id = c.city_id
JOIN products p ON a.click_product_id = p.product_id
GROUP BY c.area_name, p.product_name, p.extend_info
