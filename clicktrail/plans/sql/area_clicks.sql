-- Product clicks per area with its tier.
SELECT c.area_name,
       CASE WHEN c.area_name IN ('华北地区', '东北地区') THEN 'A'
            WHEN c.area_name IN ('华东地区', '华中地区') THEN 'B'
            WHEN c.area_name IN ('华南地区', '西南地区') THEN 'C'
            ELSE 'D' END AS area_level,
       count(*) AS clicks
FROM user_actions a JOIN city_areas c ON a.city_id = c.city_id
JOIN products p ON a.click_product_id = p.product_id
GROUP BY c.area_name
