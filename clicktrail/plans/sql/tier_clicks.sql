-- Clicks and distinct areas per tier.
WITH labelled AS (
  SELECT c.area_name,
         CASE WHEN c.area_name IN ('华北地区', '东北地区') THEN 'A'
              WHEN c.area_name IN ('华东地区', '华中地区') THEN 'B'
              WHEN c.area_name IN ('华南地区', '西南地区') THEN 'C'
              ELSE 'D' END AS area_level
  FROM user_actions a JOIN city_areas c ON a.city_id = c.city_id
  JOIN products p ON a.click_product_id = p.product_id)
SELECT area_level, count(*) AS clicks,
       count(DISTINCT area_name) + max(CASE WHEN area_name IS NULL THEN 1 ELSE 0 END) AS areas
FROM labelled GROUP BY area_level
