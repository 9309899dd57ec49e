-- Per area: hot product names and click counts in rank order.
WITH clicks AS (
  SELECT c.area_name, p.product_name, p.extend_info, count(*) AS click_num
  FROM user_actions a JOIN city_areas c ON a.city_id = c.city_id
  JOIN products p ON a.click_product_id = p.product_id
  GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY area_name
           ORDER BY click_num DESC, product_name ASC NULLS LAST, extend_info ASC NULLS LAST)
         AS product_rank
  FROM clicks)
SELECT CASE WHEN area_name IN ('华北地区', '东北地区') THEN 'A'
            WHEN area_name IN ('华东地区', '华中地区') THEN 'B'
            WHEN area_name IN ('华南地区', '西南地区') THEN 'C'
            ELSE 'D' END AS area_level,
       area_name,
       list(product_name ORDER BY product_rank) AS data1,
       list(CAST(click_num AS VARCHAR) ORDER BY product_rank) AS data2
FROM ranked WHERE product_rank <= 3 GROUP BY area_name
