-- Top three products per area for each log date.
WITH clicks AS (
  SELECT a.date, c.area_name, p.product_name, p.extend_info, count(*) AS click_num
  FROM user_actions a JOIN city_areas c ON a.city_id = c.city_id
  JOIN products p ON a.click_product_id = p.product_id
  GROUP BY ALL),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY date, area_name
           ORDER BY click_num DESC, product_name ASC NULLS LAST, extend_info ASC NULLS LAST) AS INT)
         AS product_rank
  FROM clicks)
SELECT date,
       CASE WHEN area_name IN ('华北地区', '东北地区') THEN 'A'
            WHEN area_name IN ('华东地区', '华中地区') THEN 'B'
            WHEN area_name IN ('华南地区', '西南地区') THEN 'C'
            ELSE 'D' END AS area_level,
       area_name, product_name, click_num,
       CASE WHEN coalesce(regexp_matches(trim(extend_info, ' '), '^\+?0*1(\.0*)?$'), false)
            THEN '自营' ELSE '第三方' END AS seller_type,
       product_rank
FROM ranked WHERE product_rank <= 3
