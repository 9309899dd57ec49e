-- The ten best area/product groups of every area.
WITH clicks AS (
  SELECT c.area_name, p.product_name, p.extend_info, count(*) AS click_num
  FROM user_actions a JOIN city_areas c ON a.city_id = c.city_id
  JOIN products p ON a.click_product_id = p.product_id
  GROUP BY ALL),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY area_name
           ORDER BY click_num DESC, product_name ASC NULLS LAST, extend_info ASC NULLS LAST) AS INT)
         AS product_rank
  FROM clicks)
SELECT * FROM ranked WHERE product_rank <= 10
