-- Clicks per area and seller type with the share of the area's clicks.
WITH labelled AS (
  SELECT c.area_name,
         CASE WHEN coalesce(regexp_matches(trim(p.extend_info, ' '), '^\+?0*1(\.0*)?$'), false)
              THEN '自营' ELSE '第三方' END AS seller_type
  FROM user_actions a JOIN city_areas c ON a.city_id = c.city_id
  JOIN products p ON a.click_product_id = p.product_id),
counted AS (SELECT area_name, seller_type, count(*) AS clicks FROM labelled GROUP BY ALL)
SELECT area_name, seller_type, clicks,
       CAST(clicks AS DOUBLE) / sum(clicks) OVER (PARTITION BY area_name) AS share
FROM counted
