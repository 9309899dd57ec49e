-- Clicks per product name and raw flag over all cities.
SELECT p.product_name, p.extend_info,
       CASE WHEN coalesce(regexp_matches(trim(p.extend_info, ' '), '^\+?0*1(\.0*)?$'), false)
            THEN '自营' ELSE '第三方' END AS seller_type,
       count(*) AS clicks, count(DISTINCT p.product_id) AS products
FROM user_actions a JOIN products p ON a.click_product_id = p.product_id
GROUP BY p.product_name, p.extend_info
