-- Every action row as one tab-separated log line.
SELECT concat_ws(chr(9),
         coalesce(strftime(date, '%Y-%m-%d'), 'null'),
         coalesce(CAST(user_id AS VARCHAR), 'null'),
         coalesce(session_id, 'null'),
         coalesce(page_id, 'null'),
         coalesce(strftime(action_time, '%Y-%m-%d %H:%M:%S'), 'null'),
         coalesce(search_keyword, 'null'),
         coalesce(click_category_id, 'null'),
         coalesce(CAST(click_product_id AS VARCHAR), 'null'),
         coalesce(order_category_ids, 'null'),
         coalesce(order_product_ids, 'null'),
         coalesce(pay_category_ids, 'null'),
         coalesce(pay_product_ids, 'null'),
         coalesce(CAST(city_id AS VARCHAR), 'null')) AS line
FROM user_actions
