-- Usable actions, each once, with the day they happened.
SELECT DISTINCT seq, CAST(action_time AS DATE) AS event_day, date, user_id, session_id, page_id, action_time,
       search_keyword, trim(lower(click_category_id), ' ') AS click_category_id, click_product_id,
       order_category_ids, order_product_ids, pay_category_ids, pay_product_ids, city_id
FROM user_actions
WHERE session_id <> '' AND page_id <> '' AND action_time IS NOT NULL
