-- Rows per log date and raw action type.
SELECT date, click_category_id, count(*) AS rows FROM user_actions GROUP BY ALL
