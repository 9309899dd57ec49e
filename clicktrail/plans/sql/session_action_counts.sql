-- Size, span and action-type counts of every session.
SELECT session_id, count(*) AS actions,
       count(*) FILTER (WHERE click_category_id = 'search') AS searches,
       count(*) FILTER (WHERE click_category_id = 'click') AS clicks,
       count(*) FILTER (WHERE click_category_id = 'order') AS orders,
       count(*) FILTER (WHERE click_category_id = 'pay') AS pays,
       min(action_time) AS first_time, max(action_time) AS last_time,
       count(DISTINCT user_id) AS users
FROM user_actions WHERE session_id IS NOT NULL AND session_id <> ''
GROUP BY session_id
