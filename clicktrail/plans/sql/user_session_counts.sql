-- Actions, sessions and time span per user.
SELECT user_id, count(*) AS actions,
       count(DISTINCT CASE WHEN session_id <> '' THEN session_id END) AS sessions,
       min(action_time) AS first_time, max(action_time) AS last_time
FROM user_actions WHERE user_id IS NOT NULL GROUP BY user_id
