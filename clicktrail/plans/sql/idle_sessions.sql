-- Sessions rebuilt from pauses of more than 30 minutes.
WITH acts AS (
  SELECT DISTINCT user_id, action_time, seq, nullif(session_id, '') AS session_id
  FROM user_actions WHERE user_id IS NOT NULL AND action_time IS NOT NULL),
paused AS (
  SELECT *, coalesce(action_time > INTERVAL 30 MINUTE + lag(action_time) OVER (
           PARTITION BY user_id ORDER BY action_time, seq, session_id), true) AS fresh
  FROM acts),
numbered AS (
  SELECT *, sum(CAST(fresh AS INT)) OVER (
           PARTITION BY user_id ORDER BY action_time, seq, session_id ROWS UNBOUNDED PRECEDING) AS number
  FROM paused)
SELECT user_id, min(action_time) AS first_time, max(action_time) AS last_time,
       count(DISTINCT seq) AS actions, count(DISTINCT session_id) AS recorded_ids
FROM numbered GROUP BY user_id, number
