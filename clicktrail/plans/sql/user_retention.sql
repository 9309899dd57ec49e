-- Users of each first week who act again in later weeks.
WITH active AS (
  SELECT DISTINCT user_id, CAST(date_trunc('week', action_time) AS DATE) AS week
  FROM user_actions WHERE user_id IS NOT NULL AND action_time IS NOT NULL),
firsts AS (SELECT user_id, min(week) AS cohort_week FROM active GROUP BY user_id),
cohorts AS (SELECT cohort_week, count(*) AS cohort_users FROM firsts GROUP BY cohort_week)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INT) AS weeks_later, cohort_users,
       count(*) AS users, count(*) / max(cohort_users) AS share
FROM active JOIN firsts USING (user_id) JOIN cohorts USING (cohort_week) GROUP BY ALL
