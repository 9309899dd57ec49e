-- Per log date: rows, late rows, rows without time and the largest lag in days.
SELECT date, count(*) AS rows,
       count(*) FILTER (WHERE CAST(action_time AS DATE) < date) AS late,
       count(*) FILTER (WHERE action_time IS NULL) AS no_time,
       CAST(coalesce(max(date_diff('day', CAST(action_time AS DATE), date))
                     FILTER (WHERE CAST(action_time AS DATE) < date), 0) AS INT) AS max_lag_days
FROM user_actions GROUP BY date
