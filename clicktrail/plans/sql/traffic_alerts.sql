-- Hours with far more or fewer actions of a type than usual at that time of day.
WITH acts AS (
  SELECT DISTINCT seq, trim(lower(click_category_id), ' ') AS action_type, date_trunc('hour', action_time) AS hour
  FROM user_actions WHERE action_time IS NOT NULL),
grid AS (
  SELECT t.action_type, h.hour, count(a.seq) AS actions
  FROM (SELECT DISTINCT action_type FROM acts) t
  CROSS JOIN (SELECT unnest(generate_series((SELECT min(hour) FROM acts), (SELECT max(hour) FROM acts),
                                            INTERVAL 1 HOUR)) AS hour) h
  LEFT JOIN acts a ON a.action_type IS NOT DISTINCT FROM t.action_type AND a.hour = h.hour
  GROUP BY ALL),
usual AS (
  SELECT action_type, hour(hour) AS h, median(actions) AS usual FROM grid GROUP BY ALL),
spread AS (
  SELECT g.action_type, u.h, u.usual, greatest(median(abs(g.actions - u.usual)), 1) AS spread
  FROM grid g JOIN usual u ON g.action_type IS NOT DISTINCT FROM u.action_type AND hour(g.hour) = u.h
  GROUP BY ALL)
SELECT g.action_type, g.hour, g.actions, s.usual, s.spread
FROM grid g JOIN spread s ON g.action_type IS NOT DISTINCT FROM s.action_type AND hour(g.hour) = s.h
WHERE abs(g.actions - s.usual) > 5 * s.spread
