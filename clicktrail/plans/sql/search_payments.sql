-- Searches per folded keyword, and payments credited to the last search before them.
WITH acts AS (
  SELECT DISTINCT ON (seq) session_id, action_time, seq, click_category_id,
         nullif(trim(regexp_replace(lower(nfc_normalize(search_keyword)), '\s+', ' ', 'g')), '') AS keyword
  FROM user_actions WHERE session_id <> '' AND action_time IS NOT NULL),
credited AS (
  SELECT keyword, click_category_id, last_value(keyword IGNORE NULLS) OVER (
           PARTITION BY session_id ORDER BY action_time, seq
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS searched
  FROM acts),
events AS (
  SELECT keyword, 1 AS searches, 0 AS payments FROM credited WHERE keyword IS NOT NULL
  UNION ALL SELECT searched, 0, 1 FROM credited WHERE click_category_id = 'pay')
SELECT keyword, CAST(sum(searches) AS BIGINT) AS searches, CAST(sum(payments) AS BIGINT) AS payments
FROM events GROUP BY keyword
