-- The twenty most searched keywords after folding case, spacing and Unicode form.
WITH folded AS (
  SELECT session_id,
         nullif(trim(regexp_replace(lower(nfc_normalize(search_keyword)), '\s+', ' ', 'g')), '') AS keyword
  FROM user_actions WHERE search_keyword IS NOT NULL),
counted AS (
  SELECT keyword, count(*) AS searches, count(DISTINCT session_id) AS sessions
  FROM folded WHERE keyword IS NOT NULL GROUP BY keyword)
SELECT CAST(row_number() OVER (ORDER BY searches DESC, keyword) AS INT) AS rank, keyword, searches, sessions
FROM counted ORDER BY searches DESC, keyword LIMIT 20
