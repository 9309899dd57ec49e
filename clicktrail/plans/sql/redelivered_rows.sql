-- Per log date: rows, distinct input positions and the extra copies.
SELECT date, count(*) AS rows, count(DISTINCT seq) AS distinct_seq,
       count(*) - count(DISTINCT seq) AS extra
FROM user_actions GROUP BY date
