-- Rejected log lines with the first reason.
WITH parts AS (
  SELECT line_id, file_name, line, body, string_split(body, chr(9)) AS parts
  FROM (SELECT *, regexp_replace(line, '\r$', '') AS body FROM log_lines) l),
texts AS (
  SELECT line_id, file_name, line, body, len(parts) AS n_fields,
    CASE WHEN len(parts) >= 1 AND parts[1] NOT IN ('', 'null') THEN parts[1] END AS t_date,
    CASE WHEN len(parts) >= 2 AND parts[2] NOT IN ('', 'null') THEN parts[2] END AS t_user_id,
    CASE WHEN len(parts) >= 3 AND parts[3] NOT IN ('', 'null') THEN parts[3] END AS t_session_id,
    CASE WHEN len(parts) >= 4 AND parts[4] NOT IN ('', 'null') THEN parts[4] END AS t_page_id,
    CASE WHEN len(parts) >= 5 AND parts[5] NOT IN ('', 'null') THEN parts[5] END AS t_action_time,
    CASE WHEN len(parts) >= 6 AND parts[6] NOT IN ('', 'null') THEN parts[6] END AS t_search_keyword,
    CASE WHEN len(parts) >= 7 AND parts[7] NOT IN ('', 'null') THEN parts[7] END AS t_click_category_id,
    CASE WHEN len(parts) >= 8 AND parts[8] NOT IN ('', 'null') THEN parts[8] END AS t_click_product_id,
    CASE WHEN len(parts) >= 9 AND parts[9] NOT IN ('', 'null') THEN parts[9] END AS t_order_category_ids,
    CASE WHEN len(parts) >= 10 AND parts[10] NOT IN ('', 'null') THEN parts[10] END AS t_order_product_ids,
    CASE WHEN len(parts) >= 11 AND parts[11] NOT IN ('', 'null') THEN parts[11] END AS t_pay_category_ids,
    CASE WHEN len(parts) >= 12 AND parts[12] NOT IN ('', 'null') THEN parts[12] END AS t_pay_product_ids,
    CASE WHEN len(parts) >= 13 AND parts[13] NOT IN ('', 'null') THEN parts[13] END AS t_city_id
  FROM parts),
parsed AS (
  SELECT line_id, file_name, line,
    TRY_CAST(CASE WHEN regexp_matches(t_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN t_date END AS DATE) AS date,
    TRY_CAST(CASE WHEN regexp_matches(t_user_id, '^[+-]?[0-9]+$') THEN t_user_id END AS BIGINT) AS user_id,
    t_session_id AS session_id,
    t_page_id AS page_id,
    TRY_CAST(CASE WHEN regexp_matches(t_action_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$') THEN t_action_time END AS TIMESTAMP) AS action_time,
    t_search_keyword AS search_keyword,
    t_click_category_id AS click_category_id,
    TRY_CAST(CASE WHEN regexp_matches(t_click_product_id, '^[+-]?[0-9]+$') THEN t_click_product_id END AS BIGINT) AS click_product_id,
    t_order_category_ids AS order_category_ids,
    t_order_product_ids AS order_product_ids,
    t_pay_category_ids AS pay_category_ids,
    t_pay_product_ids AS pay_product_ids,
    TRY_CAST(CASE WHEN regexp_matches(t_city_id, '^[+-]?[0-9]+$') THEN t_city_id END AS BIGINT) AS city_id,
    CASE WHEN body = '' THEN 'blank'
         WHEN n_fields < 5 THEN 'too_few_fields'
         WHEN t_session_id IS NULL THEN 'no_session'
         WHEN t_page_id IS NULL THEN 'no_page'
         WHEN TRY_CAST(CASE WHEN regexp_matches(t_action_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$') THEN t_action_time END AS TIMESTAMP) IS NULL THEN 'bad_time'
    END AS reason
  FROM texts)
SELECT line_id, file_name, line, reason FROM parsed WHERE reason IS NOT NULL
