-- Reference SQL (DuckDB) for report_manifest.
WITH 
raw AS (
  SELECT page_id, dealer_id, board, report_date, captured_at,
         regexp_replace(html, '(?is)<!--.*?(?:-->|$)|<script\b[^>]*>.*?(?:</script\s*>|$)|<style\b[^>]*>.*?(?:</style\s*>|$)', '', 'g') AS clean
  FROM dashboard_pages),
found AS (
  SELECT page_id, dealer_id, board, report_date, captured_at,
         coalesce(CASE board WHEN 'insurance' THEN regexp_matches(clean, '(?is)<table\b[^>]*?\sid\s*=\s*(?:"insScoreLive"|''insScoreLive'')[^>]*>') WHEN 'service' THEN regexp_matches(clean, '(?is)<table\b[^>]*?\sid\s*=\s*(?:"svcScoreLive"|''svcScoreLive'')[^>]*>') END, false) AS has_table,
         CASE board WHEN 'insurance' THEN regexp_extract(clean, '(?is)<table\b[^>]*?\sid\s*=\s*(?:"insScoreLive"|''insScoreLive'')[^>]*>(.*?)(?:</table\s*>|$)', 1) WHEN 'service' THEN regexp_extract(clean, '(?is)<table\b[^>]*?\sid\s*=\s*(?:"svcScoreLive"|''svcScoreLive'')[^>]*>(.*?)(?:</table\s*>|$)', 1) END AS inner_html,
         CASE board WHEN 'insurance' THEN CASE WHEN regexp_matches(clean, '(?is)<([a-z][a-z0-9]*)\b[^>]*?\sid\s*=\s*(?:"insLiveAvail"|''insLiveAvail'')[^>]*>') AND strpos(lower(regexp_extract(clean, '(?is)<([a-z][a-z0-9]*)\b[^>]*?\sid\s*=\s*(?:"insLiveAvail"|''insLiveAvail'')[^>]*>(.*)$', 2)), '</' || lower(regexp_extract(clean, '(?is)<([a-z][a-z0-9]*)\b[^>]*?\sid\s*=\s*(?:"insLiveAvail"|''insLiveAvail'')[^>]*>', 1))) > 0 THEN trim(regexp_replace(replace(replace(replace(replace(regexp_replace(substr(regexp_extract(clean, '(?is)<([a-z][a-z0-9]*)\b[^>]*?\sid\s*=\s*(?:"insLiveAvail"|''insLiveAvail'')[^>]*>(.*)$', 2), 1, strpos(lower(regexp_extract(clean, '(?is)<([a-z][a-z0-9]*)\b[^>]*?\sid\s*=\s*(?:"insLiveAvail"|''insLiveAvail'')[^>]*>(.*)$', 2)), '</' || lower(regexp_extract(clean, '(?is)<([a-z][a-z0-9]*)\b[^>]*?\sid\s*=\s*(?:"insLiveAvail"|''insLiveAvail'')[^>]*>', 1))) - 1), '<[^>]*>', '', 'g'), '&lt;', '<'), '&gt;', '>'), '&nbsp;', ' '), '&amp;', '&'), '[\s\p{Z}]+', ' ', 'g')) END WHEN 'service' THEN CASE WHEN regexp_matches(clean, '(?is)<([a-z][a-z0-9]*)\b[^>]*?\sid\s*=\s*(?:"svcLiveAvail"|''svcLiveAvail'')[^>]*>') AND strpos(lower(regexp_extract(clean, '(?is)<([a-z][a-z0-9]*)\b[^>]*?\sid\s*=\s*(?:"svcLiveAvail"|''svcLiveAvail'')[^>]*>(.*)$', 2)), '</' || lower(regexp_extract(clean, '(?is)<([a-z][a-z0-9]*)\b[^>]*?\sid\s*=\s*(?:"svcLiveAvail"|''svcLiveAvail'')[^>]*>', 1))) > 0 THEN trim(regexp_replace(replace(replace(replace(replace(regexp_replace(substr(regexp_extract(clean, '(?is)<([a-z][a-z0-9]*)\b[^>]*?\sid\s*=\s*(?:"svcLiveAvail"|''svcLiveAvail'')[^>]*>(.*)$', 2), 1, strpos(lower(regexp_extract(clean, '(?is)<([a-z][a-z0-9]*)\b[^>]*?\sid\s*=\s*(?:"svcLiveAvail"|''svcLiveAvail'')[^>]*>(.*)$', 2)), '</' || lower(regexp_extract(clean, '(?is)<([a-z][a-z0-9]*)\b[^>]*?\sid\s*=\s*(?:"svcLiveAvail"|''svcLiveAvail'')[^>]*>', 1))) - 1), '<[^>]*>', '', 'g'), '&lt;', '<'), '&gt;', '>'), '&nbsp;', ' '), '&amp;', '&'), '[\s\p{Z}]+', ' ', 'g')) END END AS data_avail
  FROM raw),
parsed AS (
  SELECT page_id, dealer_id, board, report_date, captured_at, has_table, data_avail,
         has_table AND regexp_matches(inner_html, '(?i)<table\b') AS nested,
         CASE WHEN has_table THEN list_transform(
             regexp_extract_all(regexp_extract(regexp_extract(inner_html, '(?is)<thead\b[^>]*>(.*?)(?:</thead\s*>|$)', 1), '(?is)<tr\b[^>]*>(.*?)(?:</tr\s*>|$)', 1),
                                '(?is)<th\b[^>]*>(.*?)</th\s*>', 1),
             lambda th: CASE WHEN regexp_matches(th, '(?i)<div\b') THEN trim(regexp_replace(replace(replace(replace(replace(regexp_replace(regexp_extract(th, '(?is)<div\b[^>]*>(.*?)(?:</div\s*>|$)', 1), '<[^>]*>', '', 'g'), '&lt;', '<'), '&gt;', '>'), '&nbsp;', ' '), '&amp;', '&'), '[\s\p{Z}]+', ' ', 'g')) END) END AS headers,
         CASE WHEN has_table THEN list_transform(
             regexp_extract_all(regexp_extract(inner_html, '(?is)<tbody\b[^>]*>(.*?)(?:</tbody\s*>|$)', 1), '(?is)<tr\b[^>]*>(.*?)</tr\s*>', 1),
             lambda tr: list_transform(regexp_extract_all(tr, '(?is)<td\b[^>]*>(.*?)</td\s*>', 1), lambda td: trim(regexp_replace(replace(replace(replace(replace(regexp_replace(td, '<[^>]*>', '', 'g'), '&lt;', '<'), '&gt;', '>'), '&nbsp;', ' '), '&amp;', '&'), '[\s\p{Z}]+', ' ', 'g')))) END AS rows
  FROM found),
pages AS (
  SELECT *, CASE WHEN NOT has_table THEN 'no_table' WHEN nested THEN 'nested_table'
                 WHEN len(rows) > 0 AND list_max(list_transform(rows, lambda r: len(r))) <> len(headers) THEN 'width_mismatch' END AS reason
  FROM parsed),
current AS (
  SELECT * FROM pages QUALIFY row_number() OVER (PARTITION BY dealer_id, board, report_date ORDER BY captured_at DESC, page_id DESC) = 1),
body AS (
  SELECT page_id, dealer_id, board, report_date, headers, CAST(generate_subscripts(rows, 1) - 1 AS INTEGER) AS row_pos, unnest(rows) AS cells
  FROM pages WHERE reason IS NULL),
rk_insurance_keys AS (SELECT dealer_id, report_date, page_id FROM current WHERE board = 'insurance' AND reason IS NULL AND list_position(headers, 'Fresh Appt') IS NOT NULL AND len(list_filter(list_transform(coalesce(rows, []), lambda r: CASE WHEN regexp_full_match(trim(r[list_position(headers, 'Fresh Appt')]), '[+-]?[0-9]+') THEN TRY_CAST(trim(r[list_position(headers, 'Fresh Appt')]) AS BIGINT) END), lambda x: x IS NULL)) = 0),
rk_service_keys AS (SELECT dealer_id, report_date, page_id FROM current WHERE board = 'service' AND reason IS NULL AND list_position(headers, 'FreshBookings') IS NOT NULL AND len(list_filter(list_transform(coalesce(rows, []), lambda r: CASE WHEN regexp_full_match(trim(r[list_position(headers, 'FreshBookings')]), '[+-]?[0-9]+') THEN TRY_CAST(trim(r[list_position(headers, 'FreshBookings')]) AS BIGINT) END), lambda x: x IS NULL)) = 0 AND list_position(headers, 'Calls') IS NOT NULL AND len(list_filter(list_transform(coalesce(rows, []), lambda r: CASE WHEN regexp_full_match(trim(r[list_position(headers, 'Calls')]), '[+-]?[0-9]+') THEN TRY_CAST(trim(r[list_position(headers, 'Calls')]) AS BIGINT) END), lambda x: x IS NULL)) = 0),
acc AS (
  SELECT DISTINCT 'activity' AS report, dealer_id, call_date AS report_date FROM call_history
  UNION ALL
  SELECT 'insurance', dealer_id, report_date FROM rk_insurance_keys
  UNION ALL
  SELECT 'service', dealer_id, report_date FROM rk_service_keys),
cur AS (
  SELECT * FROM report_config QUALIFY row_number() OVER (PARTITION BY dealer_id, report ORDER BY updated_at DESC, config_id DESC) = 1),
ent AS (
  SELECT dealer_id, report, 0 AS lo, generate_subscripts(mail_to, 1) AS pos, unnest(mail_to) AS a FROM cur
  UNION ALL
  SELECT dealer_id, report, 1, generate_subscripts(mail_cc, 1), unnest(mail_cc) FROM cur WHERE mail_cc IS NOT NULL),
frm AS (SELECT *, lower(regexp_replace(coalesce(a, ''), '^\s+|\s+$', '', 'g')) AS form FROM ent),
val AS (SELECT *, regexp_full_match(form, '[^@\s]+@[^@\s]+') AS ok FROM frm),
fst AS (SELECT *, row_number() OVER (PARTITION BY dealer_id, report, lo, form ORDER BY pos) AS nth_in_list,
               min(CASE WHEN ok THEN lo END) OVER (PARTITION BY dealer_id, report, form) AS first_list FROM val),
lists AS (
  SELECT dealer_id, report,
         list(form ORDER BY pos) FILTER (WHERE ok AND lo = 0 AND nth_in_list = 1) AS to_list,
         list(form ORDER BY pos) FILTER (WHERE ok AND lo = 1 AND nth_in_list = 1 AND first_list = 1) AS cc_list,
         count(*) FILTER (WHERE NOT ok) AS dropped
  FROM fst GROUP BY dealer_id, report),
cfg AS (
  SELECT c.dealer_id, c.report, c.config_id, c.client_name, c.title,
         coalesce(l.to_list, []) AS mail_to, coalesce(l.cc_list, []) AS mail_cc,
         coalesce(l.dropped, 0) AS dropped, c.active
  FROM cur c LEFT JOIN lists l ON c.dealer_id = l.dealer_id AND c.report = l.report)
SELECT a.report, a.dealer_id, a.report_date,
       c.title || ' - ' || c.client_name || ' - ' ||
         CASE WHEN a.report = 'activity' THEN strftime(a.report_date, '%Y-%m-%d') ELSE strftime(a.report_date, '%d-%m-%Y') END AS subject,
       c.mail_to, c.mail_cc, c.mail_to || c.mail_cc AS recipients
FROM acc a JOIN cfg c ON a.dealer_id = c.dealer_id AND a.report = c.report
WHERE c.active
