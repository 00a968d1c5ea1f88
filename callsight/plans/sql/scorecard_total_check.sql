-- Reference SQL (DuckDB) for scorecard_total_check.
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
t AS (SELECT c.*, list_position(list_transform(coalesce(rows, []),
             lambda r: coalesce(lower(r[list_position(headers, 'creName')]) = 'total', false)), true) AS tp
      FROM current c WHERE reason IS NULL),
m AS (SELECT *, unnest(CASE board WHEN 'insurance' THEN ['Calls', 'Contacts', 'Fresh Appt', 'Cancel', 'Re-Appt'] WHEN 'service' THEN ['Calls', 'Connected', 'FreshBookings'] END) AS measure FROM t WHERE tp IS NOT NULL),
v AS (SELECT dealer_id, board, report_date, page_id, measure,
             list_transform(list_filter(rows, lambda r, i: i <> tp), lambda r: CASE WHEN regexp_full_match(trim(r[list_position(headers, measure)]), '[+-]?[0-9]+') THEN TRY_CAST(trim(r[list_position(headers, measure)]) AS BIGINT) END) AS vals,
             CASE WHEN regexp_full_match(trim(rows[tp][list_position(headers, measure)]), '[+-]?[0-9]+') THEN TRY_CAST(trim(rows[tp][list_position(headers, measure)]) AS BIGINT) END AS total_value
      FROM m WHERE list_position(headers, measure) IS NOT NULL),
s AS (SELECT *, CAST(coalesce(list_sum(list_filter(vals, lambda x: x IS NOT NULL)), 0) AS BIGINT) AS rows_sum FROM v)
SELECT dealer_id, board, report_date, page_id, measure, rows_sum, total_value, total_value - rows_sum AS diff,
       CAST(len(list_filter(vals, lambda x: x IS NULL)) AS BIGINT) AS bad_cells
FROM s
