-- Reference SQL (DuckDB) for activity_scorecard_reconciliation.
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
hist AS (
  SELECT b.dealer_id, b.board, b.report_date, b.page_id, b.row_pos, b.cells[list_position(b.headers, 'creName')] AS agent,
         CASE WHEN regexp_full_match(trim(b.cells[list_position(b.headers, 'Calls')]), '[+-]?[0-9]+') THEN TRY_CAST(trim(b.cells[list_position(b.headers, 'Calls')]) AS BIGINT) END AS calls,
         CASE WHEN regexp_full_match(trim(b.cells[list_position(b.headers, 'Contacts')]), '[+-]?[0-9]+') THEN TRY_CAST(trim(b.cells[list_position(b.headers, 'Contacts')]) AS BIGINT) END AS contacts,
         CASE WHEN regexp_full_match(trim(b.cells[list_position(b.headers, CASE b.board WHEN 'insurance' THEN 'Fresh Appt' ELSE 'FreshBookings' END)]), '[+-]?[0-9]+') THEN TRY_CAST(trim(b.cells[list_position(b.headers, CASE b.board WHEN 'insurance' THEN 'Fresh Appt' ELSE 'FreshBookings' END)]) AS BIGINT) END AS fresh,
         CASE WHEN regexp_full_match(trim(b.cells[list_position(b.headers, 'Cancel')]), '[+-]?[0-9]+') THEN TRY_CAST(trim(b.cells[list_position(b.headers, 'Cancel')]) AS BIGINT) END AS cancelled,
         CASE WHEN regexp_full_match(trim(b.cells[list_position(b.headers, 'Re-Appt')]), '[+-]?[0-9]+') THEN TRY_CAST(trim(b.cells[list_position(b.headers, 'Re-Appt')]) AS BIGINT) END AS rescheduled
  FROM body b JOIN current c ON b.page_id = c.page_id),
h AS (SELECT dealer_id, call_date AS report_date, lower(trim(regexp_replace(nfc_normalize(agent), '\s+', ' ', 'g'))) AS name_key, count(*) AS history_calls
      FROM call_history WHERE agent IS NOT NULL GROUP BY ALL),
s AS (SELECT dealer_id, report_date, lower(trim(regexp_replace(nfc_normalize(agent), '\s+', ' ', 'g'))) AS name_key, CAST(sum(calls) AS BIGINT) AS scorecard_calls
      FROM hist WHERE board = 'insurance' AND agent IS NOT NULL GROUP BY ALL)
SELECT coalesce(h.dealer_id, s.dealer_id) AS dealer_id, coalesce(h.report_date, s.report_date) AS report_date,
       coalesce(h.name_key, s.name_key) AS name_key, h.history_calls, s.scorecard_calls,
       h.history_calls - s.scorecard_calls AS diff
FROM h FULL OUTER JOIN s ON h.dealer_id = s.dealer_id AND h.report_date = s.report_date AND h.name_key = s.name_key
