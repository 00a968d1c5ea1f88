-- Reference SQL (DuckDB) for top_agent_streaks.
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
rk_insurance AS (
  SELECT c.*, CAST(generate_subscripts(rows, 1) - 1 AS INTEGER) AS row_pos, unnest(rows) AS cells
  FROM current c WHERE board = 'insurance' AND reason IS NULL AND list_position(headers, 'Fresh Appt') IS NOT NULL AND len(list_filter(list_transform(coalesce(rows, []), lambda r: CASE WHEN regexp_full_match(trim(r[list_position(headers, 'Fresh Appt')]), '[+-]?[0-9]+') THEN TRY_CAST(trim(r[list_position(headers, 'Fresh Appt')]) AS BIGINT) END), lambda x: x IS NULL)) = 0),
items_insurance AS (
  SELECT dealer_id, report_date, page_id, row_pos, cells[list_position(headers, 'creName')] AS agent,
         CASE WHEN regexp_full_match(trim(cells[list_position(headers, 'Fresh Appt')]), '[+-]?[0-9]+') THEN TRY_CAST(trim(cells[list_position(headers, 'Fresh Appt')]) AS BIGINT) END AS metric,
         CASE WHEN regexp_full_match(trim(cells[list_position(headers, 'Calls')]), '[+-]?[0-9]+') THEN TRY_CAST(trim(cells[list_position(headers, 'Calls')]) AS BIGINT) END AS calls
  FROM rk_insurance),
top_insurance AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY page_id ORDER BY metric DESC, row_pos ASC) AS INTEGER) AS position
  FROM items_insurance QUALIFY position <= 10),
bottom_insurance AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY page_id ORDER BY metric ASC, row_pos ASC) AS INTEGER) AS position
  FROM items_insurance QUALIFY position <= 10),
d AS (SELECT DISTINCT dealer_id, agent, report_date FROM top_insurance WHERE agent IS NOT NULL),
r AS (SELECT *, report_date - CAST(row_number() OVER (PARTITION BY dealer_id, agent ORDER BY report_date) AS INTEGER) AS grp FROM d),
runs AS (SELECT dealer_id, agent, grp, count(*) AS len, min(report_date) AS start FROM r GROUP BY dealer_id, agent, grp)
SELECT dealer_id, agent, CAST(sum(len) AS BIGINT) AS top_days, CAST(max(len) AS INTEGER) AS longest_streak,
       arg_min(start, (-len, start)) AS streak_start
FROM runs GROUP BY dealer_id, agent
