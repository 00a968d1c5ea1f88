-- Reference SQL (DuckDB) for activity_report.
WITH a AS (WITH j AS (
  SELECT c.*, b.brand, CASE WHEN regexp_full_match(c.call_time, '[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') AND TRY_CAST(split_part(c.call_time, ':', 1) AS INTEGER) <= 23 AND TRY_CAST(split_part(c.call_time, ':', 2) AS INTEGER) <= 59 AND TRY_CAST(split_part(c.call_time, ':', 3) AS INTEGER) <= 59 THEN TRY_CAST(split_part(c.call_time, ':', 1) AS INTEGER) * 3600 + TRY_CAST(split_part(c.call_time, ':', 2) AS INTEGER) * 60 + TRY_CAST(split_part(c.call_time, ':', 3) AS INTEGER) END AS secs
  FROM call_history c LEFT JOIN brand_model b ON c.model = b.model
), g AS (
  SELECT dealer_id, call_date, agent, min(brand) AS brand,
         min(secs) AS f, max(secs) AS l, min(call_time) AS min_text,
         count(*) AS total_calls,
         count(CASE WHEN initiation = 'initiated' THEN 1 END) AS initiated_calls,
         count(DISTINCT CASE WHEN disposition = 'Contacts' THEN assignment_id END) AS unique_contacts,
         count(CASE WHEN disposition = 'Contacts' THEN 1 END) AS contacts,
         CAST(sum(CASE WHEN disposition_id IS NOT NULL AND disposition_id NOT IN (6, 7, 8, 9, 10, 43) THEN 1 ELSE 0 END) AS BIGINT) AS num,
         count(call_id) AS den
  FROM j GROUP BY dealer_id, call_date, agent
), s AS (
  SELECT *, CASE WHEN CASE WHEN regexp_full_match(min_text, '[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') AND TRY_CAST(split_part(min_text, ':', 1) AS INTEGER) <= 23 AND TRY_CAST(split_part(min_text, ':', 2) AS INTEGER) <= 59 AND TRY_CAST(split_part(min_text, ':', 3) AS INTEGER) <= 59 THEN TRY_CAST(split_part(min_text, ':', 1) AS INTEGER) * 3600 + TRY_CAST(split_part(min_text, ':', 2) AS INTEGER) * 60 + TRY_CAST(split_part(min_text, ':', 3) AS INTEGER) END IS NOT NULL THEN printf('%02d:%02d:%02d', CASE WHEN regexp_full_match(min_text, '[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') AND TRY_CAST(split_part(min_text, ':', 1) AS INTEGER) <= 23 AND TRY_CAST(split_part(min_text, ':', 2) AS INTEGER) <= 59 AND TRY_CAST(split_part(min_text, ':', 3) AS INTEGER) <= 59 THEN TRY_CAST(split_part(min_text, ':', 1) AS INTEGER) * 3600 + TRY_CAST(split_part(min_text, ':', 2) AS INTEGER) * 60 + TRY_CAST(split_part(min_text, ':', 3) AS INTEGER) END // 3600, (CASE WHEN regexp_full_match(min_text, '[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') AND TRY_CAST(split_part(min_text, ':', 1) AS INTEGER) <= 23 AND TRY_CAST(split_part(min_text, ':', 2) AS INTEGER) <= 59 AND TRY_CAST(split_part(min_text, ':', 3) AS INTEGER) <= 59 THEN TRY_CAST(split_part(min_text, ':', 1) AS INTEGER) * 3600 + TRY_CAST(split_part(min_text, ':', 2) AS INTEGER) * 60 + TRY_CAST(split_part(min_text, ':', 3) AS INTEGER) END // 60) % 60, CASE WHEN regexp_full_match(min_text, '[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') AND TRY_CAST(split_part(min_text, ':', 1) AS INTEGER) <= 23 AND TRY_CAST(split_part(min_text, ':', 2) AS INTEGER) <= 59 AND TRY_CAST(split_part(min_text, ':', 3) AS INTEGER) <= 59 THEN TRY_CAST(split_part(min_text, ':', 1) AS INTEGER) * 3600 + TRY_CAST(split_part(min_text, ':', 2) AS INTEGER) * 60 + TRY_CAST(split_part(min_text, ':', 3) AS INTEGER) END % 60) END AS sort_time FROM g
)
SELECT dealer_id, call_date,
       CAST(row_number() OVER (PARTITION BY dealer_id, call_date
            ORDER BY sort_time ASC NULLS FIRST, agent ASC NULLS FIRST) AS INTEGER) AS position,
       brand, agent, CASE WHEN f IS NOT NULL THEN printf('%02d:%02d %s', CASE WHEN (f // 3600) % 12 = 0 THEN 12 ELSE (f // 3600) % 12 END, (f // 60) % 60, CASE WHEN f < 43200 THEN 'AM' ELSE 'PM' END) END AS first_call, CASE WHEN l IS NOT NULL THEN printf('%02d:%02d %s', CASE WHEN (l // 3600) % 12 = 0 THEN 12 ELSE (l // 3600) % 12 END, (l // 60) % 60, CASE WHEN l < 43200 THEN 'AM' ELSE 'PM' END) END AS last_call,
       total_calls, initiated_calls, unique_contacts, contacts, CASE WHEN den > 0 THEN CAST((200 * num + den) // (2 * den) AS VARCHAR) || '%' END AS contact_pct
FROM s)
SELECT dealer_id, call_date AS report_date, position, brand, agent, first_call, last_call, total_calls, initiated_calls,
       unique_contacts, contacts, contact_pct FROM a
