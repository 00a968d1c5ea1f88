-- Reference SQL (DuckDB) for call_time_parse.
WITH t AS (SELECT call_id, dealer_id, call_time, CASE WHEN regexp_full_match(call_time, '[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') AND TRY_CAST(split_part(call_time, ':', 1) AS INTEGER) <= 23 AND TRY_CAST(split_part(call_time, ':', 2) AS INTEGER) <= 59 AND TRY_CAST(split_part(call_time, ':', 3) AS INTEGER) <= 59 THEN TRY_CAST(split_part(call_time, ':', 1) AS INTEGER) * 3600 + TRY_CAST(split_part(call_time, ':', 2) AS INTEGER) * 60 + TRY_CAST(split_part(call_time, ':', 3) AS INTEGER) END AS secs FROM call_history)
SELECT call_id, dealer_id, call_time, secs IS NOT NULL AS parsable, CASE WHEN secs IS NOT NULL THEN printf('%02d:%02d:%02d', secs // 3600, (secs // 60) % 60, secs % 60) END AS time_24, CASE WHEN secs IS NOT NULL THEN printf('%02d:%02d %s', CASE WHEN (secs // 3600) % 12 = 0 THEN 12 ELSE (secs // 3600) % 12 END, (secs // 60) % 60, CASE WHEN secs < 43200 THEN 'AM' ELSE 'PM' END) END AS label FROM t
