-- Reference SQL (DuckDB) for agent_first_last_call.
WITH g AS (SELECT dealer_id, call_date, agent, min(CASE WHEN regexp_full_match(call_time, '[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') AND TRY_CAST(split_part(call_time, ':', 1) AS INTEGER) <= 23 AND TRY_CAST(split_part(call_time, ':', 2) AS INTEGER) <= 59 AND TRY_CAST(split_part(call_time, ':', 3) AS INTEGER) <= 59 THEN TRY_CAST(split_part(call_time, ':', 1) AS INTEGER) * 3600 + TRY_CAST(split_part(call_time, ':', 2) AS INTEGER) * 60 + TRY_CAST(split_part(call_time, ':', 3) AS INTEGER) END) AS f, max(CASE WHEN regexp_full_match(call_time, '[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') AND TRY_CAST(split_part(call_time, ':', 1) AS INTEGER) <= 23 AND TRY_CAST(split_part(call_time, ':', 2) AS INTEGER) <= 59 AND TRY_CAST(split_part(call_time, ':', 3) AS INTEGER) <= 59 THEN TRY_CAST(split_part(call_time, ':', 1) AS INTEGER) * 3600 + TRY_CAST(split_part(call_time, ':', 2) AS INTEGER) * 60 + TRY_CAST(split_part(call_time, ':', 3) AS INTEGER) END) AS l
           FROM call_history GROUP BY dealer_id, call_date, agent)
SELECT dealer_id, call_date, agent, CASE WHEN f IS NOT NULL THEN printf('%02d:%02d:%02d', f // 3600, (f // 60) % 60, f % 60) END AS first_time, CASE WHEN l IS NOT NULL THEN printf('%02d:%02d:%02d', l // 3600, (l // 60) % 60, l % 60) END AS last_time,
       CASE WHEN f IS NOT NULL THEN printf('%02d:%02d %s', CASE WHEN (f // 3600) % 12 = 0 THEN 12 ELSE (f // 3600) % 12 END, (f // 60) % 60, CASE WHEN f < 43200 THEN 'AM' ELSE 'PM' END) END AS first_label, CASE WHEN l IS NOT NULL THEN printf('%02d:%02d %s', CASE WHEN (l // 3600) % 12 = 0 THEN 12 ELSE (l // 3600) % 12 END, (l // 60) % 60, CASE WHEN l < 43200 THEN 'AM' ELSE 'PM' END) END AS last_label FROM g
