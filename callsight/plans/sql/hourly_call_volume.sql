-- Reference SQL (DuckDB) for hourly_call_volume.
WITH t AS (SELECT dealer_id, call_date, disposition, CASE WHEN regexp_full_match(call_time, '[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') AND TRY_CAST(split_part(call_time, ':', 1) AS INTEGER) <= 23 AND TRY_CAST(split_part(call_time, ':', 2) AS INTEGER) <= 59 AND TRY_CAST(split_part(call_time, ':', 3) AS INTEGER) <= 59 THEN TRY_CAST(split_part(call_time, ':', 1) AS INTEGER) * 3600 + TRY_CAST(split_part(call_time, ':', 2) AS INTEGER) * 60 + TRY_CAST(split_part(call_time, ':', 3) AS INTEGER) END AS secs FROM call_history)
SELECT dealer_id, call_date, CAST(secs // 3600 AS INTEGER) AS hour, count(*) AS calls,
       count(CASE WHEN disposition = 'Contacts' THEN 1 END) AS contacts
FROM t WHERE secs IS NOT NULL GROUP BY dealer_id, call_date, secs // 3600
