-- Reference SQL (DuckDB) for agent_activity_order.
WITH g AS (SELECT dealer_id, call_date, agent, min(call_time) AS min_text
           FROM call_history GROUP BY dealer_id, call_date, agent),
s AS (SELECT *, CASE WHEN CASE WHEN regexp_full_match(min_text, '[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') AND TRY_CAST(split_part(min_text, ':', 1) AS INTEGER) <= 23 AND TRY_CAST(split_part(min_text, ':', 2) AS INTEGER) <= 59 AND TRY_CAST(split_part(min_text, ':', 3) AS INTEGER) <= 59 THEN TRY_CAST(split_part(min_text, ':', 1) AS INTEGER) * 3600 + TRY_CAST(split_part(min_text, ':', 2) AS INTEGER) * 60 + TRY_CAST(split_part(min_text, ':', 3) AS INTEGER) END IS NOT NULL THEN printf('%02d:%02d:%02d', CASE WHEN regexp_full_match(min_text, '[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') AND TRY_CAST(split_part(min_text, ':', 1) AS INTEGER) <= 23 AND TRY_CAST(split_part(min_text, ':', 2) AS INTEGER) <= 59 AND TRY_CAST(split_part(min_text, ':', 3) AS INTEGER) <= 59 THEN TRY_CAST(split_part(min_text, ':', 1) AS INTEGER) * 3600 + TRY_CAST(split_part(min_text, ':', 2) AS INTEGER) * 60 + TRY_CAST(split_part(min_text, ':', 3) AS INTEGER) END // 3600, (CASE WHEN regexp_full_match(min_text, '[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') AND TRY_CAST(split_part(min_text, ':', 1) AS INTEGER) <= 23 AND TRY_CAST(split_part(min_text, ':', 2) AS INTEGER) <= 59 AND TRY_CAST(split_part(min_text, ':', 3) AS INTEGER) <= 59 THEN TRY_CAST(split_part(min_text, ':', 1) AS INTEGER) * 3600 + TRY_CAST(split_part(min_text, ':', 2) AS INTEGER) * 60 + TRY_CAST(split_part(min_text, ':', 3) AS INTEGER) END // 60) % 60, CASE WHEN regexp_full_match(min_text, '[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') AND TRY_CAST(split_part(min_text, ':', 1) AS INTEGER) <= 23 AND TRY_CAST(split_part(min_text, ':', 2) AS INTEGER) <= 59 AND TRY_CAST(split_part(min_text, ':', 3) AS INTEGER) <= 59 THEN TRY_CAST(split_part(min_text, ':', 1) AS INTEGER) * 3600 + TRY_CAST(split_part(min_text, ':', 2) AS INTEGER) * 60 + TRY_CAST(split_part(min_text, ':', 3) AS INTEGER) END % 60) END AS sort_time FROM g)
SELECT dealer_id, call_date, agent, min_text, sort_time,
       CAST(row_number() OVER (PARTITION BY dealer_id, call_date
            ORDER BY sort_time ASC NULLS FIRST, agent ASC NULLS FIRST) AS INTEGER) AS position
FROM s
