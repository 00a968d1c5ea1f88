-- Reference SQL (DuckDB) for delivery_gaps.
WITH cur AS (SELECT * FROM report_config QUALIFY row_number() OVER (PARTITION BY dealer_id, report ORDER BY updated_at DESC, config_id DESC) = 1),
src AS (SELECT DISTINCT dealer_id, 'activity' AS report, call_date AS day FROM call_history
        UNION SELECT dealer_id, board, report_date FROM dashboard_pages WHERE board IN ('insurance', 'service')),
cal AS (SELECT report, max(day) AS last, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM src GROUP BY report),
miss AS (SELECT c.dealer_id, c.report, cal.day, cal.last FROM cur c JOIN cal USING (report)
         WHERE c.active AND NOT EXISTS (FROM src s WHERE s.dealer_id = c.dealer_id AND s.report = c.report AND s.day = cal.day)),
run AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY dealer_id, report ORDER BY day) AS INTEGER) AS grp FROM miss)
SELECT dealer_id, report, min(day) AS gap_start, max(day) AS gap_end, count(*) AS days, max(day) = any_value(last) AS still_open
FROM run GROUP BY dealer_id, report, grp
