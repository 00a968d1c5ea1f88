-- Reference SQL (DuckDB) for report_restatement.
SELECT dealer_id, call_date, count(*) AS late_rows, max(updated_at) AS last_update
FROM call_history
WHERE updated_at > CAST(call_date AS TIMESTAMP) + INTERVAL 20 HOUR
GROUP BY dealer_id, call_date
