-- Reference SQL (DuckDB) for stream_late_calls.
SELECT dealer_id, call_date,
       count(CASE WHEN NOT (updated_at > CAST(call_date + 1 AS TIMESTAMP) + INTERVAL 24 HOUR) THEN 1 END) AS on_time,
       count(CASE WHEN updated_at > CAST(call_date + 1 AS TIMESTAMP) + INTERVAL 24 HOUR THEN 1 END) AS late
FROM call_history GROUP BY dealer_id, call_date
