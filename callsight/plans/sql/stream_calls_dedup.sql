-- Reference SQL (DuckDB) for stream_calls_dedup.
SELECT DISTINCT call_id, dealer_id, agent, call_date, call_time, model, initiation, disposition, disposition_id, assignment_id, updated_at FROM call_history
