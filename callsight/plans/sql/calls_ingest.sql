-- Reference SQL (DuckDB) for calls_ingest.
SELECT DISTINCT call_id, dealer_id, agent, call_date, call_time, model, initiation, disposition, disposition_id, assignment_id, updated_at FROM call_history
WHERE dealer_id IS NOT NULL AND call_date IS NOT NULL AND call_id IS NOT NULL
