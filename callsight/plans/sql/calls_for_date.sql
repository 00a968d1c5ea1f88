-- Reference SQL (DuckDB) for calls_for_date.
SELECT call_id, dealer_id, agent, call_date, call_time, model, initiation, disposition, disposition_id, assignment_id, updated_at FROM call_history WHERE call_date = (SELECT max(call_date) FROM call_history)
