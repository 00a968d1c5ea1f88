-- Reference SQL (DuckDB) for calls_upsert.
SELECT call_id, dealer_id, agent, call_date, call_time, model, initiation, disposition, disposition_id, assignment_id, updated_at FROM call_history WHERE call_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY updated_at DESC, dealer_id DESC NULLS LAST,
  agent DESC NULLS LAST, call_date DESC NULLS LAST, call_time DESC NULLS LAST, model DESC NULLS LAST,
  initiation DESC NULLS LAST, disposition DESC NULLS LAST, disposition_id DESC NULLS LAST,
  assignment_id DESC NULLS LAST) = 1
