-- Reference SQL (DuckDB) for repeated_call_ids.
WITH r AS (
  SELECT call_id, count(*) AS rows, count(DISTINCT updated_at) AS versions,
         min(updated_at) AS first_update, max(updated_at) AS last_update,
         count(DISTINCT disposition) + max(CASE WHEN disposition IS NULL THEN 1 ELSE 0 END) > 1 AS disposition_changed
  FROM call_history WHERE call_id IS NOT NULL GROUP BY call_id HAVING count(*) >= 2),
d AS (SELECT call_id, count(*) AS distinct_rows FROM (SELECT DISTINCT call_id, dealer_id, agent, call_date, call_time, model, initiation, disposition, disposition_id, assignment_id, updated_at FROM call_history) GROUP BY call_id)
SELECT r.call_id, r.rows, d.distinct_rows, r.versions, r.first_update, r.last_update, r.disposition_changed
FROM r JOIN d ON r.call_id = d.call_id
