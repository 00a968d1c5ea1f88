-- Reference SQL (DuckDB) for assignment_attempts.
WITH cur AS (SELECT call_id, dealer_id, agent, call_date, call_time, model, initiation, disposition, disposition_id, assignment_id, updated_at FROM call_history WHERE call_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY updated_at DESC, dealer_id DESC NULLS LAST,
  agent DESC NULLS LAST, call_date DESC NULLS LAST, call_time DESC NULLS LAST, model DESC NULLS LAST,
  initiation DESC NULLS LAST, disposition DESC NULLS LAST, disposition_id DESC NULLS LAST,
  assignment_id DESC NULLS LAST) = 1),
o AS (SELECT *, row_number() OVER (PARTITION BY dealer_id, assignment_id
        ORDER BY call_date, CASE WHEN regexp_full_match(call_time, '[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') AND TRY_CAST(split_part(call_time, ':', 1) AS INTEGER) <= 23 AND TRY_CAST(split_part(call_time, ':', 2) AS INTEGER) <= 59 AND TRY_CAST(split_part(call_time, ':', 3) AS INTEGER) <= 59 THEN TRY_CAST(split_part(call_time, ':', 1) AS INTEGER) * 3600 + TRY_CAST(split_part(call_time, ':', 2) AS INTEGER) * 60 + TRY_CAST(split_part(call_time, ':', 3) AS INTEGER) END ASC NULLS LAST, call_id) AS attempt
      FROM cur WHERE assignment_id IS NOT NULL)
SELECT dealer_id, assignment_id, count(*) AS attempts, min(call_date) AS first_date, max(call_date) AS last_date,
       CAST(min(CASE WHEN disposition = 'Contacts' THEN attempt END) AS INTEGER) AS first_contact
FROM o GROUP BY dealer_id, assignment_id
