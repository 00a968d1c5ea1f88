-- Reference SQL (DuckDB) for lead_retry_outcomes.
WITH cur AS (SELECT call_id, dealer_id, agent, call_date, call_time, model, initiation, disposition, disposition_id, assignment_id, updated_at FROM call_history WHERE call_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY updated_at DESC, dealer_id DESC NULLS LAST,
  agent DESC NULLS LAST, call_date DESC NULLS LAST, call_time DESC NULLS LAST, model DESC NULLS LAST,
  initiation DESC NULLS LAST, disposition DESC NULLS LAST, disposition_id DESC NULLS LAST,
  assignment_id DESC NULLS LAST) = 1),
p AS (SELECT dealer_id, call_date, disposition, lag(disposition_id) OVER w AS disposition_id, lag(call_date) OVER w AS before
      FROM cur WHERE assignment_id IS NOT NULL
      WINDOW w AS (PARTITION BY dealer_id, assignment_id
        ORDER BY call_date, CASE WHEN regexp_full_match(call_time, '[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') AND TRY_CAST(split_part(call_time, ':', 1) AS INTEGER) <= 23 AND TRY_CAST(split_part(call_time, ':', 2) AS INTEGER) <= 59 AND TRY_CAST(split_part(call_time, ':', 3) AS INTEGER) <= 59 THEN TRY_CAST(split_part(call_time, ':', 1) AS INTEGER) * 3600 + TRY_CAST(split_part(call_time, ':', 2) AS INTEGER) * 60 + TRY_CAST(split_part(call_time, ':', 3) AS INTEGER) END NULLS LAST, call_id))
SELECT dealer_id, p.disposition_id, CAST(call_date - before AS INTEGER) AS days_waited, label, count(*) AS retries,
       count(*) FILTER (disposition = 'Contacts') AS reached, count(*) FILTER (disposition = 'Contacts') / count(*) AS share
FROM p LEFT JOIN disposition_codes c ON p.disposition_id = c.disposition_id WHERE before IS NOT NULL GROUP BY ALL
