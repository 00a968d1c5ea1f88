-- Reference SQL (DuckDB) for next_day_call_lists, run for the last call day.
WITH cur AS (SELECT call_id, dealer_id, agent, call_date, call_time, model, initiation, disposition, disposition_id, assignment_id, updated_at FROM call_history WHERE call_id IS NOT NULL
  AND updated_at < (SELECT max(call_date) FROM call_history) + INTERVAL 1 DAY
QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY updated_at DESC, dealer_id DESC NULLS LAST,
  agent DESC NULLS LAST, call_date DESC NULLS LAST, call_time DESC NULLS LAST, model DESC NULLS LAST,
  initiation DESC NULLS LAST, disposition DESC NULLS LAST, disposition_id DESC NULLS LAST,
  assignment_id DESC NULLS LAST) = 1),
o AS (SELECT *, row_number() OVER (PARTITION BY dealer_id, assignment_id
        ORDER BY call_date DESC, CASE WHEN regexp_full_match(call_time, '[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') AND TRY_CAST(split_part(call_time, ':', 1) AS INTEGER) <= 23 AND TRY_CAST(split_part(call_time, ':', 2) AS INTEGER) <= 59 AND TRY_CAST(split_part(call_time, ':', 3) AS INTEGER) <= 59 THEN TRY_CAST(split_part(call_time, ':', 1) AS INTEGER) * 3600 + TRY_CAST(split_part(call_time, ':', 2) AS INTEGER) * 60 + TRY_CAST(split_part(call_time, ':', 3) AS INTEGER) END DESC NULLS FIRST, call_id DESC) AS from_last
      FROM cur WHERE assignment_id IS NOT NULL),
l AS (SELECT dealer_id, assignment_id, count(*) AS attempts, min(call_date) AS first_date, max(call_date) AS last_date
      FROM o GROUP BY ALL HAVING count(*) FILTER (disposition = 'Contacts') = 0)
SELECT l.dealer_id, l.assignment_id, o.agent, attempts, first_date, last_date, label AS last_outcome
FROM l JOIN o ON l.dealer_id = o.dealer_id AND l.assignment_id = o.assignment_id AND from_last = 1
LEFT JOIN disposition_codes c ON o.disposition_id = c.disposition_id
