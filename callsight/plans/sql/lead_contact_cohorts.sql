-- Reference SQL (DuckDB) for lead_contact_cohorts.
WITH cur AS (SELECT call_id, dealer_id, agent, call_date, call_time, model, initiation, disposition, disposition_id, assignment_id, updated_at FROM call_history WHERE call_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY updated_at DESC, dealer_id DESC NULLS LAST,
  agent DESC NULLS LAST, call_date DESC NULLS LAST, call_time DESC NULLS LAST, model DESC NULLS LAST,
  initiation DESC NULLS LAST, disposition DESC NULLS LAST, disposition_id DESC NULLS LAST,
  assignment_id DESC NULLS LAST) = 1),
l AS (SELECT dealer_id, assignment_id, min(call_date) AS first_date,
             min(CASE WHEN disposition = 'Contacts' THEN call_date END) AS reached_on
      FROM cur WHERE assignment_id IS NOT NULL GROUP BY ALL),
m AS (SELECT dealer_id, CAST(date_trunc('week', first_date) AS DATE) AS cohort_week,
             CAST(reached_on - first_date AS INTEGER) AS day FROM l),
d AS (SELECT DISTINCT dealer_id, cohort_week, 0 AS day FROM m
      UNION SELECT dealer_id, cohort_week, day FROM m WHERE day IS NOT NULL)
SELECT d.dealer_id, d.cohort_week, d.day, count(*) AS leads, count(*) FILTER (m.day = d.day) AS reached,
       count(*) FILTER (m.day <= d.day) AS reached_so_far, count(*) FILTER (m.day <= d.day) / count(*) AS share
FROM d JOIN m ON d.dealer_id = m.dealer_id AND d.cohort_week = m.cohort_week GROUP BY ALL
