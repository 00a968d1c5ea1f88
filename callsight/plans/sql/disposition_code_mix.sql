-- Reference SQL (DuckDB) for disposition_code_mix.
WITH g AS (SELECT dealer_id, disposition_id, count(*) AS calls FROM call_history GROUP BY dealer_id, disposition_id)
SELECT g.dealer_id, g.disposition_id, d.label, d.primary_disposition,
       CASE WHEN g.disposition_id IS NULL THEN NULL ELSE g.disposition_id IN (6, 7, 8, 9, 10, 43) END AS excluded,
       g.calls, g.calls / sum(g.calls) OVER (PARTITION BY g.dealer_id) AS share
FROM g LEFT JOIN disposition_codes d ON g.disposition_id = d.disposition_id
