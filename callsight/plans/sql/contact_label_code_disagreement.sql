-- Reference SQL (DuckDB) for contact_label_code_disagreement.
WITH t AS (
  SELECT dealer_id, call_date, disposition_id IS NOT NULL AS has_code,
         coalesce(disposition = 'Contacts', false) AS label,
         disposition_id IS NOT NULL AND disposition_id NOT IN (6, 7, 8, 9, 10, 43) AS code
  FROM call_history)
SELECT dealer_id, call_date,
       count(CASE WHEN has_code AND label AND code THEN 1 END) AS both,
       count(CASE WHEN has_code AND label AND NOT code THEN 1 END) AS label_only,
       count(CASE WHEN has_code AND NOT label AND code THEN 1 END) AS code_only,
       count(CASE WHEN has_code AND NOT label AND NOT code THEN 1 END) AS neither,
       count(CASE WHEN NOT has_code THEN 1 END) AS null_code
FROM t GROUP BY dealer_id, call_date
