-- Reference SQL (DuckDB) for contact_code_flag.
SELECT call_id, dealer_id, disposition_id, CAST(CASE WHEN disposition_id IS NOT NULL AND disposition_id NOT IN (6, 7, 8, 9, 10, 43) THEN 1 ELSE 0 END AS INTEGER) AS contact_flag FROM call_history
