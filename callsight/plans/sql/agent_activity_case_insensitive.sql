-- Reference SQL (DuckDB) for agent_activity_case_insensitive.
WITH j AS (
  SELECT c.*, b.brand FROM call_history c LEFT JOIN brand_model b ON lower(c.model) = lower(b.model)
), g AS (
  SELECT dealer_id, call_date, lower(agent) AS agent_key, min(brand) AS brand,
         count(*) AS total_calls,
         count(CASE WHEN lower(initiation) = 'initiated' THEN 1 END) AS initiated_calls,
         count(DISTINCT CASE WHEN lower(disposition) = 'contacts' THEN assignment_id END) AS unique_contacts,
         count(CASE WHEN lower(disposition) = 'contacts' THEN 1 END) AS contacts,
         CAST(sum(CASE WHEN disposition_id IS NOT NULL AND disposition_id NOT IN (6, 7, 8, 9, 10, 43) THEN 1 ELSE 0 END) AS BIGINT) AS num, count(call_id) AS den
  FROM j GROUP BY dealer_id, call_date, lower(agent))
SELECT dealer_id, call_date, agent_key, brand, total_calls, initiated_calls, unique_contacts, contacts,
       CASE WHEN den > 0 THEN CAST((200 * num + den) // (2 * den) AS VARCHAR) || '%' END AS contact_pct FROM g
