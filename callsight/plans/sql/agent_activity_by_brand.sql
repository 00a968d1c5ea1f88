-- Reference SQL (DuckDB) for agent_activity_by_brand.
WITH g AS (
  SELECT dealer_id, call_date, brand, agent,
         count(*) AS total_calls,
         count(CASE WHEN initiation = 'initiated' THEN 1 END) AS initiated_calls,
         count(DISTINCT CASE WHEN disposition = 'Contacts' THEN assignment_id END) AS unique_contacts,
         count(CASE WHEN disposition = 'Contacts' THEN 1 END) AS contacts,
         CAST(sum(CASE WHEN disposition_id IS NOT NULL AND disposition_id NOT IN (6, 7, 8, 9, 10, 43) THEN 1 ELSE 0 END) AS BIGINT) AS num, count(call_id) AS den
  FROM call_history c LEFT JOIN brand_model b ON c.model = b.model
  GROUP BY dealer_id, call_date, brand, agent)
SELECT dealer_id, call_date, brand, agent, total_calls, initiated_calls, unique_contacts, contacts,
       CASE WHEN den > 0 THEN CAST((200 * num + den) // (2 * den) AS VARCHAR) || '%' END AS contact_pct FROM g
