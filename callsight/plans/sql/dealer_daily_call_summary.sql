-- Reference SQL (DuckDB) for dealer_daily_call_summary.
WITH g AS (
  SELECT dealer_id, call_date, count(*) AS calls, count(DISTINCT call_id) AS call_ids,
         count(DISTINCT agent) AS agents,
         count(CASE WHEN initiation = 'initiated' THEN 1 END) AS initiated_calls,
         count(CASE WHEN disposition = 'Contacts' THEN 1 END) AS contacts,
         count(DISTINCT CASE WHEN disposition = 'Contacts' THEN assignment_id END) AS unique_contacts,
         CAST(sum(CASE WHEN disposition_id IS NOT NULL AND disposition_id NOT IN (6, 7, 8, 9, 10, 43) THEN 1 ELSE 0 END) AS BIGINT) AS num, count(call_id) AS den
  FROM call_history GROUP BY dealer_id, call_date)
SELECT dealer_id, call_date, calls, call_ids, agents, initiated_calls, contacts, unique_contacts,
       CASE WHEN den > 0 THEN CAST((200 * num + den) // (2 * den) AS VARCHAR) || '%' END AS contact_pct FROM g
