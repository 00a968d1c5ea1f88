-- Reference SQL (DuckDB) for agent_contact_rate.
WITH g AS (
  SELECT dealer_id, call_date, agent, CAST(sum(CASE WHEN disposition_id IS NOT NULL AND disposition_id NOT IN (6, 7, 8, 9, 10, 43) THEN 1 ELSE 0 END) AS BIGINT) AS numerator, count(call_id) AS denominator
  FROM call_history c LEFT JOIN brand_model b ON c.model = b.model
  GROUP BY dealer_id, call_date, agent)
SELECT *, CASE WHEN denominator > 0 THEN CAST((200 * numerator + denominator) // (2 * denominator) AS VARCHAR) || '%' END AS contact_pct FROM g
