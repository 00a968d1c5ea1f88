-- Reference SQL (DuckDB) for agent_call_counts.
SELECT dealer_id, call_date, agent, count(*) AS total_calls,
       count(CASE WHEN initiation = 'initiated' THEN 1 END) AS initiated_calls,
       count(CASE WHEN disposition = 'Contacts' THEN 1 END) AS contacts,
       count(call_id) AS with_call_id
FROM call_history GROUP BY dealer_id, call_date, agent
