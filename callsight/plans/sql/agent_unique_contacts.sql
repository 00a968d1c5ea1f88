-- Reference SQL (DuckDB) for agent_unique_contacts.
SELECT dealer_id, call_date, agent,
       count(DISTINCT CASE WHEN disposition = 'Contacts' THEN assignment_id END) AS unique_contacts
FROM call_history GROUP BY dealer_id, call_date, agent
