-- Reference SQL (DuckDB) for brand_daily_calls.
SELECT b.brand, c.call_date, count(*) AS calls,
       count(CASE WHEN c.disposition = 'Contacts' THEN 1 END) AS contacts,
       count(DISTINCT c.dealer_id) AS dealers
FROM call_history c LEFT JOIN brand_model b ON c.model = b.model
GROUP BY b.brand, c.call_date
