-- Reference SQL (DuckDB) for late_arrivals.
WITH g AS (
  SELECT dealer_id, CAST(date_diff('day', call_date, CAST(updated_at AS DATE)) AS INTEGER) AS days_late,
         count(*) AS rows
  FROM call_history GROUP BY ALL)
SELECT dealer_id, days_late, rows, rows / sum(rows) OVER (PARTITION BY dealer_id) AS share FROM g
