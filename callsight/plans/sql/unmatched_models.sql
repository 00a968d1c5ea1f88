-- Reference SQL (DuckDB) for unmatched_models.
WITH m AS (
  SELECT dealer_id, model, count(*) AS calls, min(call_date) AS first_date, max(call_date) AS last_date
  FROM call_history c
  WHERE NOT EXISTS (SELECT 1 FROM brand_model b WHERE b.model = c.model)
  GROUP BY dealer_id, model),
n AS (SELECT lower(regexp_replace(model, '^\s+|\s+$', '', 'g')) AS k, min(model) AS near_match FROM brand_model GROUP BY 1)
SELECT m.dealer_id, m.model, m.calls, m.first_date, m.last_date, n.near_match
FROM m LEFT JOIN n ON lower(regexp_replace(m.model, '^\s+|\s+$', '', 'g')) = n.k
