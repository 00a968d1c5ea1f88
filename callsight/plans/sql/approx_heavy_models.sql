-- Reference SQL (DuckDB) for approx_heavy_models.
WITH g AS (SELECT dealer_id, model, count(*) AS est_calls FROM call_history GROUP BY dealer_id, model)
SELECT dealer_id, model, est_calls FROM g
QUALIFY est_calls >= 0.05 * sum(est_calls) OVER (PARTITION BY dealer_id)
