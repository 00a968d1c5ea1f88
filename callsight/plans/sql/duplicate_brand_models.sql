-- Reference SQL (DuckDB) for duplicate_brand_models.
WITH k AS (SELECT model, brand, lower(trim(regexp_replace(model, '\s+', ' ', 'g'))) AS model_key FROM brand_model),
d AS (
  SELECT model_key, list_sort(list_distinct(list(model))) AS spellings, count(*) AS listings,
         coalesce(list_sort(list_distinct(list(brand) FILTER (WHERE brand IS NOT NULL))), []) AS brands
  FROM k GROUP BY model_key HAVING count(*) >= 2),
s AS (SELECT DISTINCT model_key, model FROM k WHERE model_key IN (SELECT model_key FROM d)),
h AS (SELECT s.model_key, count(*) AS calls_affected FROM call_history c JOIN s ON c.model = s.model GROUP BY s.model_key)
SELECT d.model_key, d.spellings, d.listings, d.brands, coalesce(h.calls_affected, 0) AS calls_affected
FROM d LEFT JOIN h ON d.model_key = h.model_key
