-- Reference SQL (DuckDB) for calls_with_brand.
SELECT c.*, b.brand FROM call_history c LEFT JOIN brand_model b ON c.model = b.model
