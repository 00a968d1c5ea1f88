-- Reference SQL (DuckDB) for orphan_references.
SELECT 'call_history.dealer_id' AS source, dealer_id AS missing_id, count(*) AS rows FROM call_history
WHERE dealer_id IS NOT NULL AND dealer_id NOT IN (SELECT dealer_id FROM dealers WHERE dealer_id IS NOT NULL) GROUP BY dealer_id
UNION ALL
SELECT 'dashboard_pages.dealer_id', dealer_id, count(*) FROM dashboard_pages
WHERE dealer_id IS NOT NULL AND dealer_id NOT IN (SELECT dealer_id FROM dealers WHERE dealer_id IS NOT NULL) GROUP BY dealer_id
UNION ALL
SELECT 'report_config.dealer_id', dealer_id, count(*) FROM report_config
WHERE dealer_id IS NOT NULL AND dealer_id NOT IN (SELECT dealer_id FROM dealers WHERE dealer_id IS NOT NULL) GROUP BY dealer_id
UNION ALL
SELECT 'call_history.disposition_id', CAST(disposition_id AS BIGINT), count(*) FROM call_history
WHERE disposition_id IS NOT NULL
  AND disposition_id NOT IN (SELECT disposition_id FROM disposition_codes WHERE disposition_id IS NOT NULL)
GROUP BY disposition_id
