-- Reference SQL (DuckDB) for pages_ingest.
SELECT dealer_id, board, report_date, page_id, captured_at,
       count(*) OVER (PARTITION BY dealer_id, board, report_date) AS captures,
       CAST(captured_at AS DATE) > report_date AS late
FROM dashboard_pages
QUALIFY row_number() OVER (PARTITION BY dealer_id, board, report_date ORDER BY captured_at DESC, page_id DESC) = 1
