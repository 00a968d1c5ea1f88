-- Reference SQL (DuckDB) for agent_work_stretches.
WITH cur AS (SELECT call_id, dealer_id, agent, call_date, call_time, model, initiation, disposition, disposition_id, assignment_id, updated_at FROM call_history WHERE call_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY updated_at DESC, dealer_id DESC NULLS LAST,
  agent DESC NULLS LAST, call_date DESC NULLS LAST, call_time DESC NULLS LAST, model DESC NULLS LAST,
  initiation DESC NULLS LAST, disposition DESC NULLS LAST, disposition_id DESC NULLS LAST,
  assignment_id DESC NULLS LAST) = 1),
c AS (SELECT dealer_id, call_date, lower(trim(regexp_replace(nfc_normalize(agent), '\s+', ' ', 'g'))) AS name_key, CASE WHEN regexp_full_match(call_time, '[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') AND TRY_CAST(split_part(call_time, ':', 1) AS INTEGER) <= 23 AND TRY_CAST(split_part(call_time, ':', 2) AS INTEGER) <= 59 AND TRY_CAST(split_part(call_time, ':', 3) AS INTEGER) <= 59 THEN TRY_CAST(split_part(call_time, ':', 1) AS INTEGER) * 3600 + TRY_CAST(split_part(call_time, ':', 2) AS INTEGER) * 60 + TRY_CAST(split_part(call_time, ':', 3) AS INTEGER) END AS secs FROM cur WHERE agent IS NOT NULL),
g AS (SELECT *, CASE WHEN secs - lag(secs) OVER w <= 3600 THEN 0 ELSE 1 END AS begins FROM c WHERE secs IS NOT NULL
      WINDOW w AS (PARTITION BY dealer_id, call_date, name_key ORDER BY secs)),
n AS (SELECT *, sum(begins) OVER (PARTITION BY dealer_id, call_date, name_key ORDER BY secs) AS stretch FROM g),
s AS (SELECT dealer_id, call_date, name_key, stretch, min(secs) AS a, max(secs) AS b, count(*) AS calls FROM n GROUP BY ALL)
SELECT dealer_id, call_date, name_key, CAST(stretch AS INTEGER) AS stretch,
       strftime(TIMESTAMP '2000-01-01' + to_seconds(a), '%H:%M:%S') AS start_time,
       strftime(TIMESTAMP '2000-01-01' + to_seconds(b), '%H:%M:%S') AS end_time, calls,
       CAST(a - lag(b) OVER (PARTITION BY dealer_id, call_date, name_key ORDER BY stretch) AS BIGINT) AS idle_seconds
FROM s
