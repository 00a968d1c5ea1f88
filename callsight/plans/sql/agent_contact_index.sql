-- Reference SQL (DuckDB) for agent_contact_index.
WITH cur AS (SELECT call_id, dealer_id, agent, call_date, call_time, model, initiation, disposition, disposition_id, assignment_id, updated_at FROM call_history WHERE call_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY updated_at DESC, dealer_id DESC NULLS LAST,
  agent DESC NULLS LAST, call_date DESC NULLS LAST, call_time DESC NULLS LAST, model DESC NULLS LAST,
  initiation DESC NULLS LAST, disposition DESC NULLS LAST, disposition_id DESC NULLS LAST,
  assignment_id DESC NULLS LAST) = 1),
s AS (SELECT *, CASE WHEN regexp_full_match(call_time, '[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') AND TRY_CAST(split_part(call_time, ':', 1) AS INTEGER) <= 23 AND TRY_CAST(split_part(call_time, ':', 2) AS INTEGER) <= 59 AND TRY_CAST(split_part(call_time, ':', 3) AS INTEGER) <= 59 THEN TRY_CAST(split_part(call_time, ':', 1) AS INTEGER) * 3600 + TRY_CAST(split_part(call_time, ':', 2) AS INTEGER) * 60 + TRY_CAST(split_part(call_time, ':', 3) AS INTEGER) END AS secs FROM cur),
n AS (SELECT dealer_id, lower(trim(regexp_replace(nfc_normalize(agent), '\s+', ' ', 'g'))) AS name_key, secs // 3600 AS hour,
             CASE WHEN disposition = 'Contacts' THEN 1 ELSE 0 END AS contact,
             CASE WHEN assignment_id IS NOT NULL THEN row_number() OVER (
               PARTITION BY dealer_id, assignment_id ORDER BY call_date, secs NULLS LAST, call_id) END AS attempt FROM s),
e AS (SELECT *, avg(contact) OVER (PARTITION BY dealer_id, hour, attempt) AS chance FROM n WHERE name_key <> '')
SELECT dealer_id, name_key, count(*) AS calls, CAST(sum(contact) AS BIGINT) AS contacts, sum(chance) AS expected,
       CASE WHEN sum(chance) > 0 THEN sum(contact) / sum(chance) END AS contact_index
FROM e GROUP BY ALL
