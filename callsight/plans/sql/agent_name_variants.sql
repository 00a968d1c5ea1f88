-- Reference SQL (DuckDB) for agent_name_variants.
WITH s AS (SELECT dealer_id, agent, count(*) AS n FROM call_history WHERE agent IS NOT NULL GROUP BY dealer_id, agent),
k AS (SELECT *, lower(trim(regexp_replace(nfc_normalize(agent), '\s+', ' ', 'g'))) AS name_key FROM s)
SELECT dealer_id, name_key, list_sort(list(agent)) AS spellings, count(*) AS variants, CAST(sum(n) AS BIGINT) AS calls
FROM k GROUP BY dealer_id, name_key HAVING count(*) >= 2
