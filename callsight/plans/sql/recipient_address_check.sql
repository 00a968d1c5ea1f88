-- Reference SQL (DuckDB) for recipient_address_check.
WITH e AS (
  SELECT config_id, dealer_id, report, 'mail_to' AS list, 0 AS lo,
         CAST(generate_subscripts(mail_to, 1) - 1 AS INTEGER) AS position, unnest(mail_to) AS address
  FROM report_config
  UNION ALL
  SELECT config_id, dealer_id, report, 'mail_cc', 1,
         CAST(generate_subscripts(mail_cc, 1) - 1 AS INTEGER), unnest(mail_cc)
  FROM report_config WHERE mail_cc IS NOT NULL),
f AS (SELECT *, lower(regexp_replace(coalesce(address, ''), '^\s+|\s+$', '', 'g')) AS form FROM e),
r AS (SELECT *, row_number() OVER (PARTITION BY config_id, form ORDER BY lo, position) AS nth FROM f),
p AS (SELECT *, CASE WHEN form = '' THEN 'empty'
                     WHEN NOT regexp_full_match(form, '[^@\s]+@[^@\s]+') THEN 'invalid'
                     WHEN nth > 1 THEN 'repeat' END AS problem FROM r)
SELECT config_id, dealer_id, report, list, position, address, problem FROM p WHERE problem IS NOT NULL
