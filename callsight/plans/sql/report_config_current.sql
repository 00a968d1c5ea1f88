-- Reference SQL (DuckDB) for report_config_current.
WITH cur AS (
  SELECT * FROM report_config QUALIFY row_number() OVER (PARTITION BY dealer_id, report ORDER BY updated_at DESC, config_id DESC) = 1),
ent AS (
  SELECT dealer_id, report, 0 AS lo, generate_subscripts(mail_to, 1) AS pos, unnest(mail_to) AS a FROM cur
  UNION ALL
  SELECT dealer_id, report, 1, generate_subscripts(mail_cc, 1), unnest(mail_cc) FROM cur WHERE mail_cc IS NOT NULL),
frm AS (SELECT *, lower(regexp_replace(coalesce(a, ''), '^\s+|\s+$', '', 'g')) AS form FROM ent),
val AS (SELECT *, regexp_full_match(form, '[^@\s]+@[^@\s]+') AS ok FROM frm),
fst AS (SELECT *, row_number() OVER (PARTITION BY dealer_id, report, lo, form ORDER BY pos) AS nth_in_list,
               min(CASE WHEN ok THEN lo END) OVER (PARTITION BY dealer_id, report, form) AS first_list FROM val),
lists AS (
  SELECT dealer_id, report,
         list(form ORDER BY pos) FILTER (WHERE ok AND lo = 0 AND nth_in_list = 1) AS to_list,
         list(form ORDER BY pos) FILTER (WHERE ok AND lo = 1 AND nth_in_list = 1 AND first_list = 1) AS cc_list,
         count(*) FILTER (WHERE NOT ok) AS dropped
  FROM fst GROUP BY dealer_id, report),
cfg AS (
  SELECT c.dealer_id, c.report, c.config_id, c.client_name, c.title,
         coalesce(l.to_list, []) AS mail_to, coalesce(l.cc_list, []) AS mail_cc,
         coalesce(l.dropped, 0) AS dropped, c.active
  FROM cur c LEFT JOIN lists l ON c.dealer_id = l.dealer_id AND c.report = l.report)
SELECT * FROM cfg
