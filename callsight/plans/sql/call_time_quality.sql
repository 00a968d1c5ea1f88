-- Reference SQL (DuckDB) for call_time_quality.
WITH t AS (
  SELECT dealer_id, call_date, call_time, CASE WHEN regexp_full_match(call_time, '[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') AND TRY_CAST(split_part(call_time, ':', 1) AS INTEGER) <= 23 AND TRY_CAST(split_part(call_time, ':', 2) AS INTEGER) <= 59 AND TRY_CAST(split_part(call_time, ':', 3) AS INTEGER) <= 59 THEN TRY_CAST(split_part(call_time, ':', 1) AS INTEGER) * 3600 + TRY_CAST(split_part(call_time, ':', 2) AS INTEGER) * 60 + TRY_CAST(split_part(call_time, ':', 3) AS INTEGER) END IS NOT NULL AS parsable,
         call_time IS NOT NULL AND regexp_replace(call_time, '\s', '', 'g') = '' AS blank
  FROM call_history)
SELECT dealer_id, call_date, count(*) AS rows,
       count(CASE WHEN call_time IS NULL THEN 1 END) AS null_time,
       count(CASE WHEN blank THEN 1 END) AS blank,
       count(CASE WHEN parsable THEN 1 END) AS parsable,
       count(CASE WHEN parsable AND regexp_matches(call_time, '^[0-9]:') THEN 1 END) AS one_digit_hour,
       count(CASE WHEN call_time IS NOT NULL AND NOT blank AND NOT parsable THEN 1 END) AS unparsable
FROM t GROUP BY dealer_id, call_date
