-- Records of the activity log, as DuckDB common table expressions:
-- visible lines, tab fields without trailing empties, report keys, the
-- lenient record time and the load verdict. judged_all also keeps the
-- records of hidden files ('.*' and '_*'), marked by hidden.
WITH all_lines AS (
  SELECT src_file, file_mtime, line,
         regexp_matches(regexp_extract(src_file, '[^/]*$'), '^[._]') AS hidden
  FROM activity_log
),
visible AS (
  SELECT src_file, file_mtime, line FROM all_lines WHERE NOT hidden
),
split AS (
  SELECT src_file, file_mtime, line, hidden,
         CASE WHEN regexp_replace(line, '\t+$', '') = '' THEN CAST([] AS VARCHAR[])
              ELSE string_split(regexp_replace(line, '\t+$', ''), chr(9)) END AS fields
  FROM all_lines WHERE length(line) > 0
),
records AS (
  SELECT src_file, file_mtime, line, hidden, fields, CAST(len(fields) AS INTEGER) AS n_fields,
         fields[2] AS tel, fields[3] AS ts_text,
         regexp_extract(fields[3],
           '^ *([0-9]{1,4})- *([0-9]{1,4})- *([0-9]{1,4}) +([0-9]{1,4}): *([0-9]{1,4}): *([0-9]{1,4})([^0-9]|$)',
           ['y', 'mo', 'd', 'h', 'mi', 's', 'rest']) AS p
  FROM split
),
timed AS (
  SELECT *,
         coalesce(tel, 'Error_Record') AS tel_key,
         CASE WHEN ts_text IS NULL OR regexp_full_match(ts_text, ' +') THEN 'Error_Record'
              ELSE split_part(ts_text, ' ', 1) END AS day_key,
         CASE WHEN coalesce(p.y, '') <> '' THEN
           TIMESTAMP '0001-01-01 00:00:00'
             + to_months((TRY_CAST(p.y AS INTEGER) - 1) * 12 + TRY_CAST(p.mo AS INTEGER) - 1)
             + to_days(TRY_CAST(p.d AS INTEGER) - 1)
             + to_hours(TRY_CAST(p.h AS INTEGER))
             + to_minutes(TRY_CAST(p.mi AS INTEGER))
             + to_seconds(TRY_CAST(p.s AS INTEGER))
         END AS ts
  FROM records
),
judged_all AS (
  SELECT *, epoch_ms(ts) AS ts_millis,
         CASE WHEN n_fields < 3 THEN 'too_few_fields'
              WHEN ts IS NULL THEN 'bad_timestamp'
              WHEN tel = '' THEN 'empty_key' END AS reject_reason
  FROM timed
),
judged AS (
  SELECT * FROM judged_all WHERE NOT hidden
),
accepted AS (
  SELECT * FROM judged WHERE reject_reason IS NULL
)
