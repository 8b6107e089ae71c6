, per_file AS (
  SELECT src_file, count(*) AS n_lines, count(*) FILTER (WHERE length(line) = 0) AS n_empty
  FROM all_lines GROUP BY src_file
), verdicts AS (
  SELECT src_file,
         count(*) FILTER (WHERE n_fields < 2) AS n_tel_errors,
         count(*) FILTER (WHERE n_fields < 3 OR regexp_full_match(ts_text, ' +')) AS n_day_errors,
         count(*) FILTER (WHERE reject_reason = 'too_few_fields') AS n_too_few_fields,
         count(*) FILTER (WHERE reject_reason = 'bad_timestamp') AS n_bad_timestamp,
         count(*) FILTER (WHERE reject_reason = 'empty_key') AS n_empty_key,
         count(*) FILTER (WHERE reject_reason IS NULL) AS n_accepted
  FROM judged_all GROUP BY src_file
)
SELECT f.src_file, regexp_matches(regexp_extract(f.src_file, '[^/]*$'), '^[._]') AS skipped,
       f.n_lines, f.n_empty,
       coalesce(v.n_tel_errors, 0) AS n_tel_errors, coalesce(v.n_day_errors, 0) AS n_day_errors,
       coalesce(v.n_too_few_fields, 0) AS n_too_few_fields, coalesce(v.n_bad_timestamp, 0) AS n_bad_timestamp,
       coalesce(v.n_empty_key, 0) AS n_empty_key, coalesce(v.n_accepted, 0) AS n_accepted
FROM per_file f LEFT JOIN verdicts v USING (src_file)
