, per_file AS (
  SELECT src_file, max(file_mtime) AS file_mtime, count(*) AS n_lines FROM visible GROUP BY src_file
)
SELECT src_file,
       CAST(regexp_extract(src_file, '([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]*$', 1) AS DATE) AS delivery_day,
       file_mtime, n_lines,
       date_diff('second', CAST(CAST(regexp_extract(src_file, '([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]*$', 1) AS DATE) + 1 AS TIMESTAMP), file_mtime) / 3600.0 AS delay_hours
FROM per_file
