, rejected AS (
  SELECT CAST(regexp_extract(src_file, '([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]*$', 1) AS DATE) AS delivery_day,
         reject_reason, src_file, line
  FROM judged WHERE reject_reason IS NOT NULL
), numbered AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY delivery_day, reject_reason ORDER BY line, src_file) AS INTEGER) AS example,
         count(*) OVER (PARTITION BY delivery_day, reject_reason) AS n_rejected
  FROM rejected
)
SELECT delivery_day, reject_reason, example, src_file, line, n_rejected FROM numbered WHERE example <= 5
