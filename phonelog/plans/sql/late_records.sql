, dated AS (
  SELECT CAST(regexp_extract(src_file, '([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]*$', 1) AS DATE) AS delivery_day, ts
  FROM accepted
)
SELECT delivery_day, CAST(delivery_day - CAST(ts AS DATE) AS INTEGER) AS lateness_days, count(*) AS cnt
FROM dated WHERE delivery_day - CAST(ts AS DATE) >= 1 GROUP BY 1, 2
