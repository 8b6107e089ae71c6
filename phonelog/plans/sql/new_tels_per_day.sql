, per_tel_day AS (
  SELECT tel, CAST(regexp_extract(src_file, '([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]*$', 1) AS DATE) AS delivery_day,
         count(*) AS n
  FROM judged WHERE n_fields >= 2 GROUP BY 1, 2
), firsts AS (
  SELECT tel, min(delivery_day) AS delivery_day FROM per_tel_day GROUP BY tel
)
SELECT d.delivery_day, sum(d.n) AS n_records, count(*) AS n_tels,
       (SELECT count(*) FROM firsts f WHERE f.delivery_day = d.delivery_day) AS n_new_tels
FROM per_tel_day d GROUP BY d.delivery_day
