SELECT CAST(regexp_extract(src_file, '([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]*$', 1) AS DATE) AS delivery_day,
       reject_reason, count(*) AS cnt
FROM judged WHERE reject_reason IS NOT NULL GROUP BY 1, 2
