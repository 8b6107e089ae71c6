SELECT src_file,
       CAST(regexp_extract(src_file, '([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]*$', 1) AS DATE) AS delivery_day,
       line, n_fields, tel, tel_key, day_key, ts, reject_reason
FROM judged
