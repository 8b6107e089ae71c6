SELECT split_part(ts_text, ' ', 1) AS day_key, count(*) AS n_records, count(DISTINCT tel) AS n_tels
FROM judged WHERE n_fields >= 3 AND NOT regexp_full_match(ts_text, ' +')
GROUP BY 1
