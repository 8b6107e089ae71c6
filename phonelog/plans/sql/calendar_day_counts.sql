SELECT CAST(ts AS DATE) AS day, count(*) AS cnt, count(DISTINCT tel) AS n_tels
FROM judged WHERE n_fields >= 3 AND ts IS NOT NULL GROUP BY 1
