SELECT tel_key, day_key, count(*) AS cnt FROM judged GROUP BY tel_key, day_key
