, counts AS (SELECT tel_key AS key, count(*) AS cnt FROM judged GROUP BY tel_key)
SELECT row_number() OVER (ORDER BY cnt DESC, key) AS position, key, cnt FROM counts
