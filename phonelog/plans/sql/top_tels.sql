, counts AS (SELECT tel_key AS key, count(*) AS cnt FROM judged GROUP BY tel_key),
ranked AS (SELECT key, cnt, rank() OVER (ORDER BY cnt DESC) AS rank FROM counts)
SELECT key, cnt, rank FROM ranked WHERE rank <= 100
