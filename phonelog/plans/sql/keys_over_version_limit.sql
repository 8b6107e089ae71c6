SELECT row_key, family, qualifier, count(*) AS n_versions, count(*) - 100 AS n_hidden,
       max(CASE WHEN version = 100 THEN ts END) AS oldest_shown_ts, min(ts) AS oldest_ts
FROM versioned GROUP BY row_key, family, qualifier HAVING count(*) > 100
