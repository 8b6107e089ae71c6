SELECT row_key, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_versions,
       count(DISTINCT CAST(ts AS DATE)) AS n_days
FROM resolved GROUP BY row_key
