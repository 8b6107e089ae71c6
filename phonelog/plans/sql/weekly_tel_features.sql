, times AS (SELECT DISTINCT row_key, ts FROM history_cells),
mondays AS (
  SELECT CAST(unnest(generate_series(date_trunc('week', min(ts)), date_trunc('week', max(ts)) + INTERVAL 7 DAY, INTERVAL 7 DAY)) AS DATE) AS as_of
  FROM times
)
SELECT row_key, as_of,
       count(*) FILTER (WHERE ts >= as_of - INTERVAL 7 DAY) AS n_7d,
       count(*) FILTER (WHERE ts >= as_of - INTERVAL 28 DAY) AS n_28d,
       count(DISTINCT CAST(ts AS DATE)) FILTER (WHERE ts >= as_of - INTERVAL 28 DAY) AS n_days_28d,
       count(*) AS n_before, min(ts) AS first_ts, max(ts) AS last_ts
FROM times JOIN mondays ON ts < as_of
GROUP BY row_key, as_of HAVING max(ts) >= as_of - INTERVAL 28 DAY
