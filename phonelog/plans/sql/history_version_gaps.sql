, gaps AS (
  SELECT row_key, ts,
         lead(ts) OVER (PARTITION BY row_key, family, qualifier ORDER BY ts) AS next_ts
  FROM resolved
), measured AS (
  SELECT row_key, ts, next_ts, date_diff('second', ts, next_ts) AS gap FROM gaps
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY row_key ORDER BY gap DESC NULLS LAST, ts) AS r,
         count(*) OVER (PARTITION BY row_key) AS n_versions
  FROM measured
)
SELECT row_key, n_versions, gap AS max_gap_seconds,
       CASE WHEN gap IS NOT NULL THEN ts END AS gap_start,
       CASE WHEN gap IS NOT NULL THEN next_ts END AS gap_end
FROM ranked WHERE r = 1
