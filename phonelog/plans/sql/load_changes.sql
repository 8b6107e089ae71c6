, per_load AS (
  SELECT row_key, family, qualifier, ts, load_id, max(value) AS value, count(*) AS n_rows
  FROM history_cells GROUP BY ALL
), judged AS (
  SELECT *, lag(value) OVER (PARTITION BY row_key, family, qualifier, ts ORDER BY load_id) AS prev
  FROM per_load
)
SELECT load_id, sum(n_rows) AS n_cells,
       sum(CASE WHEN prev IS NULL THEN n_rows ELSE 0 END) AS n_new,
       sum(CASE WHEN prev = value THEN n_rows ELSE 0 END) AS n_reloaded,
       sum(CASE WHEN prev <> value THEN n_rows ELSE 0 END) AS n_corrected
FROM judged GROUP BY load_id
