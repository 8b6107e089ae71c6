, stored AS (
  SELECT row_key, ts, arg_max(value, load_id) AS value
  FROM history_cells WHERE family = 'f' AND qualifier = 'q' GROUP BY row_key, ts
)
SELECT a.src_file, a.line, a.tel, a.ts, s.ts AS prev_ts, s.value AS prev_value
FROM accepted a ASOF LEFT JOIN stored s ON a.tel = s.row_key AND a.ts > s.ts
